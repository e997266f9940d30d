"""Incremental maintenance of partitioned catalog tables.

Parquet tables cannot be updated in place, so every change computes the new content of
the partitions in which rows are replaced or removed and overwrites exactly those with dynamic
partition overwrite, which puts the new files in place once all are written. Other partitions only
get files added. Partitions left empty are dropped through the catalog. One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack, nullcontext
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.key_filter import filter_schema, key_filters, possibly_seen
from tripflow.operators.layout import clustered
from tripflow.operators.relational import BROADCAST_ROW_LIMIT, has_at_most, small_side
from tripflow.operators.tables import append_rows, append_rows_read_back, create_like, insert_overwrite, unsorted_partitions
from tripflow.session import freeze, set_aside


class RepeatedKeyError(ValueError):
    """A batch meant to replace rows by key holds the same key more than once."""


def _spec(values: dict) -> str:
    parts = []
    for k, v in values.items():
        parts.append(f"{k} = '{v}'" if v is not None else f"{k} = NULL")
    return "PARTITION (" + ", ".join(parts) + ")"


def drop_partitions(spark: SparkSession, table: str, partitions: Sequence[dict]) -> None:
    """Drop the listed partitions (dicts of partition column to value) and their files."""
    if partitions:
        specs = ", ".join(_spec(p) for p in partitions)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def _partition_rows(df: DataFrame, cols: Sequence[str]) -> list[dict]:
    # The distinct partition values of a batch: bounded by the table's partition count.
    return [r.asDict() for r in df.select(*cols).distinct().collect()]


def _in_partitions(partitions: Sequence[dict]) -> Column:
    """Rows of the listed partitions, NULL included; literals, so that the scan skips all others."""
    if not partitions:
        return F.lit(False)
    columns = list(partitions[0])
    if len(columns) == 1:
        values = [p[columns[0]] for p in partitions]
        listed = F.col(columns[0]).isin([v for v in values if v is not None])
        return listed | F.col(columns[0]).isNull() if None in values else listed
    each = [reduce(and_, [F.col(c).isNull() if p[c] is None else F.col(c) == F.lit(p[c]) for c in columns]) for p in partitions]
    return reduce(or_, each)


def _rewrite(spark: SparkSession, table: str, touched: Sequence[dict], new_content: DataFrame, partition_cols: Sequence[str]) -> None:
    """Overwrite the touched partitions with ``new_content``, which may read them, and drop those left empty."""
    filled = _partition_rows(new_content, partition_cols)
    emptied = [r for r in touched if r not in filled]
    if filled:
        insert_overwrite(clustered(new_content, partition_cols), table, dynamic=True)
    drop_partitions(spark, table, emptied)


def insert_new(batch: DataFrame, table: str, key: Sequence[str] | str, scope: Column | None = None) -> DataFrame:
    """Insert-only merge: append batch rows whose key is not yet in the table.

    Existing rows never change; repeats inside the batch are all inserted. Returns the inserted rows, read from
    the table. ``scope`` is a value of few kinds that the key determines: only table rows that share it with the
    batch are looked up.
    """
    key = [key] if isinstance(key, str) else list(key)
    stored = batch.sparkSession.table(table)
    with ExitStack() as copies:
        known = stored.select(*key) if scope is None else copies.enter_context(set_aside(_possible_keys(batch, stored, key, scope)))
        if scope is None or not has_at_most(known, BROADCAST_ROW_LIMIT):
            known = copies.enter_context(set_aside(batch.select(*key).distinct().join(known, key, "left_semi")))
        return append_rows_read_back(_without(batch, known, key), table).select(*batch.columns)


def _possible_keys(batch: DataFrame, stored: DataFrame, key: list[str], scope: Column) -> DataFrame:
    """Keys of ``stored`` that the batch may have, found in one pass over the table.

    A batch has most of its rows in few scopes, where the table has few yet, and few rows in scopes that fill
    the table. All of the table's keys are taken from the first kind. From the second, only keys of the batch are,
    which are broadcast, so the table's keys are not shuffled again by every batch.
    """
    # Small by construction, such as the pickup months of a monthly file.
    sizes = sorted(batch.groupBy(scope.alias("scope")).count().collect(), key=lambda r: r["count"])
    held, rare, rows = [r["scope"] for r in sizes], [], 0
    for r in sizes:
        rows += r["count"]
        if rows <= BROADCAST_ROW_LIMIT:
            rare.append(r["scope"])

    def within(scopes: list) -> Column:
        listed = scope.isin([v for v in scopes if v is not None])
        return listed | scope.isNull() if None in scopes else F.coalesce(listed, F.lit(False))

    def searched(scopes: list) -> Column:
        # A key without a scope may be in any, on either side.
        return within([*(held if None in scopes else scopes), None]) if scopes else F.lit(False)

    named = F.struct(*key).isin(F.broadcast(batch.where(within(rare)).select(*key)))
    return stored.where(searched(held[len(rare):]) | (searched(rare) & named)).select(*key)


def _without(batch: DataFrame, seen: DataFrame, key: list[str]) -> DataFrame:
    """Batch rows whose key is not ``seen``. Whole rows are shuffled only if both seen and other keys are many."""
    if not has_at_most(seen, BROADCAST_ROW_LIMIT):
        others = batch.select(*key).distinct().join(seen, key, "left_anti")
        if has_at_most(others, BROADCAST_ROW_LIMIT):
            named = others.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(key)])
            return batch.join(F.broadcast(named), reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate(key)]), "left_semi")
        return batch.join(seen, key, "left_anti")
    return batch.join(F.broadcast(seen), key, "left_anti")


def insert_screened(batch: DataFrame, table: str, key: str, partition_col: str, load: str) -> DataFrame:
    """``insert_new`` for a partitioned table whose ``key`` determines the partition.

    Filters of all keys ever inserted lie beside the table, in ``<table>_keys``. Only batch rows that they
    cannot rule out are looked up, and only in those rows' partitions; a batch of new rows reads none.
    ``load`` names the load whose filters are added. Returns the inserted rows.
    """
    spark, stored = batch.sparkSession, f"{table}_keys"
    create_like(spark.createDataFrame([], filter_schema(spark.table(table).schema[partition_col].dataType.simpleString())), stored)
    fresh = rows = freeze(batch)
    ids = rows.select(F.lit(load).alias("load"), F.col(partition_col).alias("scope"), F.col(key).alias("key")).distinct()
    possible = freeze(possibly_seen(ids, spark.table(stored)))
    hit = [{partition_col: r["scope"]} for r in _partition_rows(possible, ["scope"])]
    if hit:
        keys = spark.table(table).where(_in_partitions(hit)).select(key)
        seen = keys.join(possible.select(F.col("key").alias(key)), key, "left_semi").distinct()
        fresh = freeze(rows.join(seen, key, "left_anti"))
    # Filters go first: after a failure in between they hold keys that are not there, which costs a lookup but no row.
    added = fresh.select(F.lit(load).alias("load"), F.col(partition_col).alias("scope"), F.col(key).alias("key")).distinct()
    append_rows(key_filters(added), stored)
    append_rows(fresh, table)
    return fresh


def upsert(batch: DataFrame, table: str, key: Sequence[str], partition_cols: Sequence[str], keys_move: bool = True, grouped: bool = False,
           stored: bool = False) -> None:
    """Replace target rows whose key occurs in the batch and insert the other batch rows.

    A batch with a repeated key is rejected. Only partitions with rows being replaced are rewritten.
    Where the key determines the partition, ``keys_move=False`` saves the search of all others.
    ``grouped`` says that the batch's rows already lie together by partition, ``stored`` that they come from
    another table without a shuffle: then they are read from there each time, not from a copy.
    """
    rows = batch.select(*batch.sparkSession.table(table).columns)
    with nullcontext(rows) if stored else set_aside(rows) as rows:
        if _repeats(rows, [F.xxhash64(*key)]) and _repeats(rows, key):
            raise RepeatedKeyError(f"batch repeats keys {list(key)}")
        _replace_by_key(rows, table, key, partition_cols, keys_move, grouped)


def _repeats(df: DataFrame, key: Sequence[Column | str]) -> bool:
    return not has_at_most(df.groupBy(*key).count().where(F.col("count") > 1), 0)


def delete_insert(batch: DataFrame, table: str, key: Sequence[str], partition_cols: Sequence[str]) -> None:
    """Delete target rows whose key occurs in the batch, then insert every batch row.

    Keys may repeat in the batch and all repeats are inserted; NULL keys never match.
    """
    with set_aside(batch.select(*batch.sparkSession.table(table).columns)) as rows:
        _replace_by_key(rows, table, key, partition_cols, True)


def _replace_by_key(batch: DataFrame, table: str, key: Sequence[str], partition_cols: Sequence[str], keys_move: bool, grouped: bool = False) -> None:
    """Rewrite the partitions that hold rows with a key of the batch; add the batch's rows to all others.

    ``batch`` is stored. If keys can move, the whole target is read for its keys and partition values, else
    the batch's partitions are; all other columns are read in the rewritten partitions only.
    """
    spark = batch.sparkSession
    target = spark.table(table)
    filled = _partition_rows(batch, partition_cols)
    searched = (target if keys_move else target.where(_in_partitions(filled))).select(*dict.fromkeys([*key, *partition_cols]))
    if has_at_most(searched, 0):
        searched = searched.limit(0)
    with set_aside(searched.join(batch.select(*key), list(key), "left_semi")) as matched:
        rewritten = _partition_rows(matched, partition_cols)
        new = [p for p in filled if p not in rewritten]
        if new:
            rows = batch.where(_in_partitions(new))
            with unsorted_partitions(spark) if grouped else nullcontext():
                append_rows(rows if grouped else clustered(rows, partition_cols), table)
        if rewritten:
            old = target.where(_in_partitions(rewritten))
            kept = old.join(small_side(matched.select(*key).distinct()), list(key), "left_anti").select(*target.columns)
            _rewrite(spark, table, rewritten, kept.unionByName(batch.where(_in_partitions(rewritten))), partition_cols)


def replace_interval(batch: DataFrame, table: str, ts: str, start: str, end: str,
                     partition_cols: Sequence[str], partition_range: Column | None = None) -> None:
    """Delete the table's rows with ``ts`` in [start, end) and insert the batch rows.

    Rows of touched partitions outside the interval are carried over; partitions left
    empty are dropped; partitions outside the interval are not rewritten.
    ``partition_range`` optionally restricts the scan by partition column, for pruning.
    """
    spark = batch.sparkSession
    target = spark.table(table)
    batch = freeze(batch.select(*target.columns))
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    scoped = target if partition_range is None else target.where(partition_range)
    in_interval = (F.col(ts) >= lo) & (F.col(ts) < hi)
    touched = _partition_rows(batch.select(*partition_cols).unionByName(scoped.where(in_interval).select(*partition_cols)), partition_cols)
    kept = scoped.where(_in_partitions(touched)).where(~in_interval | F.col(ts).isNull())
    _rewrite(spark, table, touched, kept.unionByName(batch), partition_cols)


def newer_than(source: DataFrame, target: DataFrame, ts: str) -> DataFrame:
    """Source rows strictly after the target's latest ``ts``; an empty target takes all rows.

    The maximum is fetched as one literal so the filter can be pushed into the scan.
    """
    latest = target.agg(F.max(ts).alias("m")).first()["m"]
    if latest is None:
        return source
    return source.where(F.col(ts) > F.lit(latest))


def add_new_columns(table: str, batch: DataFrame) -> list[str]:
    """Extend the table definition with the batch's columns it lacks; old rows read NULL.

    Existing data files are not rewritten. Returns the added column names.
    """
    spark = batch.sparkSession
    have = set(spark.table(table).columns)
    new = [f for f in batch.schema.fields if f.name not in have]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    return [f.name for f in new]


def append_evolving(batch: DataFrame, table: str) -> None:
    """Append a batch aligned by name, first adding its new columns to the table.

    Columns the batch lacks are written as NULL; existing columns keep their types.
    """
    spark = batch.sparkSession
    add_new_columns(table, batch)
    target = spark.table(table)
    types = {f.name: f.dataType for f in target.schema.fields}
    aligned = batch.select(
        *[(F.col(c) if c in batch.columns else F.lit(None)).cast(types[c]).alias(c) for c in target.columns]
    )
    append_rows(aligned, table)


def expire_partitions(spark: SparkSession, table: str, column: str, before: str) -> list[str]:
    """Drop every partition whose ``column`` value is before ``before``; return the dropped values."""
    parts = spark.sql(f"SHOW PARTITIONS {table}")
    values = parts.select(F.regexp_extract("partition", rf"{column}=([^/]*)", 1).alias("v"))
    old = [r.v for r in values.where(F.col("v").try_cast("date") < F.lit(before).cast("date")).collect()]
    drop_partitions(spark, table, [{column: v} for v in old])
    return old


def recluster(spark: SparkSession, table: str, partitions: DataFrame, sort_by: Sequence[str],
              partition_cols: Sequence[str]) -> None:
    """Rewrite the given partitions with rows sorted by ``sort_by`` inside each file."""
    target = spark.table(table)
    rows = target.where(_in_partitions(_partition_rows(partitions, partition_cols)))
    insert_overwrite(freeze(clustered(rows, partition_cols, sort_by)), table, dynamic=True)
