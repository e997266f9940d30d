"""Joins, deduplication, top-k and tagged unions as DataFrame compositions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest lookup, in rows, that is shipped whole to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 100_000
# A key with more than this share of the rows is hot; at most 1 / HOT_SHARE keys can be.
HOT_SHARE = 1 / 500


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` holds at most ``rows`` rows. Reads at most rows + 1 rows."""
    return df.limit(rows + 1).count() <= rows


def small_side(df: DataFrame, rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven to be within ``rows``.

    Beyond the bound the frame is returned unchanged and the planner falls back to a
    shuffled join (sort-merge, or a runtime switch by adaptive execution).
    """
    return F.broadcast(df) if has_at_most(df, rows) else df


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "left", rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add lookup attributes to fact rows; with ``how='left'`` unmatched rows stay with NULLs.

    A lookup of more than ``rows`` rows is shuffled by its key, but for the rows of hot keys where ``on`` names
    the key column.
    """
    if has_at_most(dim, rows):
        return fact.join(F.broadcast(dim), on, how)
    return hot_key_join(fact, dim, on, how, rows) if isinstance(on, str) and how in ("left", "inner") else fact.join(dim, on, how)


def hot_key_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left", rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a lookup too large to broadcast without gathering the fact rows of a frequent key in one task.

    Keys with more than ``HOT_SHARE`` of the fact rows are few; their lookup rows are broadcast and their fact
    rows stay where they are. All others are shuffled. ``fact`` is read once more to count its keys.
    """
    total = fact.count()
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).count()
    hot = [r[0] for r in counts.where(F.col("count") > total * HOT_SHARE).select(key).collect()]
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    looked_up = dim.where(is_hot)
    if not hot or not has_at_most(looked_up, rows):
        return fact.join(dim, key, how)
    return fact.where(is_hot).join(F.broadcast(looked_up), key, how).unionByName(fact.where(~is_hot).join(dim.where(~is_hot), key, how))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``.

    Expressed as ``row_number() == 1`` so the optimizer applies its group-limit rewrite,
    which keeps only one candidate per key before the full sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def total_order(df: DataFrame, first: Sequence[Column], exclude: Sequence[str] = ()) -> list[Column]:
    """``first`` followed by every other column ascending with NULLs last, so ties resolve deterministically."""
    named = {str(c) for c in exclude}
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in named]
    return list(first) + rest


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a per-task top-k merged on one task."""
    return df.orderBy(*order).limit(k)


def union_tagged(sources: Sequence[tuple[DataFrame, Mapping[str, Column]]], columns: Sequence[str]) -> DataFrame:
    """Union several shapes by name after adding per-source constant columns.

    Each source is paired with the columns it lacks (a mapping of name to literal
    Column). The result has ``columns`` in that order.
    """
    out = None
    for df, constants in sources:
        shaped = df.withColumns(dict(constants)).select(*columns)
        out = shaped if out is None else out.unionByName(shaped)
    return out


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Align frames by column name; a column missing from a frame is NULL there; types widen."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def filter_days(df: DataFrame, ts: str, first: str, last: str) -> DataFrame:
    """Rows whose time falls on a day in [first, last], both whole days included.

    Written as a half-open range on the raw time so Parquet min/max statistics can skip row groups.
    """
    lo = F.lit(first).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(last).cast("date"), 1).cast("timestamp_ntz")
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))
