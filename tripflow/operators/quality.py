"""Data-quality checks with one summary row each and the violating rows on demand.

A check pairs a failure count with the rows that violate it. Row-level checks over the
same table are evaluated together in a single aggregation, and so are relationships to tables
that can be broadcast; other key checks need their own grouping or anti-join. Summary rows have the shape
``(table_name, check_name, column_name, failures, status)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripflow.operators.relational import BROADCAST_ROW_LIMIT, has_at_most

SUMMARY_SCHEMA = "table_name string, check_name string, column_name string, failures bigint, status string"


class DataTestFailure(AssertionError):
    """Raised when a run's declared checks report failures."""


@dataclass
class Check:
    table: str
    name: str
    column: str
    df: DataFrame
    violations: DataFrame
    # Row-level checks carry a failure-count expression over ``df``; key checks do not.
    count_expr: Column | None = None
    counted: DataFrame | None = field(default=None)
    # The distinct values that ``column`` may have, if they are few enough to be looked up while rows are counted.
    allowed: DataFrame | None = field(default=None)

    def summary(self) -> DataFrame:
        return summarize([self])


def not_null(df: DataFrame, col: str, table: str) -> Check:
    c = F.col(col)
    return Check(table, "not_null", col, df, df.where(c.isNull()), F.count_if(c.isNull()))


def accepted_values(df: DataFrame, col: str, values: Sequence, table: str) -> Check:
    """Values outside the list fail; NULL is ignored."""
    bad = F.col(col).isNotNull() & ~F.col(col).isin(list(values))
    return Check(table, "accepted_values", col, df, df.where(bad), F.count_if(bad))


def positive(df: DataFrame, col: str, table: str) -> Check:
    bad = F.col(col) <= 0
    return Check(table, "positive", col, df, df.where(bad), F.count_if(bad))


def non_negative(df: DataFrame, col: str, table: str) -> Check:
    bad = F.col(col) < 0
    return Check(table, "non_negative", col, df, df.where(bad), F.count_if(bad))


def unique(df: DataFrame, col: str, table: str) -> Check:
    """Values (NULL ignored) occurring more than once; failures counts such values."""
    repeated = df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
    return Check(table, "unique", col, df, df.join(repeated.select(col), col, "left_semi"), counted=repeated)


def unique_combination(df: DataFrame, cols: Sequence[str], table: str) -> Check:
    """Tuples occurring more than once, NULL compared as a value; failures counts such tuples."""
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")).alias(f"_k{i}") for i, c in enumerate(cols)]
    keyed = df.select(*df.columns, *keys)
    kcols = [f"_k{i}" for i in range(len(cols))]
    repeated = keyed.groupBy(*kcols).count().where(F.col("count") > 1)
    violations = keyed.join(repeated.select(*kcols), kcols, "left_semi").drop(*kcols)
    return Check(table, "unique_combination", ",".join(cols), df, violations, counted=repeated)


def relationship(df: DataFrame, col: str, parent: DataFrame, key: str, table: str) -> Check:
    """Non-NULL values of ``col`` that have no row in ``parent`` (matched on ``key``)."""
    parent_keys = parent.select(F.col(key).alias(col)).distinct()
    few = has_at_most(parent_keys, BROADCAST_ROW_LIMIT)
    orphans = df.where(F.col(col).isNotNull()).join(F.broadcast(parent_keys) if few else parent_keys, col, "left_anti")
    return Check(table, "relationships", col, df, orphans, counted=orphans, allowed=parent_keys if few else None)


def custom(value: DataFrame, expected, table: str, name: str, column: str = "") -> Check:
    """A one-row, one-column query whose value must equal ``expected`` (booleans compare as 0/1)."""
    vcol = value.columns[0]
    v = value.select(F.col(vcol).cast("string").alias("v"))
    exp = str(int(expected)) if isinstance(expected, bool) else str(expected)
    actual = v.select(F.when(F.col("v") == "true", "1").when(F.col("v") == "false", "0").otherwise(F.col("v")).alias("v"))
    bad = actual.where(~F.col("v").eqNullSafe(F.lit(exp)))
    return Check(table, name, column, value, bad, counted=bad)


def summarize(checks: Sequence[Check]) -> DataFrame:
    """One summary row per check. Row-level checks and small lookups on the same table share one scan."""
    parts: list[DataFrame] = []
    by_df: dict[int, list[Check]] = {}
    for c in checks:
        if c.count_expr is not None or c.allowed is not None:
            by_df.setdefault(id(c.df), []).append(c)
    for group in by_df.values():
        df, counts = group[0].df, []
        for i, c in enumerate(group):
            if c.allowed is not None:
                value, known = F.col(c.column), F.col(f"_known{i}")
                df = df.join(F.broadcast(c.allowed.toDF(f"_known{i}")), value == known, "left")
                counts.append(F.count_if(value.isNotNull() & known.isNull()))
            else:
                counts.append(c.count_expr)
        agg = df.agg(*[n.alias(f"_c{i}") for i, n in enumerate(counts)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(c.table).alias("table_name"),
                    F.lit(c.name).alias("check_name"),
                    F.lit(c.column).alias("column_name"),
                    F.col(f"_c{i}").cast("bigint").alias("failures"),
                )
                for i, c in enumerate(group)
            ]
        )
        parts.append(agg.select(F.inline(rows)))
    for c in checks:
        if c.count_expr is None and c.allowed is None:
            parts.append(
                c.counted.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(c.table).alias("table_name"),
                    F.lit(c.name).alias("check_name"),
                    F.lit(c.column).alias("column_name"),
                    F.col("failures").cast("bigint"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def write_checked(rows: DataFrame, table: str, declare: Callable[[DataFrame], Sequence[Check]]) -> tuple[DataFrame, DataFrame]:
    """Replace catalog table ``table`` with ``rows``; return it and the summary of its declared checks.

    Row-level checks are counted while the rows are written, so they need no second pass; the others
    run on the written table.
    """
    spark, counts = rows.sparkSession, Observation()
    observed = [c for c in declare(rows) if c.count_expr is not None]
    counted = rows.observe(counts, *[c.count_expr.alias(f"c{i}") for i, c in enumerate(observed)]) if observed else rows
    counted.write.mode("overwrite").format("parquet").saveAsTable(table)
    found = counts.get if observed else {}
    failures = [(c.table, c.name, c.column, found.get(f"c{i}") or 0) for i, c in enumerate(observed)]
    summary = spark.createDataFrame([(*f, "fail" if f[3] else "pass") for f in failures], SUMMARY_SCHEMA)
    others = [c for c in declare(spark.table(table)) if c.count_expr is None]
    return spark.table(table), summary.unionByName(summarize(others)) if others else summary


def failed(summary: DataFrame) -> list:
    """The failing summary rows (one per check, so the list is small)."""
    return summary.where(F.col("status") == "fail").collect()


def require(checks: Sequence[Check]) -> DataFrame:
    """Run the checks; raise DataTestFailure naming each failing check and its row count."""
    summary = summarize(checks)
    bad = failed(summary)
    if bad:
        lines = [f"{r.table_name}.{r.check_name}({r.column_name}): {r.failures} failing rows" for r in bad]
        raise DataTestFailure("; ".join(lines))
    return summary


def freshness(df: DataFrame, ts: str, source: str, now: str, warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age in hours of the newest row, graded pass / warn / error. An empty source is an error."""
    newest = df.agg(F.max(ts).alias("max_loaded_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), F.lit(now).cast("timestamp_ntz")).cast("double") / 3.6e9
    return newest.select(
        F.lit(source).alias("source_name"),
        F.col("max_loaded_at"),
        age.alias("age_hours"),
    ).withColumn(
        "status",
        F.when(F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn")
        .otherwise("pass"),
    )


def contract_report(df: DataFrame, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Declared against actual column types, one row per declared or actual column."""
    spark = df.sparkSession
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    declared = dict(contract)
    names = [n for n, _ in contract] + [n for n in actual if n not in declared]
    rows = [(n, declared.get(n), actual.get(n), declared.get(n) is not None and declared.get(n) == actual.get(n)) for n in names]
    return spark.createDataFrame(rows, "column_name string, declared_type string, actual_type string, matches boolean")


class ContractViolation(ValueError):
    """Raised when a frame's schema differs from its declared contract."""


def enforce_contract(df: DataFrame, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``df`` when its names and types equal the contract in order; raise otherwise."""
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if actual != list(contract):
        diff = [f"{a} != {d}" for a, d in zip(actual, contract) if a != d]
        raise ContractViolation(f"schema differs from contract: {diff or (len(actual), len(contract))}")
    return df
