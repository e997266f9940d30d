"""Physical layouts: day and grain partitions, clustering by sort order, file statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bits of each key's rank that the order over several keys interleaves.
_CURVE_BITS = 6


def day_column(ts: str) -> Column:
    return F.to_date(F.col(ts))


def clustered(df: DataFrame, partition_cols: Sequence[str], cluster_by: Sequence[str] = ()) -> DataFrame:
    """Range-partition on (partition columns, cluster keys, a row hash) and sort inside each task.

    The hash splits rows that are equal in all keys, so a hot day spreads over several tasks.
    Each output file is sorted by the cluster keys, so Parquet min/max statistics can skip row groups.
    """
    keys = [*partition_cols, *cluster_by]
    return df.repartitionByRange(*keys, F.xxhash64(*df.columns)).sortWithinPartitions(*keys)


def curve_place(df: DataFrame, keys: Sequence[Column], bits: int = _CURVE_BITS) -> Column:
    """A row's place on a curve that fills the space of several integer keys (the Z-order curve).

    Each key counts by its quantile among the rows, so a skewed key is cut as evenly as any other; the
    bits of the quantiles are interleaved. A stretch of the curve then covers a small range of every key.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(k, shares, 10_000) for k in keys]).first()
    place = F.lit(0).cast("bigint")
    for number, (key, bounds) in enumerate(zip(keys, cuts)):
        # Equal bounds belong to one frequent value, which then takes all of their quantiles.
        rank = F.size(F.filter(F.lit(sorted(bounds or [])).cast("array<bigint>"), lambda b: b < key))
        for bit in range(bits):
            place += F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1).cast("bigint"), bit * len(keys) + number)
    return place


def write_curve_clustered(df: DataFrame, path: str, keys: Sequence[Column], files: int) -> DataFrame:
    """Write ``df`` as ``files`` files in which a filter on any one of the keys can skip most; return it read back."""
    placed = df.withColumn("_place", curve_place(df, keys))
    placed = placed.repartitionByRange(files, "_place", F.xxhash64(*df.columns)).sortWithinPartitions("_place")
    placed.drop("_place").write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def files_to_read(table: DataFrame, key: Column) -> DataFrame:
    """``value`` and ``files``: how many files have a range of the integer ``key`` that includes each value in them."""
    ranges = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    return ranges.select(F.explode(F.sequence("low", "high")).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("files"))


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], cluster_by: Sequence[str] = (),
                      mode: str = "overwrite") -> DataFrame:
    """Write a partitioned (and optionally clustered) Parquet dataset; return it read back."""
    clustered(df, partition_cols, cluster_by).write.mode(mode).partitionBy(*partition_cols).parquet(path)
    # Read back with the written schema so partition values keep their declared types
    # instead of types inferred from folder names.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_day(df: DataFrame, ts: str, name: str) -> DataFrame:
    return df.withColumn(name, day_column(ts))


def rows_per_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows per partition value, largest first."""
    return df.groupBy(partition_col).agg(F.count(F.lit(1)).alias("row_count")).orderBy(
        F.col("row_count").desc(), F.col(partition_col)
    )


GRAINS = ("hour", "month", "year", "zone_range")


def grain_value(grain: str, ts: str, zone: str, lo: int = 1, hi: int = 265, step: int = 10) -> Column:
    """Partition value of a row for a time grain, or an integer range of a zone id.

    Integer ranges start at ``lo`` in steps of ``step`` up to ``hi``; the value is the
    range start as text, 'out_of_range' outside [lo, hi] and 'null' for NULL.
    """
    if grain == "hour":
        return F.date_format(F.col(ts), "yyyy-MM-dd HH")
    if grain == "month":
        return F.date_format(F.col(ts), "yyyy-MM")
    if grain == "year":
        return F.date_format(F.col(ts), "yyyy")
    if grain == "zone_range":
        z = F.col(zone)
        start = F.lit(lo) + F.floor((z - F.lit(lo)) / F.lit(step)).cast("int") * F.lit(step)
        return (
            F.when(z.isNull(), F.lit("null"))
            .when((z < lo) | (z > hi), F.lit("out_of_range"))
            .otherwise(start.cast("string"))
        )
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def file_stats(df: DataFrame) -> DataFrame:
    """Rows and bytes per data file of a file-based DataFrame, with the mean file size."""
    per_file = df.select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size").alias("bytes"))
    per_file = per_file.groupBy("file_name", "bytes").agg(F.count(F.lit(1)).alias("row_count"))
    from pyspark.sql.window import Window

    return per_file.select(
        "file_name",
        "row_count",
        F.col("bytes").cast("bigint").alias("bytes"),
        F.avg("bytes").over(Window.partitionBy()).alias("mean_bytes"),
    )


def table_stats(spark: SparkSession, database: str, pattern: str) -> DataFrame:
    """Rows and stored megabytes (2 decimals) of the catalog tables matching a LIKE pattern."""
    frames = []
    tables = spark.sql(f"SHOW TABLES IN {database} LIKE '{pattern.replace('%', '*')}'").collect()
    for t in tables:
        df = spark.table(f"{database}.{t.tableName}")
        per_file = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
        per_file = per_file.groupBy("p", "s").agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_file.agg(F.sum("n").alias("rows"), F.sum("s").alias("bytes")).select(
                F.lit(t.tableName).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("row_count"),
                F.round(F.coalesce(F.col("bytes"), F.lit(0)) / F.lit(1048576.0), 2).alias("size_mb"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
