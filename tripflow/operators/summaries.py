"""Distinct counts over any range of days from one stored summary per day.

Exact counts come from bitmaps over numbered values, approximate ones from sketches. Both merge, so a
range of days is answered from its days' summaries, without reading the rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.operators.relational import lookup_join

# Registers of a sketch as a power of two: a standard error of about 1.6%.
SKETCH_BITS = 12


def numbered_values(rows: DataFrame, column: str) -> DataFrame:
    """``value`` and ``number`` (from 1) of the distinct values of a column with few of them, such as a zone."""
    values = rows.select(F.col(column).alias("value")).where("value is not null").distinct()
    return values.withColumn("number", F.row_number().over(Window.orderBy("value")).cast("bigint"))


def daily_summaries(rows: DataFrame, day: str, exact: str, numbers: DataFrame, sketched: str) -> DataFrame:
    """A row for each day and ``bucket`` of the bitmap: ``row_count``, ``bits`` of the values of ``exact`` and a
    ``sketch`` of the values of ``sketched``.

    ``numbers`` numbers the values of ``exact``. A bitmap covers 32,768 of them; with fewer there is one bucket. Days
    without a value have the bucket 1.
    """
    known = lookup_join(rows, numbers, F.col(exact) == F.col("value"))
    bucket = F.coalesce(F.bitmap_bucket_number("number"), F.lit(1)).alias("bucket")
    return known.groupBy(day, bucket).agg(
        F.count(F.lit(1)).alias("row_count"), F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"),
        F.hll_sketch_agg(sketched, F.lit(SKETCH_BITS)).alias("sketch"))


def trailing_counts(summaries: DataFrame, day: str, days: int) -> DataFrame:
    """For each day with rows: ``row_count``, and ``exact_count`` and ``approx_count`` over the ``days`` days ending with it."""
    own = summaries.groupBy(day).agg(F.sum("row_count").alias("row_count"))
    covered = F.explode(F.sequence(F.col(day), F.date_add(day, days - 1)))
    spread = summaries.select(covered.alias(day), "bucket", "bits", "sketch").join(own.select(day), day, "left_semi")
    merged = spread.groupBy(day, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("exact"), F.hll_union_agg("sketch").alias("sketch"))
    counts = merged.groupBy(day).agg(F.sum("exact").alias("exact_count"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_count"))
    return own.join(counts, day)
