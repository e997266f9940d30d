"""Staged tables, joins that survive hot keys, and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import scratch_dir

# A key with more than this share of the rows is hot; at most 1 / HOT_SHARE keys can be.
HOT_SHARE = 1 / 500


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back, so that later steps neither
    recompute it nor depend on the executors that made it."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, label: str, *order: str) -> DataFrame:
    """``rows`` staged in ``order``, with ``place``: a long that ascends in it.

    The upper bits of a place are the number of a task, the lower 33 count that task's rows, so
    ``place >> b`` cuts the rows into runs of at most ``1 << b`` neighbours, however often a value
    repeats. Nulls come first.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(sorted_rows.withColumn("place", F.monotonically_increasing_id()), label)


def lookup(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Inner-join each row with the one ``values`` row of its key, also where one key holds a
    third of the rows.

    Hot keys number at most ``1 / HOT_SHARE``, so their values are broadcast and their rows
    stay where they are; all other rows are shuffled by key. ``rows`` is read three times and
    should be staged. Rows whose key is null or missing from ``values`` are dropped.
    """
    total = rows.count()
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    hot = [r[0] for r in counts.where(F.col("count") > max(100, total * HOT_SHARE)).select(key).collect()]
    if not hot:
        return rows.join(values, key)
    is_hot = F.col(key).isin(hot)
    return rows.where(is_hot).join(F.broadcast(values.where(is_hot)), key).unionByName(
        rows.where(~is_hot).join(values.where(~is_hot), key))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that has an edge: columns ``id``, ``component``.

    ``edges`` has long columns ``a`` and ``b``; repeated edges, loops and nulls are allowed.
    Alternates two steps until the edges no longer change: every id's larger neighbours move
    to its smallest neighbour, then its smaller ones do. The edge count never grows, a few
    rounds suffice, and each round is written to the shared folder.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stage(links, "links")
    before = _fingerprint(links)
    while before[0]:
        around = stage(_both_ways(links), "links")
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = lookup(around, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stage(large.where("a != b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = lookup(large, least, "a")
        moved = small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        links = stage(moved.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Root position of each of ``n`` items after joining all ``pairs``."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while not np.array_equal(root, root[root]):
                root = root[root]
    return root


def union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one input table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(*columns)
