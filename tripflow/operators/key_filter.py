"""Bloom filters of loaded keys, kept as table rows.

A filter is cut into blocks of 256 bits. A key belongs to one block and sets one bit in each of its
eight words, so building is a grouped bitwise OR and testing a join by block: neither passes a
filter through the driver, whatever its size. Keys lie in scopes, such as the partition that a key
determines, and a key is tested against the filters of its own scope only. A filter never misses a
key it holds; about one other key in a thousand passes it too.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys for each block, at most on average.
BLOCK_KEYS = 16

_WORDS = [f"w{i}" for i in range(8)]


def filter_schema(scope_type: str) -> str:
    """Columns of a table of filters."""
    return f"load string, scope {scope_type}, bits int, block bigint, " + ", ".join(f"{w} int" for w in _WORDS)


def _bit(key: str, word: int) -> Column:
    place = F.shiftright(F.xxhash64(F.lit("bits"), key), 5 * word).bitwiseAND(31).cast("int")
    return F.call_function("shiftleft", F.lit(1), place)


def _block(key: str) -> Column:
    """Number of a key's block among 2 to the power of ``bits``."""
    upper = F.call_function("shiftrightunsigned", F.xxhash64(key), F.lit(64) - F.col("bits"))
    return F.when(F.col("bits") > 0, upper).otherwise(F.lit(0).cast("long"))


def key_filters(ids: DataFrame) -> DataFrame:
    """Filters of distinct keys: one for each ``load`` and ``scope`` of ``ids``, which also has ``key``.

    Its blocks grow with its keys. Keys without a scope are in no filter.
    """
    sizes = ids.where("scope is not null").groupBy("load", "scope").agg(
        F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / BLOCK_KEYS))).cast("int").alias("bits"))
    placed = ids.join(sizes, ["load", "scope"]).withColumn("block", _block("key"))
    return placed.groupBy("load", "scope", "bits", "block").agg(*[F.bit_or(_bit("key", i)).alias(w) for i, w in enumerate(_WORDS)])


def possibly_seen(ids: DataFrame, filters: DataFrame, when: Column | None = None) -> DataFrame:
    """The rows of ``ids`` (``scope``, ``key`` and others, all distinct) that some filter may hold.

    ``when`` limits the filters that a row is tested against; it may use ``seen_in``, a filter's load. Rows
    without a scope cannot be ruled out.
    """
    sizes = filters.select(F.col("load").alias("seen_in"), "scope", "bits").distinct()
    tests = ids.join(sizes, "scope")
    if when is not None:
        tests = tests.where(when)
    blocks = filters.withColumnRenamed("load", "seen_in").drop("bits")
    held = reduce(and_, [F.col(w).bitwiseAND(_bit("key", i)) != 0 for i, w in enumerate(_WORDS)])
    hits = tests.withColumn("block", _block("key")).join(blocks, ["seen_in", "scope", "block"]).where(held)
    return hits.select(*ids.columns).distinct().unionByName(ids.where("scope is null"))
