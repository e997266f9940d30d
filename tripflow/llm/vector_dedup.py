"""Near-duplicate vectors by random hyperplanes.

The signs of a vector against random hyperplanes put it into one bucket of each of several tables;
vectors at a small angle share a bucket in at least one table with a known probability. Pairs in
a bucket are compared in single precision, and those too near the threshold for it by their exact
cosine, so no false link is made. Buckets are only compared within a label, so the largest label
sets the number of tables. Equal vectors collapse to one before, large buckets are split into
pairs of blocks, and a task returns sums of links and a spanning forest of what it found, never
the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables

MIN_COSINE = 0.93
# Probability that a pair at the least cosine meets in a bucket; closer pairs meet more often.
RECALL = 0.98
# Larger buckets need fewer tables, each of which shuffles every vector once, but more comparisons.
BUCKET_ROWS = 2048

_BLOCK = 4096
_ROWS = 512


def table_shape(rows: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Hyperplanes for each table, and tables, so that buckets stay small and recall holds."""
    bits = min(30, max(1, round(math.log2(max(rows, 1) / BUCKET_ROWS + 1))))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))


def signatures(vectors: np.ndarray, bits: int, count: int) -> np.ndarray:
    """Bucket of each vector in each table; the hyperplanes depend on the dimension only."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], count * bits))
    signs = (vectors @ planes >= 0).reshape(len(vectors), count, bits)
    return (signs << np.arange(bits)).sum(axis=2, dtype=np.int32)


def _by_size(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the vectors of each length, and these vectors in double precision; null components are NaN."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        found = pc.list_flatten(vectors.take(pa.array(at))).cast(pa.float64())
        yield at, found.fill_null(math.nan).to_numpy(zero_copy_only=False).reshape(-1, size)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _keys(vectors: str):
    """A digest of each usable vector; null for null and zero vectors and for odd components."""

    @F.arrow_udf("string")
    def column(rows: pa.Array) -> pa.Array:
        keys = np.full(len(rows), None, object)
        for at, found in _by_size(rows):
            found = found + 0.0  # a negative zero equals a positive one
            for i in np.flatnonzero(np.isfinite(found).all(axis=1) & found.any(axis=1)):
                keys[at[i]] = hashlib.blake2b(found[i].tobytes(), digest_size=16).hexdigest()
        return pa.array(keys, pa.string())

    return column(vectors)


def _buckets(vectors: str, bits: int, count: int):
    """Buckets of each vector in all tables."""

    @F.arrow_udf("array<int>")
    def column(rows: pa.Array) -> pa.Array:
        buckets = np.zeros((len(rows), count), np.int32)
        for at, found in _by_size(rows):
            buckets[at] = signatures(_units(found), bits, count)
        return pa.FixedSizeListArray.from_arrays(buckets.ravel(), count).cast(pa.list_(pa.int32()))

    return column(vectors)


def linked_pairs(units: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``a < b`` of all unit vectors with a cosine of at least ``min_cosine``, some rows at a time.

    Single precision decides all pairs but those within its rounding error of the threshold.
    """
    single = units.astype(np.float32)
    error = (units.shape[1] + 4) * float(np.finfo(np.float32).eps)
    for at in range(0, len(units), _ROWS):
        cosine = single[at:at + _ROWS] @ single[at:].T
        a, b = np.nonzero(cosine >= min_cosine - error)
        a, b = a[a < b], b[a < b]
        unsure = np.flatnonzero(cosine[a, b] < min_cosine + error)
        a, b = a + at, b + at
        linked = np.ones(len(a), bool)
        for part in np.array_split(unsure, len(unsure) // _BLOCK + 1):
            linked[part] = np.einsum("ij,ij->i", units[a[part]], units[b[part]]) >= min_cosine
        yield a[linked], b[linked]


def _cell_links(min_cosine: float):
    def links(cell: pa.Table) -> pa.Table:
        ids, copies, block = (cell[c].to_numpy() for c in ("id", "copies", "block"))
        part, first, second = (cell[c][0].as_py() for c in ("part", "first", "second"))
        vectors = cell["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        buckets = cell["buckets"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :part]
        linked = np.zeros(len(ids), np.int64)

        def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for a, b in linked_pairs(_units(vectors), min_cosine):
                # A pair that met in an earlier table, or within its block, was counted there.
                new = ~(buckets[a] == buckets[b]).any(axis=1)
                if first != second:
                    new &= block[a] != block[b]
                a, b = a[new], b[new]
                np.add.at(linked, a, copies[b])
                np.add.at(linked, b, copies[a])
                yield a, b

        root = tables.forest(len(ids), pairs())
        found = np.flatnonzero(linked)
        return pa.table({"id": ids[found], "linked": linked[found], "root": ids[root[found]]})

    return links


def group_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Vectors link when their labels are
    equal and their cosine is at least ``min_cosine``. Null or zero vectors, those with null or
    non-finite components, and rows without label or id link with nothing. Vectors of different
    lengths never link. Repeated rows count as vectors of their own.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("string").alias("label"))
    key = F.when(F.col("vec_id").isNotNull(), F.concat(F.col("label"), F.lit("/"), _keys("embedding")))
    rows = tables.stage(vectors.withColumn("key", key), "vectors")
    able = rows.where("key is not null")
    classes = tables.stage(able.groupBy("key").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
                                                   F.first("embedding").alias("embedding")), "vectors")
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, count = table_shape(most, min_cosine, recall)
    placed = tables.stage(classes.drop("key").withColumn("buckets", _buckets("embedding", bits, count)), "buckets")
    bucket = ["label", "part", "bucket", "width"]
    placed = placed.select("*", F.size("embedding").alias("width"), F.posexplode("buckets").alias("part", "bucket"))
    large = placed.groupBy(*bucket).count().where(F.col("count") > _BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / _BLOCK), F.lit(1)).cast("int")
    split = placed.join(large, bucket, "left").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = split.withColumn("other", other).withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
    found = cells.groupBy(*bucket, "first", "second").applyInArrow(_cell_links(min_cosine), "id long, linked long, root long")
    found = tables.stage(found, "vector-links")
    groups = tables.connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    known = classes.select("key", "id", "copies").join(linked, "id", "left").join(groups, "id", "left")
    known = known.select("key", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id"))
    alone = rows.where("key is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = tables.lookup(able.select("vec_id", "key"), known, "key").select("vec_id", "n_links", "component_id").unionByName(alone)
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return group_vectors(tables.read(spark, folder, "embeddings", "vec_id", "embedding", "label"))
