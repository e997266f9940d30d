"""Exact nearest vectors by inner product from an impact-ordered index.

The index cuts the vectors into blocks. In a block, each dimension lists the vectors by quantised
component, so all vectors of one step of a component form a segment. For a query, a segment's impact
is what it adds to the score at most, above the least that its dimension gives any vector. Segments are
processed by falling impact, over all dimensions together. What is still open bounds the score of
every vector; once all but a few are proven to miss the best ones, these few are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.llm import tables

SCALE = 1024
K = 10
QUERY_EVERY = 100

# A block of the index holds up to 2 to this power vectors, one of queries as many queries.
_BLOCK_BITS = 13
_QUERY_BITS = 12
# Steps into which a block quantises the range of a component.
_STEPS = 64
# Processing stops when at most this share of a block can still be among the best.
_FEW = 1 / 32
_INDEX = "block long, width int, ids array<long>, components array<long>, order array<int>"


def scaled(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``components``: floor(``SCALE`` * x) of each x of ``embedding``.

    Vectors that are null or hold null or non-finite components are left out, and so are rows without id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(F.col("vec_id").cast("long"), whole.alias("components"))


def _steps(components: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least component and width of a step in each dimension, and the step of every component."""
    low = components.min(axis=0)
    size = (components.max(axis=0) - low) // _STEPS + 1
    return low, size, (components - low) // size


def build_index(vectors: DataFrame) -> DataFrame:
    """The index of ``vectors`` (as from ``scaled``), one row for each block; blocks hold vectors of one length."""

    def block(key: tuple, rows: pa.Table) -> pa.Table:
        width = key[1].as_py()
        components = np.array(rows["components"].combine_chunks().flatten()).reshape(rows.num_rows, width)
        order = np.argsort(components, axis=0, kind="stable").T
        return pa.table({"block": [key[0].as_py()], "width": pa.array([width], pa.int32()), "ids": [np.array(rows["vec_id"])],
                         "components": [components.ravel()], "order": pa.array([order.ravel().astype(np.int32)], pa.list_(pa.int32()))})

    placed = tables.numbered(vectors.withColumn("width", F.size("components")), "vectors", "width", "vec_id")
    block_number = F.shiftright("place", _BLOCK_BITS).alias("block")
    return placed.where("width > 0").groupBy(block_number, "width").applyInArrow(block, _INDEX)


class Block:
    """One block of the index, ready to be searched."""

    def __init__(self, ids: np.ndarray, components: np.ndarray, order: np.ndarray):
        self.ids, self.components, self.order = ids, components, order
        self.low, self.size, step = _steps(components)
        self.step = np.take_along_axis(step.T, order, axis=1)
        # Where each step of a dimension begins in its order; one more entry ends the last step.
        self.starts = np.array([np.searchsorted(s, np.arange(_STEPS + 1)) for s in self.step])

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own; ties go to smaller ids."""
        rows, dims = self.components.shape
        up, weight = query > 0, np.abs(query) * self.size
        used = np.flatnonzero(query)
        # The least that a dimension's segments bound a vector by: the first step of a rising one, else the last.
        base = np.where(up, query * (self.low + self.size - 1), query * (self.low + (_STEPS - 1) * self.size)).sum()
        bound = np.full(rows, float(base))
        done = np.zeros(dims, np.int64)
        other = self.ids != query_id
        impact = int(weight.max(initial=0)) * _STEPS
        while True:
            impact //= 2
            # Steps above the last one of a dimension, or below its first, that have at most this impact.
            open_steps = np.minimum(impact // np.maximum(weight, 1), _STEPS - 1)
            found, gains = [], []
            for d in used:
                order, step = self.order[d], self.step[d]
                if up[d]:
                    start = self.starts[d, open_steps[d] + 1]
                    part = slice(start, rows - done[d])
                    gains.append(step[part] * weight[d])
                    done[d] = rows - start
                else:
                    end = self.starts[d, _STEPS - 1 - open_steps[d]]
                    part = slice(done[d], end)
                    gains.append((_STEPS - 1 - step[part]) * weight[d])
                    done[d] = end
                found.append(order[part])
            if found:
                bound += np.bincount(np.concatenate(found), np.concatenate(gains), rows)
            most = bound + float((open_steps * weight).sum())
            # Room for the rounding of sums that doubles do not hold exactly.
            most += np.abs(most) * 1e-9
            most[~other] = -np.inf
            leaders = np.argpartition(-most, min(4 * k, rows - 1))[:4 * k]
            leaders = leaders[other[leaders]]
            scores = self.components[leaders] @ query
            least = np.sort(scores)[-k] if len(scores) >= k else -np.inf
            possible = np.flatnonzero(other & (most >= least))
            if impact == 0 or len(possible) <= max(4 * k, rows * _FEW):
                scores = self.components[possible] @ query
                first = np.lexsort((self.ids[possible], -scores))[:k]
                return self.ids[possible[first]], scores[first]


def search(index: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` vectors of ``index`` with the highest inner product.

    ``queries`` has ``vec_id`` and ``components``. Every block of queries meets every block of the index in a
    task of its own, which returns only its best. Ties go to the smaller id. A query's own id is never
    returned, and vectors of other lengths are not compared with it. Scores must fit into a long.
    """
    queries = tables.numbered(queries.withColumn("width", F.size("components")), "vector-queries", "width", "vec_id")
    queries = queries.withColumn("part", F.shiftright("place", _QUERY_BITS))
    index = tables.stage(index, "vector-index")
    meet = tables.stage(index.select("block", "width").join(queries.select("part", "width").distinct(), "width"), "vector-pairs")

    def best(indexed: pa.Table, asked: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if indexed.num_rows:
            ids, components, order = (np.array(indexed[c].combine_chunks().flatten()) for c in ("ids", "components", "order"))
            block = Block(ids, components.reshape(len(ids), -1), order.reshape(-1, len(ids)))
            for query, vector in zip(asked["vec_id"].to_pylist(), np.array(asked["components"].combine_chunks().flatten()).reshape(asked.num_rows, -1)):
                found, scores = block.best(query, vector, k)
                out.append((np.full(len(found), query), found, scores))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    pairs = meet.select(*[F.col(c).alias(f"{c}_") for c in meet.columns])
    left = index.join(meet, ["block", "width"]).groupBy("block", "width", "part")
    right = queries.join(pairs, (F.col("part") == F.col("part_")) & (F.col("width") == F.col("width_"))).groupBy("block_", "width_", "part_")
    found = left.cogroup(right).applyInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The best partners of every hundredth embedding among all others."""
    vectors = scaled(tables.read(spark, folder, "embeddings", "vec_id", "embedding"))
    return search(build_index(vectors), vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
