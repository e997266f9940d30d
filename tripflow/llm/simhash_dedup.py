"""Near-duplicate documents by SimHash, searched through a Gray-order hierarchical index.

Every text becomes a 64-bit fingerprint of its word shingles. Equal fingerprints collapse to
one node first. Two fingerprints that differ in at most ``max_bits`` of 64 bits agree fully on
at least two of ``max_bits + 2`` equal segments, so each fingerprint goes to the tasks of all
pairs of segments; no link is lost. A task sorts its fingerprints by Gray rank, with the agreed
segments leading, and builds a tree over them: an upper node keeps the bits on which its whole
group agrees, so one comparison with the node rules out, or admits, the group. Differences
add up on the way down. Texts never leave their task; only fingerprints are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

_FANOUT = 8
_SLICE = 1 << 16
_ONE = np.uint64(1)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of the shingle hashes.

    Words are separated by ASCII white space, A-Z lower-cased; a shingle repeats as often as it
    occurs. A text of fewer than ``width`` words is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    width = min(width, len(words))
    starts = [0, *ends[: len(words) - width]]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e - 1], HASH_SEED) for s, e in zip(starts, ends[width - 1:])),
                         np.uint64, len(starts))
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _SLICE):
        bits = np.unpackbits(hashes[at:at + _SLICE].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * set_in > len(hashes)).tolist())


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def with_fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, of every row of ``docs``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            fps = np.fromiter((fingerprint(t.as_py(), width) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), _signed(fps)], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, fp long")


def _gray_rank(fps: np.ndarray) -> np.ndarray:
    rank = fps.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over fingerprints in Gray order.

    Level 0 holds the fingerprints; each upper level groups ``_FANOUT`` neighbours and stores
    the bits they all share (``mask``) with their values. ``own`` has the bits of a node that
    its parent does not cover, so that differences are counted once on the way down.
    """

    def __init__(self, fps: np.ndarray):
        self.order = np.argsort(_gray_rank(fps), kind="stable")
        value, mask = fps[self.order], np.full(len(fps), _ALL)
        self.levels = [(value, mask)]
        while len(value) > 1:
            at = np.arange(0, len(value), _FANOUT)
            same = np.bitwise_and.reduceat(mask & ~(value ^ np.repeat(value[at], np.diff([*at, len(value)]))), at)
            value, mask = value[at] & same, same
            self.levels.append((value, mask))

    def pairs(self, max_bits: int, agreed: np.uint64, chunk: int = 1 << 15) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions (i < j) of all fingerprints that differ in at most ``max_bits`` bits and in
        none of the bits ``agreed``; in slices of queries, so that memory stays bounded."""
        leaves = self.levels[0][0]
        for first in range(0, len(leaves), chunk):
            query = np.arange(first, min(first + chunk, len(leaves)))
            node, seen = np.zeros(len(query), np.int64), np.zeros(len(query), np.int64)
            above = np.zeros(len(query), np.uint64)
            for depth in range(len(self.levels) - 1, -1, -1):
                value, mask = self.levels[depth]
                own = mask[node] & ~above
                off = (leaves[query] ^ value[node]) & own
                seen = seen + np.bitwise_count(off)
                near = (seen <= max_bits) & (off & agreed == 0)
                # A group that ends before the query only holds pairs found from the other side.
                near &= (node + 1) * _FANOUT**depth > query
                query, node, seen, above = query[near], node[near], seen[near], mask[node[near]]
                if depth:
                    below = len(self.levels[depth - 1][0])
                    child = (node[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                    query, seen, above = (np.repeat(x, _FANOUT) for x in (query, seen, above))
                    real = child < below
                    query, node, seen, above = query[real], child[real], seen[real], above[real]
            later = node > query
            yield self.order[query[later]], self.order[node[later]]


def _segment_pairs(max_bits: int) -> list[np.uint64]:
    """Masks of all pairs of segments; two fingerprints within ``max_bits`` agree on one of them."""
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    segments = [sum(1 << i for i in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    return [np.uint64(a | b) for a, b in combinations(segments, 2)]


def _leading(fps: np.ndarray, mask: np.uint64) -> np.ndarray:
    """The bits of every fingerprint with those of ``mask`` moved to the top."""
    bits = [i for i in range(64) if int(mask) >> i & 1]
    order = [i for i in range(64) if not int(mask) >> i & 1] + bits
    out = np.zeros_like(fps)
    for to, source in enumerate(order):
        out |= (fps >> np.uint64(source) & _ONE) << np.uint64(to)
    return out


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` bits of each other.

    ``fps`` has one row per distinct ``fp``. A task returns one link for each fingerprint of a
    group it finds, not every pair of the group.
    """
    masks = _segment_pairs(max_bits)
    keyed = fps.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(int(m.astype(np.int64)))).alias("agreed"))
        for i, m in enumerate(masks)])).alias("k")).select("fp", "k.part", "k.agreed")

    def links(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [[x.to_numpy(zero_copy_only=False) for x in batch.columns[:2]] for batch in rows]
        if not got:
            return
        fps, parts = (np.concatenate(x) for x in zip(*got))
        for i, mask in enumerate(masks):
            here = parts == i
            if here.sum() < 2:
                continue
            own, leading = fps[here], _leading(fps[here].view(np.uint64), mask)
            top = int(mask).bit_count()
            root = tables.forest(len(own), GrayIndex(leading).pairs(max_bits, _ALL << np.uint64(64 - top)))
            joined = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(own[joined]), pa.array(own[root[joined]])], ["a", "b"])

    return keyed.repartition("part", "agreed").mapInArrow(links, "a long, b long")


def group_documents(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest doc_id reachable over links.

    Null and empty texts have fingerprint 0 and link like any other. Repeated rows are returned
    as often as they occur; rows without a doc_id are left out; an empty table gives no rows.
    """
    prints = tables.stage(with_fingerprints(docs, width).where("doc_id is not null"), "simhash")
    nodes = tables.stage(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "simhash")
    groups = tables.connected_components(fingerprint_links(nodes, max_bits)).withColumnRenamed("id", "fp")
    rooted = tables.stage(nodes.join(groups, "fp", "left").withColumn("root", F.coalesce("component", "fp")), "simhash")
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = tables.lookup(rooted, least, "root").select("fp", "component_id")
    return tables.lookup(prints, classes, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = group_documents(tables.read(spark, folder, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    groups = group_documents(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.select(*docs.columns).unionByName(docs.where("doc_id is null"))
