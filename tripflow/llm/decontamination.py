"""Documents that contain benchmark passages, found by spaced-seed hashing.

A seed is a hash of six words at fixed places of a window; the places between them are ignored,
so a passage is still found when words in it were replaced. Windows of all documents are
compared with the benchmark's: a small bit table first rules out nearly all of them inside the
task, then the rest is joined by seed. Each hit is verified word by word along its alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables

# Places of the compared words in a window; all others may differ. Together they hit every stretch of
# 10 to 27 words that agrees in over ``MIN_SAME`` of them, wherever the other words are.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 4, 5, 6), (0, 1, 2, 5, 7, 8), (0, 1, 3, 6, 7, 8), (0, 2, 3, 5, 6, 8))
MIN_WORDS = 10
MIN_SAME = 0.8

# Bits of the table that rules windows out, as a power of two: at least, at most, and for each seed.
_BITS, _MOST_BITS, _SEED_BITS = 24, 27, 4
_FACTORS = np.array([0x9E3779B97F4A7C15 * (2 * i + 3) % 2**64 | 1 for i in range(6)], np.uint64)
_WORD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words; case and ASCII punctuation do not count."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_WORD).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Seeds of every window for each mask, with the mask's number."""
    for number, mask in enumerate(MASKS):
        n = len(words) - mask[-1]
        if n > 0:
            total = np.full(n, number, np.uint64)
            for place, factor in zip(mask, _FACTORS):
                total += words[place:place + n] * factor
            yield total ^ total >> np.uint64(31), number


def _bits(seed: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << size) - 1)
    return seed & low, seed >> np.uint64(size) & low


def _benchmark_seeds(items: DataFrame) -> DataFrame:
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for item, text in zip(*batch.columns):
                for found, _ in seeds(word_hashes(text.as_py())):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array([item.as_py()] * len(found), pa.int64()),
                         pa.array(np.arange(len(found), dtype=np.int32))], ["seed", "item_id", "item_at"])

    return items.mapInArrow(batches, "seed long, item_id long, item_at int")


def _bit_table(seed_rows: DataFrame, count: int) -> np.ndarray:
    """Two bits of every benchmark seed. The table grows with the seeds up to 16 MB; a larger benchmark only
    lets more windows pass to the join."""
    size = min(_MOST_BITS, max(_BITS, count.bit_length() + _SEED_BITS))
    low = (1 << size) - 1
    bits = F.explode(F.array(F.col("seed").bitwiseAND(low), F.shiftrightunsigned("seed", size).bitwiseAND(low)))
    cells = seed_rows.select(bits.alias("bit")).groupBy(F.shiftright("bit", 5).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits"))
    table = np.zeros(1 << size - 5, np.uint64)
    found = cells.toArrow()
    table[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return np.unpackbits(table.astype("<u4").view(np.uint8), bitorder="little").astype(bool)


def _regions(docs: DataFrame, table: np.ndarray, reach: int) -> DataFrame:
    """Stretches of documents around windows that may occur in the benchmark.

    They go ``reach`` words beyond each window, so that the longest benchmark text fits in.
    """
    size = len(table).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(table))
    schema = "doc_id long, words array<long>, hits array<struct<seed: long, at: int>>"

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).astype(bool)
        for batch in rows:
            out = []
            for doc, text in zip(*batch.columns):
                words = word_hashes(text.as_py())
                found = []
                for seed, _ in seeds(words):
                    first, second = _bits(seed, size)
                    at = np.flatnonzero(known[first])
                    at = at[known[second[at]]]
                    found += zip(at.tolist(), seed[at].view(np.int64).tolist())
                found.sort()
                while found:
                    # One stretch covers all hits that lie within its reach.
                    start = found[0][0]
                    here = [x for x in found if x[0] <= start + reach]
                    found = found[len(here):]
                    left = max(0, start - reach)
                    out.append({"doc_id": doc.as_py(), "words": words[left:here[-1][0] + reach].view(np.int64),
                                "hits": [{"seed": s, "at": a - left} for a, s in here]})
            if out:
                kind = pa.struct([("doc_id", pa.int64()), ("words", pa.list_(pa.int64())),
                                  ("hits", pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())])))])
                yield pa.RecordBatch.from_struct_array(pa.array(out, kind))

    return docs.mapInArrow(batches, schema)


def best_overlap(doc: np.ndarray, item: np.ndarray, offset: int) -> tuple[int, int]:
    """Length and equal words of the longest stretch of ``item`` laid over ``doc`` at ``offset``.

    A stretch begins and ends on equal words and agrees in a share of over ``MIN_SAME``: with a point
    for an equal word and so many lost for another one, its points are above 0.
    """
    start, end = max(0, offset), min(len(doc), offset + len(item))
    same = doc[start:end] == item[start - offset:end - offset]
    if not same.any():
        return 0, 0
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -round(MIN_SAME / (1 - MIN_SAME))))])
    # Each stretch that ends on an equal word starts at the first one with fewer points before it.
    least = np.minimum.accumulate(np.where(same, total[:-1], len(same) + 1))
    ends = np.flatnonzero(same) + 1
    starts = np.searchsorted(-least, -total[ends], side="right")
    best = int((ends - starts).argmax())
    since, to = int(starts[best]), int(ends[best])
    return to - since, int(same[since:to].sum())


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``overlap_words``, ``same_words`` of every benchmark text found.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. A text counts as
    found when a stretch of at least ``MIN_WORDS`` words agrees in over ``MIN_SAME`` of them;
    shorter benchmark texts are never found. Rows without an id and null or empty texts give
    nothing; repeated rows give one result.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    seed_rows = tables.stage(_benchmark_seeds(items).distinct(), "benchmark-seeds")
    count, last = seed_rows.agg(F.count(F.lit(1)), F.max("item_at")).first()
    reach = (last or 0) + len(MASKS[0])
    regions = _regions(docs, _bit_table(seed_rows, count), reach).withColumn("region", F.monotonically_increasing_id())
    regions = tables.stage(regions, "benchmark-hits")
    hits = tables.stage(regions.select("region", F.inline("hits")), "benchmark-hits")
    places = seed_rows.groupBy("seed").agg(F.collect_set(F.struct("item_id", "item_at")).alias("places"))
    pairs = tables.lookup(hits, places, "seed").select("region", "at", F.inline("places"))
    pairs = tables.stage(pairs.select("region", "item_id", (F.col("at") - F.col("item_at")).alias("offset")).distinct(), "benchmark-hits")

    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([word_hashes(t.as_py()).view(np.int64) for t in texts], pa.list_(pa.int64()))

    @F.arrow_udf("length int, same int")
    def overlap(doc: pa.Array, item: pa.Array, offset: pa.Array) -> pa.Array:
        found = [best_overlap(np.array(d.as_py()), np.array(i.as_py()), o.as_py()) for d, i, o in zip(doc, item, offset)]
        return pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.int32()) for k in (0, 1)], ["length", "same"])

    item_words = items.groupBy("item_id").agg(F.min("text").alias("text")).select("item_id", hashes("text").alias("item_words"))
    laid = tables.lookup(pairs, item_words, "item_id").join(regions.select("region", "doc_id", "words"), "region")
    laid = laid.select("doc_id", "item_id", overlap("words", "item_words", "offset").alias("o"))
    best = laid.where(F.col("o.length") >= MIN_WORDS).groupBy("doc_id", "item_id").agg(F.max("o").alias("o"))
    return best.select("doc_id", "item_id", F.col("o.length").alias("overlap_words"), F.col("o.same").alias("same_words"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark passage, with the passage's item."""
    return leaks(tables.read(spark, folder, "documents", "doc_id", "text"), tables.read(spark, folder, "benchmark", "item_id", "text"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without benchmark passages; rows without a doc_id stay."""
    found = leaks(docs, tables.read(spark, folder, "benchmark", "item_id", "text"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
