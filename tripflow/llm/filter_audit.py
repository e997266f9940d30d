"""How quality filters overlap, in every order in which they could be applied.

Each filter keeps sorted lists of the documents that fail it, one for each part of the collection
and range of documents. A galloping merge walks the lists of a range side by side: it takes the
lowest id and, where only one list has it, jumps to where the next list goes on. That gives the size of
every union and difference of the lists, and sizes of ranges add up. What a filter removes after
others is a difference, what an order removes altogether is a union; the texts are read only once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = b"#$%&*|"
# Few words, repeated words, many capitals, symbols, and the text of an earlier document.
FILTERS = "ABCDE"

_CAPITALS = bytes(range(65, 91))
# A range holds up to 2 to this power documents.
_RANGE_BITS = 12
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _checked(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, the filters that need only the text, and a digest of the text."""

    @F.arrow_udf("A boolean, B boolean, C boolean, D boolean, digest string")
    def check(texts: pa.Array) -> pa.Array:
        length = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
        found = []
        for text, n in zip(texts.cast(pa.binary()), length):
            text = text.as_py()
            words = text.split()
            capitals = len(text) - len(text.translate(None, _CAPITALS))
            found.append((len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words), 100 * capitals > MAX_CAPITAL_PERCENT * n,
                          len(text.translate(None, SYMBOLS)) < len(text), hashlib.blake2b(text, digest_size=16).hexdigest()))
        columns = [pa.array(c, pa.bool_()) for c in list(zip(*found))[:4] or [[]] * 4]
        return pa.StructArray.from_arrays([*columns, pa.array([f[4] for f in found], pa.string())], [*"ABCD", "digest"])

    part = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")
    return docs.select(F.col("doc_id").cast("long"), part, check(F.coalesce("text", F.lit(""))).alias("c")).select("doc_id", "part", "c.*")


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, a boolean for each of ``FILTERS``, and ``good`` and ``toxic`` for every document.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``labels`` ``doc_id``, ``quality`` and ``toxic``. A null
    text is empty, a null language the part without a name. The last filter fails a document
    whose text a smaller id has too; null and repeated ids are not smaller. Documents without label are
    neither good nor toxic; of several labels one is enough.
    """
    checked = tables.stage(_checked(docs), "filter-checks")
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    later = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    known = tables.lookup(checked, first, "digest").withColumn("E", later)
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(n)
                                                                               for c, n in (("quality", "good"), ("toxic", "toxic"))])
    return known.join(flags, "doc_id", "left").select("doc_id", "part", *FILTERS, *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])


def failing_lists(failures: DataFrame, lists: Sequence[str]) -> DataFrame:
    """``part``, ``documents`` and a sorted list of ids for each column of ``lists``, by range.

    Ids number the documents in the order of part and ``doc_id``, so a range is bounded wherever ids
    lie and however often one repeats.
    """
    placed = tables.numbered(failures.select("part", "doc_id", *lists), "filter-failures", "part", "doc_id")
    ids = [F.sort_array(F.collect_list(F.when(F.col(c), F.col("place")))).alias(c) for c in lists]
    return placed.groupBy("part", F.shiftright("place", _RANGE_BITS).alias("range")).agg(F.count(F.lit(1)).alias("documents"), *ids)


def gallop(ids: Sequence[int], at: int, bound: int) -> int:
    """The first place from ``at`` on whose id is not below ``bound``, found in steps that double."""
    step = 1
    while at + step < len(ids) and ids[at + step] < bound:
        at += step
        step *= 2
    return bisect_left(ids, bound, at, min(at + step, len(ids)))


def merge_lists(lists: Sequence[Sequence[int]]) -> Counter:
    """How many ids lie in exactly the lists of a set, for each set that occurs (as bits).

    A union is the sum of all sets with one of its lists, a difference of those with one list and
    none of the others.
    """
    sizes, heads = Counter(), [0] * len(lists)
    while True:
        left = [(ids[at], k) for k, (ids, at) in enumerate(zip(lists, heads)) if at < len(ids)]
        if not left:
            return sizes
        low = min(left)[0]
        owners = [k for i, k in left if i == low]
        if len(owners) > 1:
            ends = [heads[k] + 1 for k in owners]
        else:
            others = [i for i, _ in left if i > low]
            ends = [gallop(lists[owners[0]], heads[owners[0]], min(others)) if others else len(lists[owners[0]])]
        sizes[sum(1 << k for k in owners)] += ends[0] - heads[owners[0]]
        for k, end in zip(owners, ends):
            heads[k] = end


def _set_sizes(lists: DataFrame, names: Sequence[str]) -> DataFrame:
    """``part``, ``lists`` (bits) and ``documents``: the sizes of all sets over all ranges; 0 is every document."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = []
            for row in batch.to_pylist():
                found += [(row["part"], 0, row["documents"]), *((row["part"], *s) for s in merge_lists([row[n] for n in names]).items())]
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "lists", "documents"), f)) for f in found],
                                             pa.schema([("part", pa.string()), ("lists", pa.int32()), ("documents", pa.int64())]))

    sizes = lists.select("part", "documents", *names).mapInArrow(batches, "part string, lists int, documents long")
    return sizes.groupBy("part", "lists").agg(F.sum("documents").alias("documents"))


def order_counts(sizes: dict[int, int], filters: Sequence[str]) -> Iterator[tuple]:
    """Filter order, step and the counts of ``_COUNTS`` for every order of ``filters``.

    ``sizes`` has the documents of each set of lists: the filters' in turn, then the good and the toxic ones.
    """
    k = len(filters)
    sets = np.array([s for s in sizes if s], np.int64)
    count = np.array([sizes[s] for s in sizes if s], np.int64)
    fails, good, toxic = sets & (1 << k) - 1, sets >> k & 1 == 1, sets >> k + 1 & 1 == 1
    removed = {}
    for own in range(k):
        for before in range(1 << k):
            here = (fails >> own & 1 == 1) & (fails & before == 0)
            removed[own, before] = [int(count[here & also].sum()) for also in (True, good, toxic)]
    unique = [int(count[fails == 1 << own].sum()) for own in range(k)]
    orders = [(order, [sum(1 << f for f in order[:at]) for at in range(k)]) for order in permutations(range(k))]
    shapley = Counter()
    for order, before in orders:
        for own, earlier in zip(order, before):
            shapley[own] += removed[own, earlier][0]
    for order, before in orders:
        kept = sizes.get(0, 0)
        for step, (own, earlier) in enumerate(zip(order, before), 1):
            here, good_lost, toxic_lost = removed[own, earlier]
            kept -= here
            yield ("".join(filters[f] for f in order), step, kept, here, removed[own, 0][0] - here, unique[own], good_lost, toxic_lost, shapley[own])


def audit(failures: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What each filter removes in every order, for each part.

    ``failures`` has ``doc_id``, ``part``, a boolean column for each filter, ``good`` and ``toxic``. The
    result has a row for each part, ``filter_order`` and ``step`` (from 1; its filter is that letter),
    with counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed
    by it), and ``shapley`` (removed by its filter, summed over all orders). Repeated rows count each time; an
    empty table gives no rows.
    """
    names = [*filters, "good", "toxic"]
    sizes = _set_sizes(failing_lists(failures, names), names)
    whole = sizes.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("lists", "documents"))).alias("sizes"))
    kinds = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *((c, pa.int64()) for c in _COUNTS)])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part, sets in zip(*(batch[c].to_pylist() for c in ("part", "sizes"))):
                found = [(part, *row) for row in order_counts(dict(sets), filters)]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind.type) for c, kind in zip(zip(*found), kinds)], schema=kinds)

    return whole.mapInArrow(batches, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _COUNTS))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the text filters overlap on all documents, for each language and order."""
    docs = tables.read(spark, folder, "documents", "doc_id", "text", "lang")
    return audit(document_failures(docs, tables.read(spark, folder, "labels", "doc_id", "quality", "toxic")))
