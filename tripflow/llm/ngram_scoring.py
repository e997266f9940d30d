"""Language-model scores of texts by deleted interpolation.

The probability of a word mixes its maximum-likelihood estimates after the word before it and on
its own with a uniform one. The mixture weights depend on how often the context was seen. They
are learned by expectation-maximisation on a part of the training texts that was left out of the
counts ("deleted"), and then used with the counts of all training texts.

Words and word pairs are counted for whole blocks of text: a block sends its distinct keys, packed
and cut into key ranges, and gets back their total counts in the same order. A frequent word is
thus sent once for each block, and no key gathers in one task. The blocks are kept in a table
bucketed by block, so that texts are not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.operators.tables import run_database
from tripflow.session import shuffle_partitions

# Text bytes that one task counts and scores at a time.
BLOCK_BYTES = 16 << 20
ADDED = 0.1
ROUNDS = 100

_BUCKETS = 24
_STEPS = 8
_UNSEEN = -(1 << 10)
_END = np.uint64(2)


def tokens(text: str | None) -> np.ndarray:
    """Even 64-bit hashes of a text's words and of the end that follows them."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    found = np.empty(len(words) + 1, np.uint64)
    found[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    found[-1] = _END
    return found & ~np.uint64(1)


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Odd hashes of word pairs, so that no pair has the key of a word."""
    mixed = (before ^ before >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + word
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB) | np.uint64(1)


class Block:
    """Tokens of some texts with their keys; the first word of a text follows an end."""

    def __init__(self, texts: pa.ChunkedArray):
        found = [tokens(t.as_py()) for t in texts]
        self.sizes = np.array([len(f) for f in found])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]]).astype(np.int64)
        word = np.concatenate(found)
        before = np.concatenate([[_END], word[:-1]])
        every = np.concatenate([word, _pairs(before, word)])
        order = np.argsort(every)
        ordered = every[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        self.keys = ordered[new]
        place = np.empty(len(every), np.int64)
        place[order] = np.cumsum(new) - 1
        self.word, self.pair = place[:len(word)], place[len(word):]
        # An end comes last in every block, so the first text finds its context there too.
        self.before = np.concatenate([self.word[-1:], self.word[:-1]])

    def counts(self, texts: np.ndarray) -> np.ndarray:
        """How often each key occurs in the chosen texts."""
        chosen = np.repeat(texts, self.sizes)
        return np.bincount(np.concatenate([self.word[chosen], self.pair[chosen]]), minlength=len(self.keys))


def _with_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` with ``block``: rows of one task with up to ``BLOCK_BYTES`` of text, deleted ones apart."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, filled = TaskContext.get().partitionId() << 32, np.zeros(2, np.int64)
        for batch in rows:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64) + 1
            deleted = batch["deleted"].to_numpy(zero_copy_only=False).astype(int)
            block = np.empty(len(sizes), np.int64)
            for kind in (0, 1):
                here = deleted == kind
                upto = filled[kind] + np.cumsum(sizes[here])
                block[here] = first + 2 * (upto // BLOCK_BYTES) + kind
                filled[kind] += sizes[here].sum()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block)], [*batch.schema.names, "block"])

    return docs.mapInArrow(batches, "doc_id long, text string, learned boolean, deleted boolean, block long")


def _packed(values: np.ndarray, kind: str) -> bytes:
    return values.astype(kind).tobytes()


def _requests(parts: int):
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def ask(group: pa.Table) -> pa.Table:
        block = Block(group["text"])
        learned, deleted = (group[c].to_numpy() for c in ("learned", "deleted"))
        kept, left_out = block.counts(learned & ~deleted), block.counts(learned & deleted)
        cuts = [0, *np.searchsorted(block.keys, edges), len(block.keys)]
        slices = [(p, slice(a, b)) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table({"block": [group["block"][0].as_py()] * len(slices), "part": pa.array([p for p, _ in slices], pa.int32()),
                         "keys": pa.array([_packed(block.keys[s], "<u8") for _, s in slices], pa.binary()),
                         "kept": pa.array([_packed(kept[s], "<u4") for _, s in slices], pa.binary()),
                         "left_out": pa.array([_packed(left_out[s], "<u4") for _, s in slices], pa.binary())})

    return ask


def _answer(group: pa.Table) -> pa.Table:
    """Total counts of one key range, for each block in the order of its keys.

    The first row also has the range's distinct learned words and its tokens.
    """
    keys = [np.frombuffer(k.as_py(), "<u8") for k in group["keys"]]
    every = np.sort(np.concatenate(keys))
    every = every[np.concatenate([[True], every[1:] != every[:-1]])]
    places = [np.searchsorted(every, k) for k in keys]
    totals = {}
    for name in ("kept", "left_out"):
        totals[name] = np.zeros(len(every), np.int64)
        for place, counts in zip(places, group[name]):
            totals[name][place] += np.frombuffer(counts.as_py(), "<u4")
    words = every & np.uint64(1) == 0
    rest = [0] * (len(keys) - 1)
    learned = totals["kept"] + totals["left_out"]
    return pa.table({
        "block": group["block"], "part": group["part"],
        "kept": pa.array([_packed(totals["kept"][p], "<u8") for p in places], pa.binary()),
        "learned": pa.array([_packed(learned[p], "<u8") for p in places], pa.binary()),
        "distinct": [int((learned[words] > 0).sum()), *rest], "kept_tokens": [int(totals["kept"][words].sum()), *rest],
        "tokens": [int(learned[words].sum()), *rest]})


def _looked_up(answers: pa.Table, column: str) -> np.ndarray:
    parts = answers.select(["part", column]).sort_by("part")[column]
    return np.frombuffer(b"".join(p.as_py() for p in parts), "<u8").astype(np.float64)


def _estimates(block: Block, counts: np.ndarray, total: int, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Context bucket and the three estimates of every token."""
    seen = counts[block.before]
    after = counts[block.pair] / np.maximum(seen, 1)
    return np.minimum(np.log2(seen + 1).astype(int), _BUCKETS - 1), after, counts[block.word] / max(total, 1), 1 / (distinct + 1)


def _level(share: np.ndarray) -> np.ndarray:
    """Probabilities in steps of an eighth of a factor of two; so their number is bounded."""
    return np.where(share > 0, np.rint(_STEPS * np.log2(np.maximum(share, 1e-300))), _UNSEEN).astype(np.int64)


def learn_weights(buckets: np.ndarray, after: np.ndarray, alone: np.ndarray, uniform: float, counts: np.ndarray) -> np.ndarray:
    """Mixture weights of each context bucket by expectation-maximisation on left-out tokens.

    A bucket without such tokens takes the weights of the nearest one with them: with all texts counted,
    a context can be more frequent than any was in training.
    """
    weights = np.full((_BUCKETS, 3), 1 / 3)
    for bucket in np.unique(buckets):
        here = buckets == bucket
        parts = np.stack([after[here], alone[here], np.full(here.sum(), uniform)], axis=1)
        for _ in range(ROUNDS):
            share = parts * weights[bucket]
            share *= (counts[here] / share.sum(axis=1))[:, None]
            # One token for each estimate keeps a rare one possible.
            weights[bucket] = (share.sum(axis=0) + 1) / (counts[here].sum() + 3)
    trained = np.unique(buckets)
    if len(trained):
        weights = weights[trained[np.abs(np.arange(_BUCKETS)[:, None] - trained).argmin(axis=1)]]
    return weights


def score(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` of every row.

    ``docs`` has ``doc_id``, ``text``, ``learned`` (the text is counted) and ``deleted`` (it is left
    out when the weights are learned). A null text is empty and has the end as its only token.
    ``base_score`` is the log10 probability under word frequencies with ``ADDED`` added to each
    count, ``score`` that of the model. Repeated rows are scored, and counted, one by one.
    """
    spark = docs.sparkSession
    name = f"{run_database(spark, 'ngrams')}.texts"
    _with_blocks(docs).write.option("compression", "zstd").bucketBy(shuffle_partitions(spark), "block").saveAsTable(name)
    texts = spark.table(name)
    parts = 4 * texts.select("block").distinct().count() + 1
    asked = texts.groupBy("block").applyInArrow(_requests(parts), "block long, part int, keys binary, kept binary, left_out binary")
    answers = tables.stage(asked.groupBy("part").applyInArrow(
        _answer, "block long, part int, kept binary, learned binary, distinct long, kept_tokens long, tokens long"), "ngram-counts")
    sums = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("distinct", "kept_tokens", "tokens")]).first()
    distinct, kept_tokens, total = sums

    def left_out(texts: pa.Table, counts: pa.Table) -> pa.Table:
        block = Block(texts["text"])
        bucket, after, alone, _ = _estimates(block, _looked_up(counts, "kept"), kept_tokens, distinct)
        chosen = np.repeat(texts["learned"].to_numpy(), block.sizes)
        cells, n = np.unique(np.stack([bucket, _level(after), _level(alone)])[:, chosen], axis=1, return_counts=True)
        return pa.table({"bucket": cells[0], "after": cells[1], "alone": cells[2], "n": n})

    def together(rows: DataFrame, found: DataFrame, function, schema: str) -> DataFrame:
        return rows.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(function, schema)

    is_deleted = F.col("block") % 2 == 1
    cells = together(texts.where(is_deleted), answers.where(is_deleted).select("block", "part", "kept"), left_out,
                     "bucket long, after long, alone long, n long").groupBy("bucket", "after", "alone").agg(F.sum("n").alias("n")).toPandas()
    back = {c: np.where(cells[c] > _UNSEEN, 2.0 ** (cells[c] / _STEPS), 0.0) for c in ("after", "alone")}
    weights = learn_weights(cells["bucket"].to_numpy(int), back["after"], back["alone"], 1 / (distinct + 1), cells["n"].to_numpy(float))
    # Nothing is known to follow a context that was never seen, so there the other estimates share the weight.
    weights[0] *= (0, 1, 1) / weights[0, 1:].sum()

    def scores(texts: pa.Table, counts: pa.Table) -> pa.Table:
        block, learned = Block(texts["text"]), _looked_up(counts, "learned")
        bucket, after, alone, uniform = _estimates(block, learned, total, distinct)
        mixed = weights[bucket, 0] * after + weights[bucket, 1] * alone + weights[bucket, 2] * uniform
        seen = learned[block.word]
        base = np.log10((seen + ADDED) / (total + ADDED * (distinct + 1)))
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": block.sizes, "n_known": np.add.reduceat((seen > 0).astype(np.int64), block.starts),
                         "train_tokens": [total] * len(block.sizes), "base_score": np.add.reduceat(base, block.starts),
                         "score": np.add.reduceat(np.log10(mixed), block.starts)})

    return together(texts, answers.select("block", "part", "learned"), scores,
                    "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _fold(by: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % by


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a tenth of them is held out, another tenth only tunes the weights."""
    docs = tables.read(spark, folder, "documents", "doc_id", "text")
    fold = F.coalesce(_fold(10), F.lit(0))
    found = score(docs.select("doc_id", "text", (fold != 0).alias("learned"), (fold == 1).alias("deleted")))
    return found.select("doc_id", (F.coalesce(_fold(10), F.lit(0)) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
