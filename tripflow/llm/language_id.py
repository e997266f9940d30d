"""Language identification by averaged subword embeddings and a linear softmax.

A text is lower-cased, everything but letters becomes a space, and every run of 2, 3 or 4 bytes
is hashed to one of ``BUCKETS`` embeddings; their mean feeds a softmax over the languages seen
in training. The model learns by stochastic gradient descent on the whole texts of at most
``SAMPLE_ROWS`` labelled documents, shared among the languages. A part of them is set aside to fit the
softmax temperature and the score below which a prediction is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.llm import tables
from tripflow.operators.relational import small_side

UNDETERMINED = "und"
SAMPLE_ROWS = 2000
FALSE_REJECTS = 0.001
BUCKETS = 1 << 16

_DIM = 16
_EPOCHS = 6
_RATE = 0.6
_SLICE = 1 << 17
_LETTER = re.compile(r"[^\W\d_]")
# ASCII bytes that are not letters become spaces; all bytes of other characters stay.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: str) -> np.ndarray:
    """Embedding numbers of all runs of 2 to 4 bytes of a text's letters."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS_ONLY).split()
    line = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    runs, out = line, []
    for n in (1, 2, 3):
        runs = runs[:-1] | line[n:] << np.uint32(8 * n)
        out.append((runs + np.uint32(n)) * np.uint32(2654435761) >> np.uint32(16))
    return np.concatenate(out)


@dataclass
class LanguageModel:
    """Per-embedding logits of each language, and the score below which a prediction is rejected."""

    languages: list[str]
    logits: np.ndarray
    least_score: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the prediction is rejected."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, True
        found = subwords(text)
        total = np.zeros(len(self.languages))
        for at in range(0, len(found), _SLICE):
            total += self.logits[found[at:at + _SLICE]].sum(axis=0, dtype=np.float64)
        shares = _softmax(total / len(found))
        best = int(shares.argmax())
        return self.languages[best], float(shares[best]), bool(shares[best] < self.least_score)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """Train on texts and their languages; every fifth text only calibrates."""
    return fit_counts([(*np.unique(subwords(t), return_counts=True), y) for t, y in zip(texts, labels) if t and _LETTER.search(t)], seed)


def fit_counts(rows: list[tuple[np.ndarray, np.ndarray, str]], seed: int = 7) -> LanguageModel:
    """Train on the distinct subwords of texts, with how often each occurs and the text's language."""
    languages = sorted({y for *_, y in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), 0.0)
    data = [(ids, counts / counts.sum(), languages.index(y)) for ids, counts, y in rows]
    held = data[::5]
    train = [x for i, x in enumerate(data) if i % 5] or data
    rng = np.random.default_rng(seed)
    embed = rng.uniform(-1 / _DIM, 1 / _DIM, (BUCKETS, _DIM))
    weight = np.zeros((_DIM, len(languages)))
    steps, total = 0, _EPOCHS * len(train)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(train)):
            ids, share, y = train[i]
            rate = _RATE * (1 - steps / total)
            hidden = share @ embed[ids]
            error = _softmax(hidden @ weight)
            error[y] -= 1
            back = weight @ error
            weight -= rate * np.outer(hidden, error)
            embed[ids] -= rate * np.outer(share * len(ids) ** 0.5, back)
            steps += 1
    logits = embed @ weight
    raw = np.array([share @ logits[ids] for ids, share, _ in held])
    truth = np.array([y for *_, y in held])
    at = np.arange(len(truth))
    heat = min(np.geomspace(1, 20, 40), key=lambda t: -np.log(_softmax(raw / t)[at, truth] + 1e-12).mean())
    shares = _softmax(raw / heat)
    right = shares.max(axis=1)[shares.argmax(axis=1) == truth]
    # Half the score that all but a few of the right held-out predictions reach.
    least = 0.5 * float(np.quantile(right, FALSE_REJECTS)) if len(right) else 0.0
    return LanguageModel(languages, (logits / heat).astype(np.float32), max(least, 1 / len(languages) if len(languages) > 1 else 0))


def train(docs: DataFrame, learn_from: Column) -> LanguageModel:
    """Fit on at most ``SAMPLE_ROWS`` labelled documents, chosen by a hash so that reruns agree.

    Each language gets an equal share of them, and one document at least. Texts are counted in the
    tasks; only the counts of their subwords, at most ``BUCKETS`` for a text, reach the driver.
    """
    place = F.xxhash64("doc_id", "lang")
    labelled = docs.where(learn_from & F.col("lang").isNotNull())
    sizes = labelled.groupBy("lang").count()
    share = max(1, SAMPLE_ROWS // max(1, sizes.count()))
    labelled = labelled.where(F.col("text").rlike(r"\p{L}"))
    # A range of places that holds about twice a language's share, so that a frequent one gathers no more than others.
    near = (F.col("place") / 2.0**64 + 0.5) * F.col("count") <= 2 * share
    places = labelled.select("lang", place.alias("place")).join(small_side(sizes), "lang").where(near)
    order = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    first = places.select("lang", "place").distinct().withColumn("order", order).where(F.col("order") <= share)
    chosen = [r.place for r in first.select("place").collect()]

    @F.arrow_udf("array<int>")
    def distinct(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(subwords(t.as_py())).astype(np.int32) for t in texts], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(subwords(t.as_py()), return_counts=True)[1].astype(np.int32) for t in texts], pa.list_(pa.int32()))

    sample = labelled.where(place.isin(chosen)).select(place.alias("place"), "lang", distinct("text").alias("ids"), counts("text").alias("counts")).toArrow()
    sample = sample.sort_by([("place", "ascending"), ("lang", "ascending")])
    return fit_counts([(np.array(i.values), np.array(n.values), y.as_py()) for i, n, y in zip(sample["ids"], sample["counts"], sample["lang"])])


def identified(spark: SparkSession, model: LanguageModel, text: Column | str = "text") -> Column:
    """Prediction for a text column: a struct of ``lang``, ``score`` and ``rejected``.

    A text that is null or has no letter gives ``und`` with score 0 and is rejected.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        kinds = {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], k) for i, k in enumerate(kinds.values())], list(kinds))

    return predict(text)


def _remainder(by: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % by


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is never learned from."""
    docs = tables.read(spark, folder, "documents", "doc_id", "text", "lang")
    model = train(docs, _remainder(5) != 0)
    found = docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), identified(spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language is recognised, with their columns as they were."""
    model = train(docs, F.lit(True))
    return docs.where(~identified(spark, model).getField("rejected"))
