import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import documents
from tripflow.llm import ngram_scoring


def test_scores_match_counts(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choice(words[i % 3::3]) for _ in range(rng.randrange(60))) for i in range(120)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(200, None), (201, ""), (202, "Unseen W1 w1"), (3, texts[3])]
    docs = documents(spark, rows, block="clash", score="clash").withColumns(
        {"learned": F.col("doc_id") % 4 != 0, "deleted": F.col("doc_id") % 4 == 1})
    got = {r.doc_id: r for r in ngram_scoring.score(docs.select("doc_id", "text", "learned", "deleted")).collect()}
    split = {i: (t or "").lower().split() + [""] for i, t in rows}
    counts = Counter(w for i, _ in rows if i % 4 for w in split[i])
    total = sum(counts.values())
    for i, text in split.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(text), sum(w in counts for w in text), total)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score < 0
    # The words of a text follow each other in a way that single counts do not see.
    held = [r for i, r in got.items() if i % 4 == 0 and i < 200]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_weights_follow_the_source_of_the_words():
    after, alone, n = np.array([0.9, 0.0, 0.0]), np.array([0.01, 0.2, 0.0]), np.array([700.0, 200.0, 100.0])
    weights = ngram_scoring.learn_weights(np.zeros(3, int), after, alone, 1e-3, n)
    assert weights[0].sum() == pytest.approx(1)
    assert np.allclose(weights[0], [0.7, 0.2, 0.1], atol=0.02)


def test_nothing_to_learn_from(spark):
    docs = documents(spark, [(1, "a b")]).select("doc_id", "text", F.lit(False).alias("learned"), F.lit(False).alias("deleted"))
    only = ngram_scoring.score(docs).first()
    assert (only.n_tokens, only.n_known, only.train_tokens, only.base_score) == (3, 0, 0, 0.0)
    assert ngram_scoring.score(docs.limit(0)).count() == 0


def test_scores_change_smoothly_with_the_training_texts(spark):
    found = []
    for n in (1000, 1080):
        docs = documents(spark, [(i, "one two") for i in range(n)]).select("doc_id", "text", F.lit(True).alias("learned"), (F.col("doc_id") % 10 == 1).alias("deleted"))
        found.append(ngram_scoring.score(docs).first().score)
    assert found[0] == pytest.approx(found[1], abs=0.01) and found[0] > -0.1


def test_untrained_buckets_follow_the_nearest_one():
    after, alone, n = np.array([0.9, 0.1, 0.0]), np.array([0.01, 0.2, 0.3]), np.array([700.0, 200.0, 100.0])
    weights = ngram_scoring.learn_weights(np.array([3, 6, 6]), after, alone, 1e-3, n)
    assert np.allclose(weights.sum(axis=1), 1)
    assert (weights[:5] == weights[3]).all() and (weights[5:] == weights[6]).all() and (weights[3] != weights[6]).any()
