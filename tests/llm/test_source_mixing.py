from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import documents
from tripflow.llm import source_mixing


def reshared(sizes, weights, share, most):
    """Targets by handing out, again and again, what exceeds a source's most."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, rest = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while rest > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = sum(max(0.0, target[s] - most * sizes[s]) for s in free)
        full = {s for s in free if target[s] >= most * sizes[s]}
        target |= {s: most * sizes[s] for s in full}
        free -= full
    return target


def test_mix_meets_targets(spark):
    sources = ["b", "a", None, "é", "z", "tiny"]
    rows = [(i, "word " * (i * 7 % 50)) for i in range(400)] + [(900, "long " * 3000), (901, None), (902, "one")]
    docs = documents(spark, rows, size="clash", target="clash").drop("source")
    pick = F.when(F.col("doc_id") == 902, "tiny").otherwise(F.element_at(F.array(*[F.lit(s) for s in sources]), (F.col("doc_id") % 5 + 1).cast("int")))
    docs = docs.withColumn("source", pick).withColumn("row", F.monotonically_increasing_id())
    listed, pieces = source_mixing.mix(docs, block_words=64, shards=5)
    listed, pieces = listed.collect(), pieces.collect()
    sizes, taken, by_source = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in listed:
        sizes[r.source] += r.size
    for p in pieces:
        taken[p.row] += p.words
    want = reshared(sizes, source_mixing.WEIGHTS, 1.5, 2)
    assert len(listed) == len(rows) and {p.shard for p in pieces} == set(range(5))
    for r in listed:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        assert taken[r.row] <= 2 * r.size
        by_source[r.source] += taken[r.row]
    assert all(abs(by_source[s] - want[s]) <= 1 for s in sizes)
    again = source_mixing.mix(docs, block_words=64, shards=5)[1].collect()
    assert sorted(again) == sorted(pieces)


def test_quotas_are_split_exactly_and_fairly(spark):
    quotas = [400, 0, 7, 100]
    found = source_mixing.split_quotas(spark.createDataFrame([(quotas,)], "quotas array<long>"), 6).collect()
    assert sorted(r.shard for r in found) == list(range(6))
    assert [sum(r.quotas[i] for r in found) for i in range(4)] == quotas
    assert max(sum(r.quotas) for r in found) - min(sum(r.quotas) for r in found) <= 3
    assert all(40 <= r.quotas[0] <= 90 for r in found)


def test_large_quotas_and_many_shards(spark):
    quotas = [30_000_000_000, 5_000, 20_000_000_000, 3]
    found = source_mixing.split_quotas(spark.createDataFrame([(quotas,)], "quotas array<long>"), 2000).collect()
    assert sorted(r.shard for r in found) == list(range(2000))
    assert [sum(r.quotas[i] for r in found) for i in range(4)] == quotas
    assert all(min(r.quotas) >= 0 and abs(r.quotas[0] - 15_000_000) < 40_000 for r in found)
    spread = sum((r.quotas[0] - 15_000_000) ** 2 for r in found) / 2000
    assert spread == pytest.approx(25_000_000 * 0.6 * 0.4, rel=0.25)


def test_mixed_texts_stay_whole(spark):
    texts = {i: f"a\tb {i}  " + "c " * (i % 40) for i in range(300)}
    docs = documents(spark, [*texts.items(), (1, texts[1]), (None, "e\tf"), (400, None)], words="clash", license="by").withColumn("source", F.col("doc_id") % 3)
    rows = source_mixing.mix_corpus(spark, docs, "").collect()
    assert all(r.text == texts.get(r.doc_id, "e\tf") and len(r.text.split()) == r.words and (r.lang, r.license) == ("en", "by") for r in rows)
    assert {r.source for r in rows} == {0, 1, 2, None} and max(Counter(r.doc_id for r in rows).values()) > 1
    assert source_mixing.mix_corpus(spark, docs.limit(0), "").count() == 0
