import math

import numpy as np
from pyspark.sql import functions as F

from tripflow.llm import top_vectors


def expected(ids, components, queries, k):
    found = []
    for q in queries:
        scores = [(-int(c @ components[q]), i) for i, c in zip(ids, components) if i != ids[q]]
        found += [(ids[q], rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_best_vectors_match_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((900, 12)).astype(np.float32)
    vectors[:200, 3:] = 0
    vectors[300:400] = vectors[200]
    vectors[400:450] = np.round(vectors[400:450])
    vectors[450], vectors[451] = 0, vectors[451] * 500
    ids = [i * 10 - 2000 for i in range(900)]
    odd = [(5, None), (100, [1.0, None] * 6), (7, [math.nan] * 12), (0, [math.inf] * 12), (None, [1.0] * 12), (200000, []), (300, [1.0, 2.0]), (11, [0.5, -1.0])]
    rows = [(i, v.tolist()) for i, v in zip(ids, vectors) if i not in (100, 0, 300)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumns({"width": F.lit("x"), "block": F.lit(None)})
    whole = top_vectors.scaled(table)
    got = top_vectors.search(top_vectors.build_index(whole), whole.where("vec_id % 100 = 0"))
    kept = [i for i, _ in rows]
    components = np.floor(1024 * np.array([v for _, v in rows], np.float64)).astype(np.int64)
    want = expected(kept, components, [at for at, i in enumerate(kept) if i % 100 == 0], 10)
    assert sorted(map(tuple, got.collect())) == sorted([*want, (300, 1, 11, (512 - 2048) * 1024)])
    assert top_vectors.search(top_vectors.build_index(whole.limit(0)), whole).count() == 0


def test_block_search_matches_all_scores():
    rng = np.random.default_rng(3)
    components = np.floor(rng.standard_normal((4000, 16)) * 100).astype(np.int64)
    components[7] = components[1234] * 3
    block = top_vectors.Block(np.arange(4000), components, np.argsort(components, axis=0, kind="stable").T)
    for query in (0, 7, 1234):
        found, scores = block.best(query, components[query], 5)
        every = components @ components[query]
        every[query] = -np.iinfo(np.int64).max  # last; the smallest integer has no negative and would come first
        want = np.lexsort((np.arange(4000), -every))[:5]
        assert found.tolist() == want.tolist() and scores.tolist() == every[want].tolist()
