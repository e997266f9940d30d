import itertools
import random

import numpy as np

from tests.llm.helpers import documents
from tripflow.llm import decontamination


def test_planted_passages_are_found(spark):
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(3000)] + ["the", "of"] * 300

    def fresh(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = {i: fresh(rng.randrange(14, 60)) for i in range(30)}
    rows, want = [], set()
    for doc in range(200):
        words = fresh(rng.randrange(20, 400))
        if doc % 5 == 0:
            item = doc // 5 % 30
            passage = [("other" if i % 9 == 4 else w) for i, w in enumerate(items[item])] if doc % 2 else items[item]
            at = rng.randrange(len(words))
            words[at:at] = passage
            want.add((doc, item))
        rows.append((doc, rng.choice([" ", ", ", "\n"]).join(words).upper()))
    rows += [(900, None), (901, ""), (None, " ".join(items[0])), (0, rows[0][1]), (902, "w1 " * 100_000 + " ".join(items[1]))]
    want.add((902, 1))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(50, None), (51, "too short"), (None, "x " * 30)], "item_id long, text string")
    docs = documents(spark, rows, words="clash", region="clash")
    got = decontamination.leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.leaks(docs.limit(0), benchmark).count() == 0


def test_best_overlap():
    doc = np.array([9, 9, 1, 2, 3, 0, 5, 6, 7, 9])
    assert decontamination.best_overlap(doc, np.array([1, 2, 3, 4, 5, 6, 7]), 2) == (7, 6)
    assert decontamination.best_overlap(np.arange(40), np.where(np.arange(40) % 8 == 7, -1, np.arange(40)), 0) == (39, 35)


def test_short_passages_with_replaced_words_are_found(spark):
    rng = random.Random(14)
    items, rows = [], []
    for number, (length, replaced) in enumerate([(15, 2), (18, 3), (20, 3), (25, 4)] * 40):
        words = [f"i{number}w{i}" for i in range(length)]
        items.append((number, " ".join(words)))
        for i in rng.sample(range(length), replaced):
            words[i] = "other"
        around = [f"d{number}w{i}" for i in range(60)]
        rows.append((number, " ".join(around[:30] + words + around[30:])))
    got = decontamination.leaks(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(len(items))]


def test_seeds_hit_every_similar_stretch():
    for length, replaced in ((10, 1), (11, 2), (15, 2), (16, 3), (21, 4)):
        item = np.arange(length, dtype=np.uint64)
        known = [set(s.tolist()) for s, _ in decontamination.seeds(item)]
        for places in itertools.combinations(range(1, length - 1), replaced):
            doc = item.copy()
            doc[list(places)] += np.uint64(1000)
            assert any(k & set(s.tolist()) for k, (s, _) in zip(known, decontamination.seeds(doc))), places


def test_longest_overlap_counts():
    item = np.arange(15)
    assert decontamination.best_overlap(np.where((item == 6) | (item == 7), -1, item), item, 0) == (15, 13)
    assert decontamination.best_overlap(item + 20, item, 0) == (0, 0)


def test_overlaps_are_reported_in_full_length(spark):
    rng = random.Random(14)
    items = {n: [f"w{n}x{rng.randrange(10**6)}" for _ in range(n)] for n in (10, 40, 299, 900, 3000)}
    rows = [(n, " ".join([*["before"] * 500, *words, *["after"] * 700])) for n, words in items.items()]
    rows += [(5000, " ".join([*items[900][100:850], "other", *items[3000]]))]
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.overlap_words, r.same_words) for r in decontamination.leaks(documents(spark, rows), benchmark).collect()}
    assert got == {(n, n): (n, n) for n in items} | {(5000, 900): (750, 750), (5000, 3000): (3000, 3000)}
