import random

import numpy as np
import xxhash

from tests.llm.helpers import components, documents
from tripflow.llm import simhash_dedup as simhash


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("Alpha beta GAMMA delta épsilon zeta eta".split()) for _ in range(rng.choice([1, 2, 3, 4, 5, 200]))) for _ in range(150)]
    texts += [None, "", " \t\n", texts[0], texts[0].upper(), "word " * 70_000] + [t + " end" for t in texts if len(t) > 500]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3])]
    got = simhash.group_documents(documents(spark, rows, fp="clash", root="clash", component="clash")).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    assert sorted((r.doc_id, r.fp % 2**64, r.component_id) for r in got) == sorted((i, prints[i], want[i]) for i, _ in rows)


def test_index_finds_every_close_pair():
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = [centre ^ np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64) for _ in range(5)]
    fps = np.unique(np.concatenate([centre, *near]))
    got = {tuple(sorted(p)) for a, b in simhash.GrayIndex(fps).pairs(2, np.uint64(0), chunk=7) for p in zip(a.tolist(), b.tolist())}
    assert got == {(i, j) for i in range(len(fps)) for j in range(i + 1, len(fps)) if int(fps[i] ^ fps[j]).bit_count() <= 2}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [(2, "one two three four"), (1, "one two three four"), (5, "quite another text here"), (5, "quite another text here"), (None, "x")])
    kept = simhash.keep_one_per_group(spark, docs, "").collect()
    assert sorted((r.doc_id is None, r.doc_id) for r in kept) == [(False, 1), (False, 5), (True, None)]
    assert simhash.keep_one_per_group(spark, docs.limit(0), "").count() == 0
