import math

import numpy as np

from tests.llm.helpers import components
from tripflow.llm import vector_dedup


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal((40, 16))
    near = np.concatenate([centre + rng.standard_normal((40, 16)) * s for s in (0.1, 0.2, 0.3, 0.4)])
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate([*centre, *near, *near[:9], *near[:9] * 2])]
    rows = [(i, v, label) for i, v, label in rows] + [(0, rows[0][1], 0)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [1.0, None] * 8, 1), (903, [math.nan] * 16, 1), (904, rows[0][1], None),
           (905, [math.inf] * 16, 1), (906, [], 0), (907, [1.0, 2.0], 0), (None, rows[0][1], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in vector_dedup.group_vectors(table, recall=0.999999).collect()), key=repr)
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = components(set(ids.tolist()), [(int(ids[a]), int(ids[b])) for a, b in zip(*np.nonzero(linked))])
    want = [(i, int(n), group[i], group[i] == i) for i, n in zip(ids.tolist(), linked.sum(axis=1))]
    want += [(i, 0, i, i is not None) for i, *_ in odd]
    assert linked.any() and got == sorted(want, key=repr)
    assert vector_dedup.group_vectors(table.limit(0)).count() == 0


def test_recall_holds_at_every_size():
    for rows in (1, 10**4, 10**6, 10**9):
        bits, count = vector_dedup.table_shape(rows)
        meet = (1 - math.acos(vector_dedup.MIN_COSINE) / math.pi) ** bits
        assert 1 - (1 - meet) ** count >= vector_dedup.RECALL


def test_single_precision_loses_no_pair_at_the_threshold():
    rng = np.random.default_rng(5)
    first = rng.standard_normal((700, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other = rng.standard_normal((700, 64))
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = 0.93 + rng.uniform(-1e-8, 1e-8, (700, 1))
    units = np.concatenate([first, cosine * first + np.sqrt(1 - cosine**2) * other])
    found = {(int(a), int(b)) for part in vector_dedup.linked_pairs(units, 0.93) for a, b in zip(*part)}
    exact = np.einsum("ij,ij->i", units[:700], units[700:]) >= 0.93
    assert found == {(i, i + 700) for i in np.flatnonzero(exact).tolist()} and 0 < len(found) < 700


def test_recall_over_many_buckets(spark):
    rng = np.random.default_rng(6)
    centre = rng.standard_normal((3000, 32))
    near = centre + rng.standard_normal((3000, 32)) * 0.38
    vectors = np.concatenate([centre, near]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    units = vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    want = int((units @ units.T >= 0.93).sum()) - len(units)
    got = vector_dedup.group_vectors(table).agg({"n_links": "sum"}).first()[0]
    assert vector_dedup.table_shape(len(vectors))[0] > 0 and want > 1000 and 0.96 * want < got <= want
