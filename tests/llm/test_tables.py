import random

from tests.llm.helpers import components
from tripflow.llm import tables


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 500)] + [(5, 5), (600, 601), (601, 600)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    rng.shuffle(links)
    got = {r.id: r.component for r in tables.connected_components(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()}
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert got == {i: c for i, c in components({i for link in links for i in link}, links).items() if i in linked}


def test_lookup_keeps_all_rows_of_a_hot_key(spark):
    rows = spark.createDataFrame([(i, 1 if i % 3 else i) for i in range(3000)] + [(-1, None)], "n long, k long")
    values = spark.createDataFrame([(i, str(i)) for i in range(0, 3000)], "k long, v string")
    got = tables.lookup(rows, values, "k").collect()
    assert sorted((r.n, r.v) for r in got) == [(i, "1" if i % 3 else str(i)) for i in range(3000)]
