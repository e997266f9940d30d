"""Brute-force and property checks of the library's own operators on small hand-built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tripflow.functions.casts import lenient_int, strict_int
from tripflow.functions.hashing import row_hash_hex
from tripflow.functions.time import duration_minutes, shift_years
from tripflow.operators import incremental as inc
from tripflow.operators import quality as q
from tripflow.operators.prefix import prefix_max
from tripflow.operators.tables import replace_table, run_database
from tripflow.streaming.windows import mark_late, session_counts


def test_prefix_max_matches_brute_force_with_a_hot_group(spark):
    rng = random.Random(5)
    # A third of the rows share one group, the rest spread over a few others; NULL values included.
    data = []
    for i in range(600):
        g = 0 if i % 3 == 0 else rng.randint(1, 4)
        v = None if rng.random() < 0.1 else rng.randint(0, 1000)
        data.append((g, i, v))
    df = spark.createDataFrame(data, "g int, o int, v int")
    for inclusive in (False, True):
        got = {(r.g, r.o): r.prefix_max for r in prefix_max(df, "v", ["o"], ["g"], inclusive, chunks=7).collect()}
        for g in range(5):
            best = None
            for _, o, v in sorted((d for d in data if d[0] == g), key=lambda d: d[1]):
                if inclusive and v is not None:
                    best = v if best is None else max(best, v)
                assert got[(g, o)] == best
                if not inclusive and v is not None:
                    best = v if best is None else max(best, v)


def _messages(spark, rows):
    return spark.createDataFrame(rows, "publish_time timestamp, partition_id int, offset_id bigint, "
                                       "event_time timestamp, PULocationID int").withColumn("lpep_pickup_datetime", F.lit(0))


def test_lateness_follows_message_order(spark):
    t0 = dt.datetime(2019, 10, 1, 12, 0, 0)
    s = dt.timedelta(seconds=1)
    rows = [
        (t0, 0, 0, t0 + 100 * s, 1),
        (t0 + s, 0, 1, t0 + 96 * s, 1),   # 4 s behind: kept
        (t0 + 2 * s, 0, 2, t0 + 94 * s, 1),  # 6 s behind: late
        (t0 + 3 * s, 0, 3, t0 + 95 * s, 1),  # exactly 5 s behind: kept
        (t0 + 4 * s, 0, 4, t0 + 200 * s, 1),
    ]
    late = {r.offset_id: r.is_late for r in mark_late(_messages(spark, rows)).collect()}
    assert late == {0: False, 1: False, 2: True, 3: False, 4: False}
    seeded = {r.offset_id: r.is_late for r in mark_late(_messages(spark, rows), prior_max=t0 + 300 * s).collect()}
    assert all(seeded[o] for o in (0, 1, 2, 3, 4))


def test_sessions_split_only_on_gaps_over_five_minutes(spark):
    t0 = dt.datetime(2019, 10, 1, 12, 0, 0)
    m = dt.timedelta(minutes=1)
    times = [t0, t0 + 5 * m, t0 + 10 * m + dt.timedelta(seconds=1), t0 + 11 * m]
    rows = [(t0, 0, i, t, 7) for i, t in enumerate(times)] + [(t0, 1, 0, t0, None)]
    out = sorted((r.PULocationID or -1, r.window_start, r.window_end, r.num_trips)
                 for r in session_counts(_messages(spark, rows)).collect())
    assert out == [(-1, t0, t0 + 5 * m, 1), (7, t0, t0 + 10 * m, 2), (7, times[2], times[3] + 5 * m, 2)]


def test_casts_and_time_functions(spark):
    df = spark.createDataFrame([("1.0",), ("2.5",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(lenient_int("s")).collect()] == [1, 3, None, None]
    with pytest.raises(Exception):
        df.select(strict_int("s")).collect()
    t = spark.createDataFrame([(dt.datetime(2020, 1, 1, 0, 0, 50), dt.datetime(2020, 1, 1, 0, 1, 10),
                                dt.datetime(2020, 2, 29, 10, 0))], "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz")
    r = t.select(duration_minutes("a", "b"), duration_minutes("b", "a"), shift_years("c", 2)).first()
    assert (r[0], r[1], r[2]) == (1, -1, dt.datetime(2022, 2, 28, 10, 0))


def test_hash_without_separator_collides_and_null_is_empty(spark):
    df = spark.createDataFrame([("1", "23", None), ("12", "3", None)], "a string, b string, f double")
    h = [r[0] for r in df.select(row_hash_hex([("a", "text"), ("b", "text"), ("f", "money")])).collect()]
    assert h[0] == h[1]
    import hashlib
    assert h[0] == hashlib.md5(b"123").hexdigest()


@pytest.mark.parametrize("limit", [1, 100])
def test_relationships_are_counted_in_the_scan_of_the_other_checks(spark, monkeypatch, limit):
    monkeypatch.setattr(q, "BROADCAST_ROW_LIMIT", limit)
    table = f"{run_database(spark, 'related')}.t"
    replace_table(spark.createDataFrame([(1, 1), (2, 9), (2, None), (None, 9), (8, 2), (8, 2)], "a int, b int"), table)
    rows, parent = spark.table(table), spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
    checks = [q.not_null(rows, "a", "t"), q.relationship(rows, "a", parent, "id", "t"), q.relationship(rows, "b", parent, "id", "t")]
    summary = q.summarize(checks)
    assert {(r.check_name, r.column_name): r.failures for r in summary.collect()} == {
        ("not_null", "a"): 1, ("relationships", "a"): 2, ("relationships", "b"): 2}
    assert [c.violations.count() for c in checks] == [1, 2, 2]
    scans = summary._jdf.queryExecution().optimizedPlan().toString().count("Relation spark_catalog")
    assert scans == (1 if limit == 100 else 3)


def test_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(1, "Green"), (1, "Blue"), (None, "Yellow")], "id int, s string")
    summary = {(r.check_name, r.column_name): (r.failures, r.status) for r in q.summarize([
        q.not_null(df, "id", "t"), q.unique(df, "id", "t"), q.accepted_values(df, "s", ["Green", "Yellow"], "t"),
        q.unique_combination(df, ["id"], "t"), q.positive(df, "id", "t"),
    ]).collect()}
    assert summary[("not_null", "id")] == (1, "fail")
    assert summary[("unique", "id")] == (1, "fail")
    assert summary[("accepted_values", "s")] == (1, "fail")
    assert summary[("positive", "id")] == (0, "pass")
    with pytest.raises(q.DataTestFailure):
        q.require([q.not_null(df, "id", "t")])


def _trips(spark, rows):
    return spark.createDataFrame(rows, "k int, v string, month date")


def test_upsert_replaces_inserts_and_rejects_repeats(spark):
    db = run_database(spark, "t_upsert")
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    replace_table(_trips(spark, [(1, "a", jan), (2, "b", jan), (3, "c", feb)]), f"{db}.t", ["month"])
    # Key 2 moves from January to February; January keeps key 1 only.
    inc.upsert(_trips(spark, [(2, "B", feb), (4, "d", feb)]), f"{db}.t", ["k"], ["month"])
    got = sorted(tuple(r) for r in spark.table(f"{db}.t").collect())
    assert got == [(1, "a", jan), (2, "B", feb), (3, "c", feb), (4, "d", feb)]
    with pytest.raises(inc.RepeatedKeyError):
        inc.upsert(_trips(spark, [(5, "x", feb), (5, "y", feb)]), f"{db}.t", ["k"], ["month"])


def test_delete_insert_drops_emptied_partitions(spark):
    db = run_database(spark, "t_delins")
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    replace_table(_trips(spark, [(1, "a", jan), (2, "b", feb), (None, "n", feb)]), f"{db}.t", ["month"])
    inc.delete_insert(_trips(spark, [(1, "x", feb), (1, "y", feb), (None, "m", feb)]), f"{db}.t", ["k"], ["month"])
    got = sorted((tuple(r) for r in spark.table(f"{db}.t").collect()), key=repr)
    assert sorted(got, key=repr) == sorted([(2, "b", feb), (None, "n", feb), (1, "x", feb), (1, "y", feb),
                                            (None, "m", feb)], key=repr)
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {db}.t").collect()] == ["month=2020-02-01"]
