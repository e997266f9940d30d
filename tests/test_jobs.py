"""Laws of the jobs that keep tables up to date: merges, loads, layouts, streams and explanations."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from tripflow.operators import incremental, quality
from tripflow.operators.layout import clustered
from tripflow.operators.relational import lookup_join
from tripflow.operators.tables import replace_table, run_database, unsorted_partitions
from tripflow.plans import analytics, maintenance, star
from tripflow.sources import paged_api
from tripflow.streaming.jobs import RAW_MESSAGE_SCHEMA, RideWindowJob, topic_glob


@pytest.mark.parametrize("change", [incremental.upsert, incremental.delete_insert])
def test_replacement_keeps_rows_of_the_null_partition(spark, change):
    table = f"{run_database(spark, 'nulls')}.t"
    schema = "k int, v string, p string"
    replace_table(spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", "x"), (4, "d", "y"), (None, "e", "y")], schema), table, ["p"])
    change(spark.createDataFrame([(2, "B", None), (3, "C", "y"), (5, "E", "z")], schema), table, ["k"], ["p"])
    got = sorted((tuple(r) for r in spark.table(table).select("k", "v", "p").collect()), key=repr)
    assert got == sorted([(1, "a", None), (2, "B", None), (3, "C", "y"), (4, "d", "y"), (None, "e", "y"), (5, "E", "z")], key=repr)
    assert incremental.expire_partitions(spark, table, "p", "2020-01-01") == []


def test_a_hot_day_spreads_over_tasks(spark):
    rows = spark.range(40_000).withColumn("day", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = clustered(rows, ["day"]).groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sizes[1] == 40_000 and sizes[0] < 0.25 * 40_000


def test_stream_survives_restarts_and_empty_topics(spark, data_dir, tmp_path):
    messages = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ride_messages.parquet"))
    # Made-up payloads: text after the object makes a message malformed.
    bad = spark.createDataFrame([(0, 10**9 + i, None, p) for i, p in enumerate(['{"PULocationID": 1} x', '{"a": 1} {"b": 2}', "[1]"])], RAW_MESSAGE_SCHEMA)
    topic = f"{tmp_path}/topic"
    spark.createDataFrame([], RAW_MESSAGE_SCHEMA).write.parquet(topic)
    job = RideWindowJob(spark, f"{tmp_path}/parts")
    job.run(topic)
    assert job.tumbling_counts().count() == job.session_counts().count() == job.malformed_count() == 0
    cut = messages.agg(F.percentile_approx("publish_time", 0.5)).first()[0]
    for part in (messages.where(F.col("publish_time") <= cut), messages.where(F.col("publish_time") > cut), bad):
        part.coalesce(1).write.mode("append").parquet(topic)
        job = RideWindowJob(spark, f"{tmp_path}/parts")
        job.run(topic)
    once = RideWindowJob(spark, f"{tmp_path}/once")
    once.run(topic_glob(os.path.join(data_dir, "sf0.001")))
    assert job.malformed_count() == once.malformed_count() + 3
    for result in ("tumbling_counts", "session_counts", "closed_sessions", "tip_totals"):
        assert sorted(map(tuple, getattr(job, result)().collect())) == sorted(map(tuple, getattr(once, result)().collect()))


MONTHS = ["2019-03", "2019-04", "2019-05"]


@pytest.fixture
def few_months(spark, data_dir, tmp_path):
    """The trip tables cut to three monthly files, with the lookups."""
    for table in ("green_tripdata", "yellow_tripdata", "taxi_zones", "payment_types"):
        rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet"))
        if "filename" in rows.columns:
            rows = rows.where(F.regexp_extract("filename", r"\d{4}-\d{2}", 0).isin(MONTHS))
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def _fact_rows(spark, folder, first, last):
    green, yellow, zones, payments = star.raw_trips(spark, folder)
    chosen = F.regexp_extract("filename", r"\d{4}-\d{2}", 0).between(first, last)
    trips = star.union_services(star.stage_green(green.where(chosen)), star.stage_yellow(yellow.where(chosen)))
    return star.enrich_trips(star.clean_trips(trips, payments), zones).collect()


def test_screened_inserts_add_what_plain_ones_add(spark):
    schema = "k string, v int, day date"
    day = [dt.date(2020, 1, d) for d in range(1, 6)]
    batches = [[(f"{i % 5}-{i}", load, day[i % 5]) for i in range(load * 300, load * 300 + 500)] * (load + 1) for load in range(3)]
    batches += [[("none", 3, None)], [("none", 4, None), ("0-0", 4, day[0]), (None, 4, day[1])], batches[0], []]
    db = run_database(spark, "screened")
    for name in ("screened", "plain"):
        replace_table(spark.createDataFrame([], schema), f"{db}.{name}", ["day"])
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, schema)
        added = incremental.insert_screened(batch, f"{db}.screened", "k", "day", str(number)).count()
        assert added == incremental.insert_new(batch, f"{db}.plain", "k").count()
    got, want = (sorted(map(tuple, spark.table(f"{db}.{name}").collect()), key=repr) for name in ("screened", "plain"))
    assert got == want


def test_rewritten_partitions_keep_few_files(spark):
    table = f"{run_database(spark, 'files')}.t"
    rows = spark.range(4000).select("id", (F.col("id") % 4).alias("part"), F.lit(0).alias("v"))
    replace_table(rows, table, ["part"])
    for change in range(1, 4):
        incremental.upsert(rows.where(F.col("id") % 7 == change).withColumn("v", F.lit(change)), table, ["id"], ["part"])
    files = spark.table(table).select("part", F.input_file_name().alias("file")).distinct().count()
    assert files <= 4 + spark.range(1).rdd.ctx.defaultParallelism and spark.table(table).count() == 4000


@pytest.mark.parametrize("limit", [0, 12, 1000])
def test_inserts_look_up_rows_of_the_same_scope(spark, monkeypatch, limit):
    monkeypatch.setattr(incremental, "BROADCAST_ROW_LIMIT", limit)
    table, schema = f"{run_database(spark, 'scoped')}.t", "k int, v int"
    # Key 105 lies in the table under a value of v that the batch lacks, so it isn't looked up.
    replace_table(spark.createDataFrame([(i, i // 10) for i in range(20)] + [(105, 9)], schema), table)
    batch = spark.createDataFrame([(i, i // 10) for i in range(25)] + [(24, 2), (None, 0), (105, 2)], schema)
    added = incremental.insert_new(batch, table, "k", F.col("v"))
    want = [(20, 2), (21, 2), (22, 2), (23, 2), (24, 2), (24, 2), (105, 2), (None, 0)]
    assert sorted(map(tuple, added.collect()), key=repr) == sorted(want, key=repr)
    assert spark.table(table).count() == 21 + len(want)


def test_inserts_do_not_shuffle_the_keys_of_a_full_table(spark, monkeypatch):
    joins, keep, setting = [], incremental.set_aside, "spark.sql.autoBroadcastJoinThreshold"

    def planned(df):
        joins.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df)

    monkeypatch.setattr(incremental, "set_aside", planned)
    monkeypatch.setattr(incremental, "BROADCAST_ROW_LIMIT", 100)
    table = f"{run_database(spark, 'full')}.t"
    replace_table(spark.range(5000).select("id", F.lit(1).alias("month")), table)
    # Nearly all rows are of a new month; 50 are of the month that fills the table, and 20 of these are there.
    late = spark.range(4980, 5030).select("id", F.lit(1).alias("month"))
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        added = incremental.insert_new(spark.range(10_000, 13_000).select("id", F.lit(2).alias("month")).union(late), table, "id", F.col("month"))
    finally:
        spark.conf.set(setting, before)
    assert "BroadcastHashJoin" in joins[0] and "SortMergeJoin" not in joins[0]
    assert added.count() == 3030 and spark.table(table).count() == 8030


@pytest.mark.parametrize("limit", [100, 100_000])
def test_inserts_read_the_table_once_for_its_keys(spark, monkeypatch, limit):
    read, plan = [], lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(incremental, "BROADCAST_ROW_LIMIT", limit)
    for name in ("set_aside", "has_at_most", "small_side"):
        monkeypatch.setattr(incremental, name, lambda df, *rows, keep=getattr(incremental, name): read.append(plan(df)) or keep(df, *rows))
    table = f"{run_database(spark, 'once')}.t"
    replace_table(spark.range(1000).select("id", F.lit(1).alias("month"), F.lit("stored").alias("place")), table)
    batch = spark.range(980, 1500).select("id", F.when(F.col("id") < 1020, 1).otherwise(2).alias("month"), F.lit("new").alias("place"))
    added = incremental.insert_new(batch, table, "id", F.col("month"))
    assert sum(text.count("Relation spark_catalog") for text in read) == 1
    assert sorted(r.id for r in added.collect()) == list(range(1000, 1500)) and spark.table(table).count() == 1500


def test_stored_batches_are_not_copied(spark, monkeypatch):
    copied, keep = [], incremental.set_aside
    monkeypatch.setattr(incremental, "set_aside", lambda df: copied.append(df.columns) or keep(df))
    db = run_database(spark, "stored")
    for name, first in (("t", 0), ("batch", 5)):
        replace_table(spark.range(first, first + 10).select("id", F.lit(name).alias("v"), (F.col("id") % 2).alias("p")), f"{db}.{name}", ["p"])
    incremental.upsert(spark.table(f"{db}.batch"), f"{db}.t", ["id"], ["p"], stored=True)
    assert {r.id: r.v for r in spark.table(f"{db}.t").collect()} == {i: "t" if i < 5 else "batch" for i in range(15)}
    assert not any("v" in columns for columns in copied)


def test_grouped_rows_are_written_without_a_sort(spark):
    table = f"{run_database(spark, 'grouped')}.t"
    replace_table(spark.range(10).select("id", (F.col("id") % 2).alias("p")), table, ["p"], grouped=True)
    insert = f"EXPLAIN INSERT INTO {table} SELECT id, id % 3 FROM range(9)"
    with unsorted_partitions(spark):
        assert "Sort" not in spark.sql(insert).first()[0]
    assert "Sort" in spark.sql(insert).first()[0] and spark.table(table).count() == 10


def test_only_partitions_with_replaced_rows_are_rewritten(spark):
    table = f"{run_database(spark, 'touched')}.t"
    schema = "k int, v string, p string"
    replace_table(spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], schema), table, ["p"])

    def files():
        return {r.k: r.file for r in spark.table(table).select("k", F.input_file_name().alias("file")).collect()}

    before = files()
    incremental.upsert(spark.createDataFrame([(2, "B", "y"), (3, "c", "x"), (4, "d", "z")], schema), table, ["k"], ["p"])
    after = files()
    assert after[1] == before[1] and after[2] != before[2]
    assert sorted(map(tuple, spark.table(table).select("k", "v", "p").collect())) == [(1, "a", "x"), (2, "B", "y"), (3, "c", "x"), (4, "d", "z")]


def test_clean_trips_lie_in_ranges_of_pickup_time(spark, data_dir):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        trips = star.clean_trips_from(spark, os.path.join(data_dir, "sf0.001"))
        ranges = trips.groupBy(F.spark_partition_id()).agg(F.min("pickup_datetime").alias("first"), F.max("pickup_datetime").alias("last")).orderBy("first").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(ranges) > 1 and all(a.last <= b.first for a, b in zip(ranges, ranges[1:]))


def test_more_trips_are_cleaned_in_more_ranges(spark, monkeypatch):
    own = {"pickup_datetime": F.timestamp_seconds(F.col("id") % 4000).cast("timestamp_ntz"), "dropoff_datetime": F.timestamp_seconds("id").cast("timestamp_ntz")}
    trips = spark.range(8000).select(*[own.get(c, F.col("id") % 1 + 1).alias(c) for c in star.UNIONED_COLUMNS])
    payments = spark.createDataFrame([(1, "Card")], "payment_type_id int, payment_type_name string")
    before = star.clean_trips(trips, payments)
    monkeypatch.setattr(star, "RANGE_TRIPS", 200)
    after = star.clean_trips(trips, payments)
    assert after.count() == 4000
    largest = after.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 2 * 200
    # Even where fewer ranges than shuffle partitions are needed, Spark doesn't merge them.
    monkeypatch.setattr(star, "RANGE_TRIPS", 2000)
    assert star.clean_trips(trips, payments).rdd.getNumPartitions() >= 5
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_paged_api_ends_at_the_first_empty_page(spark, tmp_path):
    def serve(counts):
        for page, records in counts.items():
            (tmp_path / f"{page}.json").write_text(json.dumps([{"vendor_name": f"{page}-{i}", "Tip_Amt": 1.5} for i in range(records)]))
        return paged_api.ingest_new_records(spark, f"file://{tmp_path}/{{page}}.json", table, wave=2)

    table = f"{run_database(spark, 'pages')}.rides"
    assert serve({1: 3, 2: 3, 3: 3, 4: 3, 5: 1, 6: 0, 7: 2}).count() == 13
    assert serve({5: 3}).select("run", "page_number", "record_index", "vendor_name").collect() == [(2, 5, 1, "5-1"), (2, 5, 2, "5-2")]
    assert serve({}).count() == 0
    assert serve({6: 1}).count() == 3 and spark.table(table).select("vendor_name").distinct().count() == 18


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_filters_on_either_zone_skip_files(spark, data_dir, folder):
    trips = spark.read.parquet(os.path.join(data_dir, folder, "yellow_tripdata.parquet"))
    got = maintenance.two_key_clustered_trips(spark, os.path.join(data_dir, folder)).collect()
    for role, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        rows = [r for r in got if r.role == role]
        assert {r.zone_id: r.trip_count for r in rows} == {r[column]: r["count"] for r in trips.groupBy(column).count().collect()}
        assert all(1 <= r.files_to_read <= r.file_count and r.file_count >= 16 for r in rows)
        assert sum(r.files_to_read for r in rows) <= 0.6 * sum(r.file_count for r in rows)


def test_trailing_counts_match_the_trips(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    days = {}
    for r in spark.read.parquet(f"{folder}/yellow_tripdata.parquet").select("tpep_pickup_datetime", "PULocationID", "DOLocationID").collect():
        days.setdefault(r[0].date(), []).append((r[1], r[2]))
    got = analytics.trailing_route_counts(spark, folder).collect()
    assert {r.pickup_date: r.trip_count for r in got} == {day: len(trips) for day, trips in days.items()}
    for r in got:
        routes = {t for day, trips in days.items() if 0 <= (r.pickup_date - day).days < 28 for t in trips}
        assert r.pickup_zones == len({zone for zone, _ in routes})
        assert abs(r.approx_routes - len(routes)) <= (5 if len(routes) < 100 else len(routes) / 10)


def test_hot_keys_of_a_large_lookup_spread_over_tasks(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 != 1, F.col("id") % 4000)
    trips = spark.range(0, 30_000, 1, 8).withColumn("zone", key)
    zones = spark.range(3000).select(F.col("id").alias("zone"), F.concat(F.lit("z"), "id").alias("name"))
    for how in ("left", "inner"):
        found = lookup_join(trips, zones, "zone", how, rows=1000)
        want = {r.id: None if r.zone is None or r.zone >= 3000 else f"z{r.zone}" for r in trips.collect()}
        assert found.count() == sum(how == "left" or name is not None for name in want.values())
        assert all(want[r.id] == r.name for r in found.collect())
        assert found.where("zone = 7").groupBy(F.spark_partition_id()).count().count() == 8


def test_checks_are_counted_during_the_write(spark):
    def declare(df):
        return [quality.not_null(df, "v", "t"), quality.positive(df, "v", "t"), quality.unique(df, "k", "t"), quality.non_negative(df, "k", "t")]

    rows = spark.range(0, 1000, 1, 4).select((F.col("id") % 900).alias("k"), F.when(F.col("id") % 3 != 0, F.col("id") - 100).alias("v"))
    db = run_database(spark, "checked")
    for data in (rows, rows.groupBy("k", "v").count(), rows.limit(0), rows.where("v = -5000")):
        table, summary = quality.write_checked(data, f"{db}.t", declare)
        assert sorted(summary.collect()) == sorted(quality.summarize(declare(table)).collect())
        assert sorted(map(tuple, table.collect()), key=repr) == sorted(map(tuple, data.collect()), key=repr)
