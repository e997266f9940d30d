"""Analytical questions over raw trip tables and the revenue mart.

Each function reads what it needs from an input folder and returns a small report.
Filters are written on raw columns so they reach the Parquet scan; lookups are joined
through size-checked broadcasts; top-k answers use an explicit total order for ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.time import duration_hours, file_period
from tripflow.operators.layout import rows_per_partition, with_day, write_partitioned
from tripflow.operators.relational import filter_days, lookup_join, small_side, top_k
from tripflow.operators.summaries import daily_summaries, numbered_values, trailing_counts
from tripflow.operators.tables import replace_table, run_database
from tripflow.plans import star
from tripflow.session import read_table, scratch_dir, use_utc


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def key_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Row count and exact distinct non-null count of the pickup zone and dispatching base columns."""
    parts = []
    for table, col in (("yellow_tripdata", "PULocationID"), ("fhv_tripdata", "dispatching_base_num")):
        df = _t(spark, root, table)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.col(col).cast("string")).alias("distinct_count"),
            ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "row_count", "distinct_count")
        )
    return parts[0].unionByName(parts[1])


def zero_fare_count(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips whose fare is exactly zero."""
    return _t(spark, root, "yellow_tripdata").where(F.col("fare_amount") == 0).agg(
        F.count(F.lit(1)).alias("zero_fares")
    )


def best_revenue_zone(mart: DataFrame, service: str, year: int) -> DataFrame:
    """The pickup zone with the highest yearly revenue for one service; ties to the smaller name."""
    rows = mart.where(
        (F.col("service_type") == service)
        & (F.col("revenue_month") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
        & (F.col("revenue_month") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))
    )
    totals = rows.groupBy("pickup_zone").agg(F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("total_revenue"))
    return top_k(totals, [F.col("total_revenue").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last()], 1)


def best_revenue_zone_year(spark: SparkSession, root: str) -> DataFrame:
    return best_revenue_zone(star.mart_from(spark, root), "Green", 2020)


def monthly_trips(mart: DataFrame, service: str, month: str) -> DataFrame:
    """Trips of one service in one month summed from the mart; 0 when there are none."""
    rows = mart.where((F.col("service_type") == service) & (F.col("revenue_month") == F.lit(month).cast("date")))
    return rows.agg(F.coalesce(F.sum("total_monthly_trips"), F.lit(0)).cast("bigint").alias("trips"))


def monthly_trip_total(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trips(star.mart_from(spark, root), "Yellow", "2019-10-01")


def trips_on_day(spark: SparkSession, root: str, day: str = "2019-11-15") -> DataFrame:
    """Yellow trips starting on one day."""
    df = filter_days(_t(spark, root, "yellow_tripdata"), "tpep_pickup_datetime", day, day)
    return df.agg(F.count(F.lit(1)).alias("trip_count"))


def longest_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    """Longest yellow trip in hours (whole-second difference / 3600)."""
    df = _t(spark, root, "yellow_tripdata")
    return df.agg(F.max(duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("longest_hours"))


def zones_as_text(zones: DataFrame) -> DataFrame:
    """The zone lookup with every column as text, as an untyped CSV read gives it."""
    return zones.select(*[F.col(c).cast("string").alias(c) for c in zones.columns])


def least_frequent_zones(spark: SparkSession, root: str, filename: str = "yellow_tripdata_2019-11.csv") -> DataFrame:
    """Pickup zone names by ascending trip count for one monthly file; zones without trips are absent."""
    trips = _t(spark, root, "yellow_tripdata").where(F.col("filename") == filename)
    zones = zones_as_text(_t(spark, root, "taxi_zones")).select(
        F.col("LocationID").cast("int").alias("zone_id"), F.col("Zone").alias("zone")
    )
    joined = lookup_join(trips.select(F.col("PULocationID").cast("int").alias("zone_id")), zones, "zone_id", "left")
    counts = joined.groupBy("zone").agg(F.count(F.lit(1)).alias("trip_count"))
    return counts.orderBy(F.col("trip_count").asc(), F.col("zone").asc_nulls_last())


def short_trip_count(spark: SparkSession, root: str, lo: str = "2019-11-01 00:00:00", hi: str = "2019-12-01") -> DataFrame:
    """Green trips of at most one mile picked up in the closed range [lo, hi]."""
    df = _t(spark, root, "green_tripdata")
    t = F.col("lpep_pickup_datetime")
    return df.where((t >= _ts(lo)) & (t <= _ts(hi)) & (F.col("trip_distance") <= 1)).agg(
        F.count(F.lit(1)).alias("short_trips")
    )


def longest_distance_trip(spark: SparkSession, root: str) -> DataFrame:
    """Pickup time of the longest green trip under 100 miles; ties to the earliest pickup."""
    df = _t(spark, root, "green_tripdata").where(F.col("trip_distance") < 100)
    best = top_k(df, [F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc_nulls_last()], 1)
    return best.select(
        "lpep_pickup_datetime",
        F.to_date("lpep_pickup_datetime").alias("pickup_date"),
        "trip_distance",
    )


def _zone_names(spark: SparkSession, root: str, id_name: str) -> DataFrame:
    return _t(spark, root, "taxi_zones").select(F.col("LocationID").cast("int").alias(id_name), F.col("Zone").alias("zone"))


def top_pickup_zone_day(spark: SparkSession, root: str, day: str = "2019-11-18") -> DataFrame:
    """Pickup zones by total amount of green trips picked up on one day."""
    trips = filter_days(_t(spark, root, "green_tripdata"), "lpep_pickup_datetime", day, day)
    trips = trips.select(F.col("PULocationID").cast("int").alias("zone_id"), "total_amount")
    joined = lookup_join(trips, _zone_names(spark, root, "zone_id"), "zone_id", "left")
    totals = joined.groupBy("zone").agg(F.sum("total_amount").alias("total_amount"))
    return totals.orderBy(F.col("total_amount").desc_nulls_last(), F.col("zone").asc_nulls_last())


def top_tip_dropoff_zone(spark: SparkSession, root: str, pickup_zone: int = 74,
                         start: str = "2019-11-01", end: str = "2019-12-01") -> DataFrame:
    """Dropoff zone of the largest single tip among green trips from one pickup zone in a month."""
    df = _t(spark, root, "green_tripdata")
    t = F.col("lpep_pickup_datetime")
    rows = df.where((F.col("PULocationID").cast("int") == pickup_zone) & (t >= _ts(start)) & (t < _ts(end)))
    rows = rows.select(F.col("DOLocationID").cast("int").alias("dropoff_location_id"), "tip_amount", "lpep_pickup_datetime")
    best = top_k(
        rows,
        [F.col("tip_amount").desc_nulls_last(), F.col("dropoff_location_id").asc_nulls_last(), t.asc_nulls_last()],
        1,
    )
    named = best.join(_zone_names(spark, root, "dropoff_location_id").withColumnRenamed("zone", "dropoff_zone"),
                      "dropoff_location_id", "left")
    return named.select("dropoff_location_id", "dropoff_zone", "tip_amount")


def rows_per_file_period(spark: SparkSession, root: str) -> DataFrame:
    """Rows per service and monthly file period (taken from the file name, not the pickup)."""
    parts = []
    for service in ("yellow", "green", "fhv"):
        df = _t(spark, root, f"{service}_tripdata")
        parts.append(df.select(F.lit(service).alias("service"), file_period("filename").alias("period")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.groupBy("service", "period").agg(F.count(F.lit(1)).alias("row_count"))


def trailing_route_counts(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Pickup zones (exact) and routes (estimated) used in the four weeks up to each day, from stored daily summaries."""
    trips = _t(spark, root, "yellow_tripdata").select(
        F.to_date("tpep_pickup_datetime").alias("pickup_date"), "PULocationID", F.to_json(F.array("PULocationID", "DOLocationID")).alias("route"))
    db = run_database(spark, "routes")
    zones = replace_table(numbered_values(trips, "PULocationID"), f"{db}.pickup_zones")
    stored = replace_table(daily_summaries(trips, "pickup_date", "PULocationID", zones, "route"), f"{db}.daily_routes")
    return trailing_counts(stored, "pickup_date", days).select(
        "pickup_date", F.col("row_count").alias("trip_count"), F.col("exact_count").alias("pickup_zones"), F.col("approx_count").alias("approx_routes"))


def day_partitioned_yellow(spark: SparkSession, root: str, cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Raw yellow trips written partitioned by pickup day (optionally clustered), read back."""
    df = with_day(_t(spark, root, "yellow_tripdata"), "tpep_pickup_datetime", "pickup_date")
    return write_partitioned(df, scratch_dir(spark, "yellow_by_day"), ["pickup_date"], cluster_by)


def vendors_in_days(table: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct vendors over a range of days, read only from the matching day partitions."""
    pruned = table.where(F.col("pickup_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return pruned.select("VendorID").distinct()


def vendors_in_day_range(spark: SparkSession, root: str, first: str = "2019-06-01", last: str = "2019-06-15") -> DataFrame:
    return vendors_in_days(day_partitioned_yellow(spark, root), first, last)


def vendor_trips(table: DataFrame, vendor: str, first: str, last: str) -> DataFrame:
    """One vendor's trips over a day range, filtered on the partition and cluster keys."""
    pruned = table.where(
        F.col("pickup_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")) & (F.col("VendorID") == vendor)
    )
    return pruned.agg(F.count(F.lit(1)).alias("trip_count"))


def vendor_trip_count(spark: SparkSession, root: str, vendor: str = "1",
                      first: str = "2019-03-01", last: str = "2020-03-15") -> DataFrame:
    return vendor_trips(day_partitioned_yellow(spark, root, ("VendorID",)), vendor, first, last)


def base_trip_count(spark: SparkSession, root: str, first: str = "2019-03-01", last: str = "2019-03-31",
                    top_bases: int = 3) -> DataFrame:
    """For-hire trips of the busiest dispatching bases by dropoff day range."""
    fhv = _t(spark, root, "fhv_tripdata")
    busiest = top_k(
        fhv.where(F.col("dispatching_base_num").isNotNull()).groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("n")),
        [F.col("n").desc(), F.col("dispatching_base_num").asc()],
        top_bases,
    ).select("dispatching_base_num")
    rows = filter_days(fhv, "dropoff_datetime", first, last)
    return rows.join(F.broadcast(busiest), "dispatching_base_num", "left_semi").agg(F.count(F.lit(1)).alias("trip_count"))


def day_partitioned_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips written partitioned by pickup day; rows per partition, largest first."""
    use_utc(spark)
    staged = star.stage_yellow(read_table(spark, root, "yellow_tripdata"))
    table = write_partitioned(with_day(staged, "pickup_datetime", "pickup_date"), scratch_dir(spark, "staged_by_day"),
                              ["pickup_date"])
    return rows_per_partition(table, "pickup_date")


def replace_column(df: DataFrame, name: str, value) -> DataFrame:
    """All columns but ``name`` in order, then ``value`` as ``name`` in last position."""
    return df.select(*[c for c in df.columns if c != name], value.alias(name))


def shifted_dropoff_table(spark: SparkSession, root: str, lo: str = "2020-02-01 00:00:00", hi: str = "2020-03-15",
                          years: int = 2) -> DataFrame:
    """Yellow trips with dropoff in the closed range [lo, hi], dropoff moved forward by whole
    calendar years, rewritten partitioned by dropoff day and clustered by vendor."""
    from tripflow.functions.time import shift_years

    df = _t(spark, root, "yellow_tripdata")
    t = F.col("tpep_dropoff_datetime")
    rows = replace_column(df.where((t >= _ts(lo)) & (t <= _ts(hi))), "tpep_dropoff_datetime",
                          shift_years("tpep_dropoff_datetime", years))
    table = write_partitioned(rows.withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime")),
                              scratch_dir(spark, "shifted_dropoffs"), ["dropoff_date"], ["VendorID"])
    return table.select(*rows.columns)
