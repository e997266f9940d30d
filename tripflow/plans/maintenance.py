"""Table maintenance jobs over staged yellow trips: upserts, key replacement, interval
recomputation, newer-than loads, schema evolution, clustering, grains and expiry.

Targets are catalog tables in a per-run database; every change rewrites only the
partitions it touches (see ``operators.incremental``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.casts import strict_int, to_decimal
from tripflow.functions.time import file_period, month_start
from tripflow.operators import incremental as inc
from tripflow.operators.layout import GRAINS, clustered, files_to_read, grain_value, rows_per_partition, write_curve_clustered, write_partitioned
from tripflow.operators.relational import first_per_key, total_order
from tripflow.operators.tables import create_like, replace_table, run_database
from tripflow.plans import star
from tripflow.session import read_table, scratch_dir, use_utc

KEY = ["vendor_id", "pickup_datetime", "pickup_location_id"]


def staged_trip_rows(raw: DataFrame) -> DataFrame:
    """Yellow rows with a vendor, ids as integers, amounts as decimal(18,3), file name kept."""
    return raw.where(F.col("VendorID").isNotNull()).select(
        strict_int("VendorID", "VendorID").alias("vendor_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        strict_int("PULocationID", "PULocationID").alias("pickup_location_id"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        strict_int("DOLocationID", "DOLocationID").alias("dropoff_location_id"),
        to_decimal("fare_amount").alias("fare_amount"),
        to_decimal("total_amount").alias("total_amount"),
        F.col("filename"),
    )


def dedup_trips(rows: DataFrame) -> DataFrame:
    """One row per trip key: earliest dropoff (NULL last), then smallest other values in column order."""
    return first_per_key(rows, KEY, total_order(rows, [F.col("dropoff_datetime").asc_nulls_last()], exclude=KEY))


def _months(df: DataFrame, upto: str | None = None, equal: str | None = None) -> DataFrame:
    p = file_period("filename")
    if upto is not None:
        return df.where(p <= upto)
    return df.where(p == equal)


def _staged(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return staged_trip_rows(read_table(spark, root, "yellow_tripdata"))


def _by_month(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_month", month_start("pickup_datetime"))


def upsert_trips(spark: SparkSession, root: str, through: str = "2019-12", batch_month: str = "2020-01") -> DataFrame:
    """Upsert a month's deduplicated trips into a month-partitioned table by trip key."""
    staged = _staged(spark, root)
    db = run_database(spark, "upsert")
    table = f"{db}.trips"
    replace_table(_by_month(dedup_trips(_months(staged, upto=through))), table, ["pickup_month"])
    inc.upsert(_by_month(dedup_trips(_months(staged, equal=batch_month))), table, KEY, ["pickup_month"])
    return spark.table(table).drop("pickup_month")


def delete_insert_trips(spark: SparkSession, root: str, through: str = "2019-12", batch_month: str = "2020-01") -> DataFrame:
    """Delete target rows whose key is in the month's batch, then insert every batch row."""
    staged = _staged(spark, root)
    db = run_database(spark, "delete_insert")
    table = f"{db}.trips"
    replace_table(_by_month(_months(staged, upto=through)), table, ["pickup_month"])
    inc.delete_insert(_by_month(_months(staged, equal=batch_month)), table, KEY, ["pickup_month"])
    return spark.table(table).drop("pickup_month")


INTERVAL_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount", "filename"]


def replace_trip_interval(spark: SparkSession, root: str, through: str = "2019-06",
                          start: str = "2019-05-15 12:00:00", end: str = "2019-07-01 00:00:00") -> DataFrame:
    """Recompute a pickup interval of a day-partitioned trip table from every file."""
    use_utc(spark)
    raw = read_table(spark, root, "yellow_tripdata").select(*INTERVAL_COLUMNS)
    day = F.to_date("tpep_pickup_datetime").alias("pickup_date")
    db = run_database(spark, "interval")
    table = f"{db}.trips"
    replace_table(_months(raw, upto=through).withColumn("pickup_date", day), table, ["pickup_date"])
    t = F.col("tpep_pickup_datetime")
    batch = raw.where((t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz")))
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    inc.replace_interval(batch.withColumn("pickup_date", day), table, "tpep_pickup_datetime", start, end,
                         ["pickup_date"], partition_range=F.col("pickup_date").between(lo, hi))
    return spark.table(table).drop("pickup_date")


def newer_than_target_load(spark: SparkSession, root: str, through: str = "2019-12") -> DataFrame:
    """Append source trips picked up strictly after the target's latest pickup."""
    use_utc(spark)
    raw = read_table(spark, root, "yellow_tripdata")
    db = run_database(spark, "newer")
    table = f"{db}.trips"
    replace_table(star.stage_yellow(_months(raw, upto=through)), table)
    fresh = inc.newer_than(star.stage_yellow(raw), spark.table(table), "pickup_datetime")
    fresh.select(*spark.table(table).columns).write.insertInto(table)
    return spark.table(table)


def schema_evolving_append(spark: SparkSession, root: str, through: str = "2019-06") -> DataFrame:
    """Append staged green trips (two extra columns) to a staged yellow table, extending its definition."""
    use_utc(spark)
    db = run_database(spark, "evolve")
    table = f"{db}.trips"
    replace_table(star.stage_yellow(_months(read_table(spark, root, "yellow_tripdata"), upto=through)), table)
    inc.append_evolving(star.stage_green(read_table(spark, root, "green_tripdata")), table)
    return spark.table(table)


def vendor_clustered_trips(spark: SparkSession, root: str, through: str = "2019-12", batch_month: str = "2020-01") -> DataFrame:
    """Day partitions sorted by vendor; after an append the touched days are re-sorted."""
    staged = _staged(spark, root).withColumn("pickup_date", F.to_date("pickup_datetime"))
    db = run_database(spark, "clustered")
    table = f"{db}.trips"
    replace_table(clustered(_months(staged, upto=through), ["pickup_date"], ["vendor_id"]), table, ["pickup_date"])
    batch = _months(staged, equal=batch_month)
    batch.select(*spark.table(table).columns).write.insertInto(table)
    inc.recluster(spark, table, batch.select("pickup_date").distinct(), ["vendor_id"], ["pickup_date"])
    return spark.table(table).groupBy("pickup_date", "vendor_id").agg(F.count(F.lit(1)).alias("row_count"))


def grain_partitioned_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips written once per grain (hour, month, year, zone range); rows per partition value."""
    staged = _staged(spark, root)
    root_dir = scratch_dir(spark, "grains")
    parts = []
    for grain in GRAINS:
        layout = staged.withColumn("partition_value", grain_value(grain, "pickup_datetime", "pickup_location_id"))
        # Path datasets: fine grains produce thousands of partitions, which the catalog
        # would otherwise register one by one.
        table = write_partitioned(layout, f"{root_dir}/trips_by_{grain}", ["partition_value"])
        parts.append(table.groupBy("partition_value").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(grain).alias("grain"), "partition_value", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def day_partitioned_table(spark: SparkSession, root: str, db: str) -> str:
    staged = _staged(spark, root).withColumn("pickup_date", F.to_date("pickup_datetime"))
    table = f"{db}.trips"
    replace_table(staged, table, ["pickup_date"])
    return table


def expire_trip_partitions(spark: SparkSession, root: str, cutoff: str = "2020-07-01") -> DataFrame:
    """Drop the day partitions before a cut-off; rows per remaining partition."""
    db = run_database(spark, "expire")
    table = day_partitioned_table(spark, root, db)
    inc.expire_partitions(spark, table, "pickup_date", cutoff)
    return rows_per_partition(spark.table(table), "pickup_date")


def two_key_clustered_trips(spark: SparkSession, root: str, file_rows: int = 1_000_000) -> DataFrame:
    """Yellow trips laid out for filters on either zone, and the files that each zone's trips need.

    Files hold about ``file_rows`` rows; a small table is still cut into 16.
    """
    use_utc(spark)
    trips = read_table(spark, root, "yellow_tripdata")
    files = max(16, trips.count() // file_rows + 1)
    zones = {"pickup": "PULocationID", "dropoff": "DOLocationID"}
    table = write_curve_clustered(trips, scratch_dir(spark, "trips_by_zones"), [F.col(c).try_cast("int") for c in zones.values()], files)
    total = table.select("_metadata.file_path").distinct().count()
    reports = []
    for role, column in zones.items():
        counts = table.groupBy(F.col(column).alias("zone_id")).agg(F.count(F.lit(1)).alias("trip_count"))
        needed = files_to_read(table, F.col(column).try_cast("int"))
        reports.append(counts.join(needed, F.col("zone_id").try_cast("int") == F.col("value")).select(
            F.lit(role).alias("role"), "zone_id", "trip_count", F.lit(total).cast("bigint").alias("file_count"), F.col("files").alias("files_to_read")))
    return reports[0].unionByName(reports[1])


def truncate_and_reload(spark: SparkSession, root: str, months: tuple[str, ...] = ("2019-01", "2019-02")) -> DataFrame:
    """Empty a staging table (definition and column order kept) and reload it, month by month."""
    use_utc(spark)
    raw = read_table(spark, root, "yellow_tripdata")
    db = run_database(spark, "truncate")
    table = f"{db}.yellow_tripdata_staging"
    create_like(raw, table)
    for month in months:
        spark.sql(f"TRUNCATE TABLE {table}")
        _months(raw, equal=month).write.insertInto(table)
    return spark.table(table)
