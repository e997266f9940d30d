"""Star-schema build: staged trips, unioned services, clean trips, the trip fact,
zone and vendor dimensions and the monthly revenue mart.

Every model is a function from DataFrames to a DataFrame, so the whole build is one
lazy plan that Catalyst optimises at the first action: two shuffles (deduplication and
aggregation) plus broadcast lookups of the fixed-size zone and payment tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.casts import DECIMAL, lenient_int, strict_int, to_decimal
from tripflow.functions.hashing import surrogate_key
from tripflow.functions.labels import vendor_name
from tripflow.functions.time import duration_minutes, month_start
from tripflow.operators.relational import first_per_key, lookup_join, total_order, union_tagged
from tripflow.session import read_table, use_utc

# Trips that one task sorts when they are cleaned, about.
RANGE_TRIPS = 250_000

AMOUNTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
]

STAGED_GREEN_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
]
STAGED_YELLOW_COLUMNS = [c for c in STAGED_GREEN_COLUMNS if c not in ("trip_type", "ehail_fee")]
UNIONED_COLUMNS = STAGED_GREEN_COLUMNS + ["service_type"]
CLEAN_COLUMNS = ["trip_id"] + UNIONED_COLUMNS + ["payment_type_description"]
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

# The trip fact's declared contract: column names and types, in order.
FACT_CONTRACT = [
    ("trip_id", "string"),
    ("vendor_id", "int"),
    ("service_type", "string"),
    ("rate_code_id", "int"),
    ("pickup_location_id", "int"),
    ("pickup_borough", "string"),
    ("pickup_zone", "string"),
    ("dropoff_location_id", "int"),
    ("dropoff_borough", "string"),
    ("dropoff_zone", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"),
    ("trip_distance", DECIMAL),
    ("trip_type", "int"),
    ("trip_duration_minutes", "bigint"),
    ("fare_amount", DECIMAL),
    ("extra", DECIMAL),
    ("mta_tax", DECIMAL),
    ("tip_amount", DECIMAL),
    ("tolls_amount", DECIMAL),
    ("ehail_fee", DECIMAL),
    ("improvement_surcharge", DECIMAL),
    ("total_amount", DECIMAL),
    ("payment_type", "int"),
    ("payment_type_description", "string"),
]
FACT_COLUMNS = [name for name, _ in FACT_CONTRACT]

# Development runs sample one month of pickups: [start, end).
DEV_SAMPLE = ("2019-01-01", "2019-02-01")


def _sample(df: DataFrame, ts: str, window: tuple[str, str] | None) -> DataFrame:
    if window is None:
        return df
    lo, hi = window
    return df.where((F.col(ts) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(ts) < F.lit(hi).cast("timestamp_ntz")))


def stage_green(raw: DataFrame, sample: tuple[str, str] | None = None) -> DataFrame:
    """Raw green trips to 19 canonical typed columns.

    Rows without a vendor are dropped; ids are strict integer casts; rate code, trip type
    and payment type are lenient (numeric text rounds, other text is NULL); distance and
    amounts become decimal(18,3).
    """
    df = _sample(raw, "lpep_pickup_datetime", sample).where(F.col("VendorID").isNotNull())
    return df.select(
        strict_int("VendorID", "VendorID").alias("vendor_id"),
        lenient_int("RatecodeID").alias("rate_code_id"),
        strict_int("PULocationID", "PULocationID").alias("pickup_location_id"),
        strict_int("DOLocationID", "DOLocationID").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string"),
        F.col("passenger_count").cast("int"),
        to_decimal("trip_distance").alias("trip_distance"),
        lenient_int("trip_type").alias("trip_type"),
        *[to_decimal(c).alias(c) for c in AMOUNTS],
        lenient_int("payment_type").alias("payment_type"),
    )


def stage_yellow(raw: DataFrame, sample: tuple[str, str] | None = None) -> DataFrame:
    """Raw yellow trips to 17 canonical typed columns with strict casts; rows without a vendor dropped."""
    df = _sample(raw, "tpep_pickup_datetime", sample).where(F.col("VendorID").isNotNull())
    return df.select(
        strict_int("VendorID", "VendorID").alias("vendor_id"),
        strict_int("RatecodeID", "RatecodeID").alias("rate_code_id"),
        strict_int("PULocationID", "PULocationID").alias("pickup_location_id"),
        strict_int("DOLocationID", "DOLocationID").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string"),
        strict_int("passenger_count", "passenger_count").alias("passenger_count"),
        to_decimal("trip_distance").alias("trip_distance"),
        *[to_decimal(c).alias(c) for c in AMOUNTS if c != "ehail_fee"],
        strict_int("payment_type", "payment_type").alias("payment_type"),
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips without a dispatching base dropped; columns renamed to snake case."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num"),
        F.col("pickup_datetime"),
        F.col("dropoff_datetime"),
        F.col("PUlocationID").cast("int").alias("pickup_location_id"),
        F.col("DOlocationID").cast("int").alias("dropoff_location_id"),
        F.col("SR_Flag").cast("int").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips in one 20-column shape tagged by service.

    Yellow rows get street-hail trip type 1 and a zero e-hail fee.
    """
    return union_tagged(
        [
            (green, {"service_type": F.lit("Green")}),
            (
                yellow,
                {
                    "trip_type": F.lit(1).cast("int"),
                    "ehail_fee": F.lit(0).cast(DECIMAL),
                    "service_type": F.lit("Yellow"),
                },
            ),
        ],
        UNIONED_COLUMNS,
    )


def clean_trips(unioned: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Trip id and payment label per unioned trip, then one row per trip key.

    A NULL payment code becomes 0 before the lookup; a code without a lookup row is
    labelled 'Unknown'. The survivor per (vendor, pickup time, pickup zone, service) has
    the earliest dropoff (NULL last), then the smallest other values in column order.

    Trips are shuffled once, before they get their id and label, into ranges of pickup time. So each task
    sorts one range, and a table partitioned by pickup month can be written from the result as it lies.
    Trips are counted first: the more there are, the more ranges, so that none outgrows a task's memory.
    """
    name = F.coalesce("payment_type_name", F.lit("Unknown"))
    labels = payment_types.groupBy(F.col("payment_type_id").cast("int").alias("payment_type")).agg(F.min(name).alias("payment_type_description"))
    keyed = unioned.select(*UNIONED_COLUMNS).withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    order = total_order(keyed, [F.col("dropoff_datetime").asc_nulls_last()], exclude=TRIP_KEY)
    by_time = ["pickup_datetime", *[c for c in TRIP_KEY if c != "pickup_datetime"]]
    needed = unioned.count() // RANGE_TRIPS + 1
    # Without a number, Spark merges ranges: right for few trips, but more would lie in a few large ranges.
    tasks = [max(needed, unioned.sparkSession.sparkContext.defaultParallelism)] if needed > 1 else []
    ranges = keyed.repartitionByRange(*tasks, *by_time)
    clean = lookup_join(first_per_key(ranges, TRIP_KEY, order), labels, "payment_type", "left")
    clean = clean.withColumn("payment_type_description", F.coalesce("payment_type_description", F.lit("Unknown")))
    return clean.withColumn("trip_id", surrogate_key(TRIP_KEY)).select(*CLEAN_COLUMNS)


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: id, borough, zone and service zone, values unchanged."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def enrich_trips(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips with borough and zone at both ends and the duration in minutes.

    The zone lookup is joined twice, as pickup and as dropoff; a missing zone gives NULLs.
    """
    z = dim_zones(zones).select("location_id", "borough", "zone")
    pick = z.select(
        F.col("location_id").alias("pickup_location_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    drop = z.select(
        F.col("location_id").alias("dropoff_location_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    df = lookup_join(clean, pick, "pickup_location_id", "left")
    df = lookup_join(df, drop, "dropoff_location_id", "left")
    df = df.withColumn("trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime"))
    return df.select(*FACT_COLUMNS)


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Distinct vendors present in the fact, with their company names."""
    return fact.select("vendor_id").distinct().withColumn("vendor_name", vendor_name("vendor_id"))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, month and service: eight exact sums, trip count, two means.

    The zone label is coalesced before grouping so every label forms exactly one group.
    """
    keyed = fact.select(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
        "trip_id",
        "passenger_count",
        "trip_distance",
        *[F.col(c) for c in AMOUNTS],
    )
    measures = [F.sum(c).alias(f"revenue_monthly_{'fare' if c == 'fare_amount' else c}") for c in AMOUNTS]
    return keyed.groupBy("pickup_zone", "revenue_month", "service_type").agg(
        *measures,
        F.count("trip_id").alias("total_monthly_trips"),
        F.avg(F.col("passenger_count").cast("double")).alias("avg_monthly_passenger_count"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_monthly_trip_distance"),
    )


# ---------------------------------------------------------------- table readers


def raw_trips(spark: SparkSession, root: str):
    """Raw green trips, raw yellow trips, zone lookup and payment lookup of an input folder."""
    use_utc(spark)
    return (
        read_table(spark, root, "green_tripdata"),
        read_table(spark, root, "yellow_tripdata"),
        read_table(spark, root, "taxi_zones"),
        read_table(spark, root, "payment_types"),
    )


def clean_trips_from(spark: SparkSession, root: str, sample: tuple[str, str] | None = None) -> DataFrame:
    green, yellow, _, payments = raw_trips(spark, root)
    return clean_trips(union_services(stage_green(green, sample), stage_yellow(yellow, sample)), payments)


def fact_from(spark: SparkSession, root: str, sample: tuple[str, str] | None = None) -> DataFrame:
    """The trip fact's content as a lazy plan (what the incremental table converges to)."""
    _, _, zones, _ = raw_trips(spark, root)
    return enrich_trips(clean_trips_from(spark, root, sample), zones)


def mart_from(spark: SparkSession, root: str) -> DataFrame:
    return monthly_zone_revenue(fact_from(spark, root))


# ---------------------------------------------------------------- queries over an input folder


def staged_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips of the production run."""
    use_utc(spark)
    return stage_green(read_table(spark, root, "green_tripdata"))


def staged_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips of the production run."""
    use_utc(spark)
    return stage_yellow(read_table(spark, root, "yellow_tripdata"))


def staged_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips."""
    use_utc(spark)
    return stage_fhv(read_table(spark, root, "fhv_tripdata"))


def unioned_trips(spark: SparkSession, root: str) -> DataFrame:
    """Green and yellow staged trips in one tagged shape."""
    green, yellow, _, _ = raw_trips(spark, root)
    return union_services(stage_green(green), stage_yellow(yellow))


def cleaned_trips(spark: SparkSession, root: str) -> DataFrame:
    """Keyed, labelled and deduplicated trips."""
    return clean_trips_from(spark, root)


def zone_dimension_table(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension written as a table and checked (id unique and not null)."""
    from tripflow.operators.quality import not_null, require, unique
    from tripflow.operators.tables import write_table
    from tripflow.session import scratch_dir

    use_utc(spark)
    dim = dim_zones(read_table(spark, root, "taxi_zones"))
    written = write_table(dim, scratch_dir(spark, "dim_zones"))
    require([unique(written, "location_id", "dim_zones"), not_null(written, "location_id", "dim_zones")])
    return written


def vendor_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Vendor dimension derived from the fact."""
    return dim_vendors(fact_from(spark, root))


def revenue_mart(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per pickup zone and service."""
    return mart_from(spark, root)
