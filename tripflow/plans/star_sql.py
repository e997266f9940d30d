"""Expected-result SQL (DuckDB dialect) stating what the star-schema models return.

Used by the test suite to compare the Spark models with an independent engine over
the same input tables, registered as views under their table names.
"""

_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
            "improvement_surcharge", "total_amount"]


def _dec(c: str) -> str:
    return f"CAST({c} AS DECIMAL(18,3)) AS {c}"


def _lenient(c: str) -> str:
    return f"CAST(round(TRY_CAST({c} AS DECIMAL(38,6))) AS INTEGER)"


STAGED_GREEN_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id,
       {_lenient('RatecodeID')} AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
       {_lenient('trip_type')} AS trip_type,
       {', '.join(_dec(c) for c in _AMOUNTS)},
       {_lenient('payment_type')} AS payment_type
FROM green_tripdata WHERE VendorID IS NOT NULL
"""

STAGED_YELLOW_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id,
       CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
       {', '.join(_dec(c) for c in _AMOUNTS if c != 'ehail_fee')},
       CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_tripdata WHERE VendorID IS NOT NULL
"""

_UNION_COLS = ("vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, "
               "dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, "
               + ", ".join(_AMOUNTS) + ", payment_type")

UNIONED_TRIPS_SQL = f"""
SELECT {_UNION_COLS}, 'Green' AS service_type FROM ({STAGED_GREEN_SQL}) g
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, CAST(1 AS INTEGER) AS trip_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, CAST(0 AS DECIMAL(18,3)) AS ehail_fee,
       improvement_surcharge, total_amount, payment_type, 'Yellow' AS service_type
FROM ({STAGED_YELLOW_SQL}) y
"""

_CLEAN_OUT = "trip_id, " + _UNION_COLS + ", service_type, payment_type_description"
_OTHERS = [c.strip() for c in _CLEAN_OUT.split(",")]
_TIEBREAK = ", ".join(f"{c} ASC NULLS LAST" for c in _OTHERS
                      if c not in ("trip_id", "vendor_id", "pickup_datetime", "pickup_location_id", "service_type"))

CLEAN_TRIPS_SQL = f"""
WITH labelled AS (
  SELECT u.* REPLACE (coalesce(u.payment_type, 0) AS payment_type),
         coalesce(p.payment_type_name, 'Unknown') AS payment_type_description
  FROM ({UNIONED_TRIPS_SQL}) u
  LEFT JOIN payment_types p ON p.payment_type_id = coalesce(u.payment_type, 0)
), keyed AS (
  SELECT md5(concat_ws('-',
           coalesce(CAST(vendor_id AS VARCHAR), '_tripflow_null_'),
           coalesce(CAST(pickup_datetime AS VARCHAR), '_tripflow_null_'),
           coalesce(CAST(pickup_location_id AS VARCHAR), '_tripflow_null_'),
           coalesce(service_type, '_tripflow_null_'))) AS trip_id, *
  FROM labelled
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
      ORDER BY dropoff_datetime ASC NULLS LAST, {_TIEBREAK}) AS rn
  FROM keyed
)
SELECT {_CLEAN_OUT} FROM ranked WHERE rn = 1
"""

ZONE_DIMENSION_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

TRIP_FACT_SQL = f"""
SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id,
       c.pickup_location_id, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       c.dropoff_location_id, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
       c.pickup_datetime, c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count,
       c.trip_distance, c.trip_type,
       CAST(date_diff('minute', date_trunc('minute', c.pickup_datetime),
                      date_trunc('minute', c.dropoff_datetime)) AS BIGINT) AS trip_duration_minutes,
       {', '.join('c.' + a for a in _AMOUNTS)},
       c.payment_type, c.payment_type_description
FROM ({CLEAN_TRIPS_SQL}) c
LEFT JOIN taxi_zones pz ON pz.LocationID = c.pickup_location_id
LEFT JOIN taxi_zones dz ON dz.LocationID = c.dropoff_location_id
"""

VENDOR_DIMENSION_SQL = f"""
SELECT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM ({TRIP_FACT_SQL}) f) v
"""


def _sum(c: str) -> str:
    name = "fare" if c == "fare_amount" else c
    return f"CAST(sum({c}) AS DECIMAL(28,3)) AS revenue_monthly_{name}"


MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       {', '.join(_sum(a) for a in _AMOUNTS)},
       CAST(count(trip_id) AS BIGINT) AS total_monthly_trips,
       avg(CAST(passenger_count AS DOUBLE)) AS avg_monthly_passenger_count,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_monthly_trip_distance
FROM ({TRIP_FACT_SQL}) f
GROUP BY 1, 2, 3
"""

ZONE_RELATIONSHIP_VIOLATIONS_SQL = f"""
WITH f AS ({TRIP_FACT_SQL})
SELECT trip_id, 'pickup' AS role, pickup_location_id AS location_id FROM f
WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT LocationID FROM taxi_zones)
UNION ALL
SELECT trip_id, 'dropoff' AS role, dropoff_location_id AS location_id FROM f
WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT LocationID FROM taxi_zones)
"""

SOURCE_FRESHNESS_SQL = """
WITH m AS (
  SELECT 'green_tripdata' AS source_name, max(lpep_pickup_datetime) AS max_loaded_at FROM green_tripdata
  UNION ALL
  SELECT 'yellow_tripdata', max(tpep_pickup_datetime) FROM yellow_tripdata
)
SELECT source_name, max_loaded_at,
       CAST(epoch_us(TIMESTAMP '2021-01-02 12:00:00') - epoch_us(max_loaded_at) AS DOUBLE) / 3.6e9 AS age_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2021-01-02 12:00:00') - epoch_us(max_loaded_at)) / 3.6e9 > 48 THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2021-01-02 12:00:00') - epoch_us(max_loaded_at)) / 3.6e9 > 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM m
"""
