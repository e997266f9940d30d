"""Expected-result SQL (DuckDB dialect) stating what the analytical reports return."""

from tripflow.plans.star_sql import MONTHLY_ZONE_REVENUE_SQL

KEY_CARDINALITY_SQL = """
SELECT 'yellow_tripdata' AS table_name, 'PULocationID' AS column_name,
       count(*) AS row_count, count(DISTINCT CAST(PULocationID AS VARCHAR)) AS distinct_count
FROM yellow_tripdata
UNION ALL
SELECT 'fhv_tripdata', 'dispatching_base_num', count(*), count(DISTINCT dispatching_base_num)
FROM fhv_tripdata
"""

ZERO_FARE_COUNT_SQL = "SELECT count(*) AS zero_fares FROM yellow_tripdata WHERE fare_amount = 0"

BEST_REVENUE_ZONE_YEAR_SQL = f"""
SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS total_revenue
FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
WHERE service_type = 'Green' AND year(revenue_month) = 2020
GROUP BY pickup_zone
ORDER BY total_revenue DESC NULLS LAST, pickup_zone
LIMIT 1
"""

MONTHLY_TRIP_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(total_monthly_trips), 0) AS BIGINT) AS trips
FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
WHERE service_type = 'Yellow' AND revenue_month = DATE '2019-10-01'
"""

TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trip_count FROM yellow_tripdata
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-11-15' AND tpep_pickup_datetime < TIMESTAMP '2019-11-16'
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT max((epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600.0) AS longest_hours
FROM yellow_tripdata
"""

LEAST_FREQUENT_ZONES_SQL = """
SELECT z.Zone AS zone, count(*) AS trip_count
FROM yellow_tripdata t
LEFT JOIN taxi_zones z ON z.LocationID = CAST(t.PULocationID AS INTEGER)
WHERE t.filename = 'yellow_tripdata_2019-11.csv'
GROUP BY z.Zone
"""

SHORT_TRIP_COUNT_SQL = """
SELECT count(*) AS short_trips FROM green_tripdata
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-11-01 00:00:00'
  AND lpep_pickup_datetime <= TIMESTAMP '2019-12-01 00:00:00'
  AND trip_distance <= 1
"""

LONGEST_DISTANCE_TRIP_SQL = """
SELECT lpep_pickup_datetime, CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance
FROM green_tripdata WHERE trip_distance < 100
ORDER BY trip_distance DESC, lpep_pickup_datetime ASC
LIMIT 1
"""

TOP_PICKUP_ZONE_DAY_SQL = """
SELECT z.Zone AS zone, sum(t.total_amount) AS total_amount
FROM green_tripdata t
LEFT JOIN taxi_zones z ON z.LocationID = CAST(t.PULocationID AS INTEGER)
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2019-11-18' AND t.lpep_pickup_datetime < TIMESTAMP '2019-11-19'
GROUP BY z.Zone
"""

TOP_TIP_DROPOFF_ZONE_SQL = """
SELECT b.dropoff_location_id, z.Zone AS dropoff_zone, b.tip_amount
FROM (
  SELECT CAST(DOLocationID AS INTEGER) AS dropoff_location_id, tip_amount, lpep_pickup_datetime
  FROM green_tripdata
  WHERE CAST(PULocationID AS INTEGER) = 74
    AND lpep_pickup_datetime >= TIMESTAMP '2019-11-01' AND lpep_pickup_datetime < TIMESTAMP '2019-12-01'
  ORDER BY tip_amount DESC NULLS LAST, dropoff_location_id ASC NULLS LAST, lpep_pickup_datetime ASC
  LIMIT 1
) b LEFT JOIN taxi_zones z ON z.LocationID = b.dropoff_location_id
"""

ROWS_PER_FILE_PERIOD_SQL = """
SELECT service, period, count(*) AS row_count FROM (
  SELECT 'yellow' AS service, regexp_extract(filename, '(\\d{4}-\\d{2})', 1) AS period FROM yellow_tripdata
  UNION ALL SELECT 'green', regexp_extract(filename, '(\\d{4}-\\d{2})', 1) FROM green_tripdata
  UNION ALL SELECT 'fhv', regexp_extract(filename, '(\\d{4}-\\d{2})', 1) FROM fhv_tripdata
) GROUP BY service, period
"""

VENDORS_IN_DAY_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_tripdata
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-15'
"""

VENDOR_TRIP_COUNT_SQL = """
SELECT count(*) AS trip_count FROM yellow_tripdata
WHERE VendorID = '1' AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2020-03-15'
"""

BASE_TRIP_COUNT_SQL = """
WITH busiest AS (
  SELECT dispatching_base_num FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, dispatching_base_num LIMIT 3
)
SELECT count(*) AS trip_count FROM fhv_tripdata
WHERE dispatching_base_num IN (SELECT dispatching_base_num FROM busiest)
  AND CAST(dropoff_datetime AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-31'
"""

DAY_PARTITIONED_TRIPS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS row_count
FROM yellow_tripdata WHERE VendorID IS NOT NULL GROUP BY 1
"""

SHIFTED_DROPOFF_TABLE_SQL = """
SELECT * EXCLUDE (tpep_dropoff_datetime), tpep_dropoff_datetime + INTERVAL 2 YEAR AS tpep_dropoff_datetime
FROM yellow_tripdata
WHERE tpep_dropoff_datetime >= TIMESTAMP '2020-02-01 00:00:00' AND tpep_dropoff_datetime <= TIMESTAMP '2020-03-15 00:00:00'
"""
