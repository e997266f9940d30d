"""Expected-result SQL (DuckDB dialect) stating the tables the maintenance jobs leave behind."""

from tripflow.plans.star_sql import STAGED_GREEN_SQL, STAGED_YELLOW_SQL

STAGED_TRIP_ROWS_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount, CAST(total_amount AS DECIMAL(18,3)) AS total_amount,
       filename, regexp_extract(filename, '(\\d{4}-\\d{2})', 1) AS file_month
FROM yellow_tripdata WHERE VendorID IS NOT NULL
"""

_DEDUP = """
SELECT vendor_id, pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id, fare_amount,
       total_amount, filename FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_datetime, pickup_location_id
     ORDER BY dropoff_datetime ASC NULLS LAST, dropoff_location_id ASC NULLS LAST, fare_amount ASC NULLS LAST,
              total_amount ASC NULLS LAST, filename ASC NULLS LAST) AS rn
  FROM s WHERE {where}
) WHERE rn = 1
"""

UPSERT_TRIPS_SQL = f"""
WITH s AS ({STAGED_TRIP_ROWS_SQL}),
t AS ({_DEDUP.format(where="file_month <= '2019-12'")}),
b AS ({_DEDUP.format(where="file_month = '2020-01'")})
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.vendor_id = t.vendor_id AND b.pickup_datetime = t.pickup_datetime
    AND b.pickup_location_id = t.pickup_location_id)
UNION ALL SELECT * FROM b
"""

_COLS8 = "vendor_id, pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id, fare_amount, total_amount, filename"

DELETE_INSERT_TRIPS_SQL = f"""
WITH s AS ({STAGED_TRIP_ROWS_SQL}),
t AS (SELECT {_COLS8} FROM s WHERE file_month <= '2019-12'),
b AS (SELECT {_COLS8} FROM s WHERE file_month = '2020-01')
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.vendor_id = t.vendor_id AND b.pickup_datetime = t.pickup_datetime
    AND b.pickup_location_id = t.pickup_location_id)
UNION ALL SELECT * FROM b
"""

REPLACE_TRIP_INTERVAL_SQL = """
WITH r AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, filename
  FROM yellow_tripdata
)
SELECT * FROM r WHERE regexp_extract(filename, '(\\d{4}-\\d{2})', 1) <= '2019-06'
  AND NOT (tpep_pickup_datetime >= TIMESTAMP '2019-05-15 12:00:00' AND tpep_pickup_datetime < TIMESTAMP '2019-07-01')
UNION ALL
SELECT * FROM r WHERE tpep_pickup_datetime >= TIMESTAMP '2019-05-15 12:00:00' AND tpep_pickup_datetime < TIMESTAMP '2019-07-01'
"""

NEWER_THAN_TARGET_LOAD_SQL = f"""
WITH t AS ({STAGED_YELLOW_SQL.replace("WHERE VendorID IS NOT NULL", "WHERE VendorID IS NOT NULL AND regexp_extract(filename, '(\\d{4}-\\d{2})', 1) <= '2019-12'")}),
s AS ({STAGED_YELLOW_SQL})
SELECT * FROM t
UNION ALL
SELECT * FROM s WHERE (SELECT max(pickup_datetime) FROM t) IS NULL OR pickup_datetime > (SELECT max(pickup_datetime) FROM t)
"""

SCHEMA_EVOLVING_APPEND_SQL = f"""
SELECT *, CAST(NULL AS INTEGER) AS trip_type, CAST(NULL AS DECIMAL(18,3)) AS ehail_fee
FROM ({STAGED_YELLOW_SQL.replace("WHERE VendorID IS NOT NULL", "WHERE VendorID IS NOT NULL AND regexp_extract(filename, '(\\d{4}-\\d{2})', 1) <= '2019-06'")}) y
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, payment_type, trip_type, ehail_fee
FROM ({STAGED_GREEN_SQL}) g
"""

VENDOR_CLUSTERED_TRIPS_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, vendor_id, count(*) AS row_count
FROM ({STAGED_TRIP_ROWS_SQL}) s WHERE file_month <= '2020-01' GROUP BY 1, 2
"""

GRAIN_PARTITIONED_TRIPS_SQL = f"""
WITH s AS ({STAGED_TRIP_ROWS_SQL})
SELECT 'hour' AS grain, strftime(pickup_datetime, '%Y-%m-%d %H') AS partition_value, count(*) AS row_count FROM s GROUP BY 2
UNION ALL SELECT 'month', strftime(pickup_datetime, '%Y-%m'), count(*) FROM s GROUP BY 2
UNION ALL SELECT 'year', strftime(pickup_datetime, '%Y'), count(*) FROM s GROUP BY 2
UNION ALL SELECT 'zone_range',
  CASE WHEN pickup_location_id IS NULL THEN 'null'
       WHEN pickup_location_id < 1 OR pickup_location_id > 265 THEN 'out_of_range'
       ELSE CAST(1 + ((pickup_location_id - 1) // 10) * 10 AS VARCHAR) END, count(*) FROM s GROUP BY 2
"""

EXPIRE_TRIP_PARTITIONS_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS row_count
FROM ({STAGED_TRIP_ROWS_SQL}) s WHERE CAST(pickup_datetime AS DATE) >= DATE '2020-07-01' GROUP BY 1
"""

TRUNCATE_AND_RELOAD_SQL = "SELECT * FROM yellow_tripdata WHERE filename = 'yellow_tripdata_2019-02.csv'"
