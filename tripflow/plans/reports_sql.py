"""Expected-result SQL (DuckDB dialect) for the reports over named views."""

ZONE_FLOW_REPORT_SQL = """
WITH t AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM yellow_tripdata
  UNION ALL SELECT PULocationID, DOLocationID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_tripdata
), months AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2020-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT *, trips_in - trips_out AS net_flow FROM (
SELECT z.LocationID AS location_id, z.Zone AS zone, month,
       (SELECT count(*) FROM t WHERE TRY_CAST(PULocationID AS INT) = z.LocationID AND date_trunc('month', p) = month) AS trips_out,
       (SELECT count(*) FROM t WHERE TRY_CAST(DOLocationID AS INT) = z.LocationID AND date_trunc('month', d) = month) AS trips_in
FROM taxi_zones z, months)
"""

REVENUE_RESTATEMENTS_SQL = """
WITH t AS (
  SELECT 'Yellow' AS service_type, tpep_pickup_datetime AS p, filename, total_amount FROM yellow_tripdata
  UNION ALL SELECT 'Green', lpep_pickup_datetime, filename, total_amount FROM green_tripdata
), added AS (
  SELECT service_type, CAST(date_trunc('month', p) AS DATE) AS pickup_month, regexp_extract(filename, '[0-9]{4}-[0-9]{2}') AS file_month,
         count(*) AS trips_added, sum(coalesce(CAST(total_amount AS DECIMAL(18,3)), 0)) AS revenue_added
  FROM t GROUP BY 1, 2, 3
)
SELECT *, (SELECT sum(trips_added) FROM added b WHERE (b.service_type, b.pickup_month) = (a.service_type, a.pickup_month) AND b.file_month <= a.file_month) AS trips_so_far,
       (SELECT sum(revenue_added) FROM added b WHERE (b.service_type, b.pickup_month) = (a.service_type, a.pickup_month) AND b.file_month <= a.file_month) AS revenue_so_far,
       EXISTS (SELECT 1 FROM added b WHERE (b.service_type, b.pickup_month) = (a.service_type, a.pickup_month) AND b.file_month < a.file_month) AS is_restatement
FROM added a
"""
