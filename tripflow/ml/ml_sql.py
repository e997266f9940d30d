"""Expected-result SQL (DuckDB dialect) for the deterministic model inputs."""

TIP_FEATURE_TABLE_SQL = """
SELECT passenger_count, trip_distance, PULocationID, DOLocationID, CAST(payment_type AS VARCHAR) AS payment_type,
       fare_amount, tolls_amount, tip_amount
FROM yellow_tripdata WHERE fare_amount IS NOT NULL AND fare_amount != 0 AND tip_amount IS NOT NULL
"""

TIP_FEATURE_INFO_SQL = f"""
WITH f AS ({TIP_FEATURE_TABLE_SQL})
SELECT 'passenger_count' AS input, CAST(min(passenger_count) AS DOUBLE) AS min, CAST(max(passenger_count) AS DOUBLE) AS max,
       avg(passenger_count) AS mean, stddev_samp(passenger_count) AS stddev, CAST(NULL AS BIGINT) AS category_count,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_count FROM f
UNION ALL SELECT 'trip_distance', min(trip_distance), max(trip_distance), avg(trip_distance), stddev_samp(trip_distance), NULL,
       count(*) FILTER (WHERE trip_distance IS NULL) FROM f
UNION ALL SELECT 'fare_amount', min(fare_amount), max(fare_amount), avg(fare_amount), stddev_samp(fare_amount), NULL,
       count(*) FILTER (WHERE fare_amount IS NULL) FROM f
UNION ALL SELECT 'tolls_amount', min(tolls_amount), max(tolls_amount), avg(tolls_amount), stddev_samp(tolls_amount), NULL,
       count(*) FILTER (WHERE tolls_amount IS NULL) FROM f
UNION ALL SELECT 'PULocationID', NULL, NULL, NULL, NULL, count(DISTINCT PULocationID), count(*) FILTER (WHERE PULocationID IS NULL) FROM f
UNION ALL SELECT 'DOLocationID', NULL, NULL, NULL, NULL, count(DISTINCT DOLocationID), count(*) FILTER (WHERE DOLocationID IS NULL) FROM f
UNION ALL SELECT 'payment_type', NULL, NULL, NULL, NULL, count(DISTINCT payment_type), count(*) FILTER (WHERE payment_type IS NULL) FROM f
"""

TRIP_FEATURE_EXPANSION_SQL = f"""
WITH f AS ({TIP_FEATURE_TABLE_SQL}), b AS (SELECT min(fare_amount) AS lo, max(fare_amount) AS hi FROM f)
SELECT f.*,
  CASE WHEN trip_distance IS NULL OR trip_distance < 0 THEN NULL WHEN trip_distance < 1 THEN 0
       WHEN trip_distance < 2 THEN 1 WHEN trip_distance < 5 THEN 2 WHEN trip_distance < 10 THEN 3 ELSE 4 END AS distance_bucket,
  CASE WHEN b.hi = b.lo THEN 0.0 ELSE (fare_amount - b.lo) / (b.hi - b.lo) END AS fare_scaled,
  trip_distance * trip_distance AS distance_sq, trip_distance * fare_amount AS distance_x_fare,
  PULocationID || '_' || DOLocationID AS zone_cross
FROM f, b
"""
