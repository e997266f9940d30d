"""Expected-result SQL (DuckDB dialect) for the API, document, player and interval ELT reports."""

_RECORDS = """
SELECT p.page_number, r.value AS rec
FROM api_pages p, json_each(p.body) r
"""

API_DATE_SPAN_SQL = f"""
SELECT min(strptime(rec->>'Trip_Pickup_DateTime', '%Y-%m-%d %H:%M:%S')) AS first_pickup,
       max(strptime(rec->>'Trip_Pickup_DateTime', '%Y-%m-%d %H:%M:%S')) AS last_pickup,
       count(*) AS trip_count
FROM ({_RECORDS}) x
"""

API_CREDIT_SHARE_SQL = f"""
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE rec->>'Payment_Type' = 'Credit') / count(*) END AS credit_share
FROM ({_RECORDS}) x
"""

API_TOTAL_TIPS_SQL = f"SELECT sum(CAST(rec->>'Tip_Amt' AS DOUBLE)) AS total_tips FROM ({_RECORDS}) x"

PRODUCT_BRAND_PRICES_SQL = """
WITH p AS (
  SELECT r.value AS prod FROM product_docs d, json_each(d.body, '$.products') r
), f AS (
  SELECT CASE WHEN json_exists(prod, '$.brand') THEN prod->>'brand' ELSE 'N/A' END AS brand,
         TRY_CAST(prod->>'price' AS DOUBLE) AS price
  FROM p
)
SELECT brand, CAST(round(avg(CAST(price AS DECIMAL(18,2))), 2) AS DOUBLE) AS avg_price FROM f GROUP BY brand
"""

PLAYER_NAME_COUNTS_SQL = "SELECT name, count(*) AS player_count FROM player_profiles GROUP BY name"

INTERVAL_TRIP_STAGING_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(PULocationID AS INTEGER) AS pu_location_id,
       CAST(DOLocationID AS INTEGER) AS do_location_id, fare_amount, min(p.payment_type_name) AS payment_type_name
FROM yellow_tripdata t LEFT JOIN payment_types p ON p.payment_type_id = t.payment_type
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-03-01' AND tpep_pickup_datetime < TIMESTAMP '2019-04-01'
GROUP BY 1, 2, 3, 4, 5
"""

DAILY_PAYMENT_REPORT_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, payment_type_name AS payment_type,
       count(*) AS trip_count, sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare
FROM ({INTERVAL_TRIP_STAGING_SQL}) s GROUP BY 1, 2
"""

INTERVAL_ELT_RUN_SQL = DAILY_PAYMENT_REPORT_SQL

APPROX_ZONE_PAIRS_SQL = """
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       count(DISTINCT (PULocationID, DOLocationID)) AS approx_pairs
FROM yellow_tripdata GROUP BY 1
"""
