"""Expected-result SQL (DuckDB dialect) for the ride-topic reports.

Lateness is stated directly: a message is late when its event time is more than five
seconds behind the largest event time of all earlier valid messages in topic order.
"""

_FIELDS = """
  TRY_CAST(json_extract_string(payload, '$.lpep_pickup_datetime') AS BIGINT) AS lpep_pickup_datetime,
  TRY_CAST(json_extract_string(payload, '$.lpep_dropoff_datetime') AS BIGINT) AS lpep_dropoff_datetime,
  TRY_CAST(json_extract_string(payload, '$.PULocationID') AS INTEGER) AS PULocationID,
  TRY_CAST(json_extract_string(payload, '$.DOLocationID') AS INTEGER) AS DOLocationID,
  TRY_CAST(json_extract_string(payload, '$.passenger_count') AS INTEGER) AS passenger_count,
  TRY_CAST(json_extract_string(payload, '$.trip_distance') AS DOUBLE) AS trip_distance,
  TRY_CAST(json_extract_string(payload, '$.tip_amount') AS DOUBLE) AS tip_amount,
  TRY_CAST(json_extract_string(payload, '$.total_amount') AS DOUBLE) AS total_amount
"""

VALID_MESSAGES_SQL = f"""
SELECT partition_id, offset_id, publish_time, {_FIELDS}
FROM ride_messages WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
"""

DECODE_RIDE_MESSAGES_SQL = f"""
SELECT partition_id, offset_id, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, tip_amount, total_amount,
       make_timestamptz(lpep_pickup_datetime * 1000) AS pickup_time,
       make_timestamptz(lpep_dropoff_datetime * 1000) AS dropoff_time
FROM ({VALID_MESSAGES_SQL}) v
"""

PEEK_MESSAGES_SQL = f"""
SELECT partition_id, offset_id, make_timestamptz(lpep_pickup_datetime * 1000) AS pickup_time,
       make_timestamptz(lpep_dropoff_datetime * 1000) AS dropoff_time, PULocationID, DOLocationID,
       passenger_count, trip_distance, tip_amount, total_amount
FROM ({VALID_MESSAGES_SQL}) v
ORDER BY publish_time, partition_id, offset_id LIMIT 10
"""

MESSAGES_PER_PARTITION_SQL = """
SELECT partition_id, count(*) AS message_count FROM ride_messages GROUP BY partition_id
"""

_MARKED = f"""
WITH ev AS (
  SELECT *, to_timestamp(lpep_pickup_datetime // 1000) AS event_time FROM ({VALID_MESSAGES_SQL}) v
), seen AS (
  SELECT *, max(event_time) OVER (ORDER BY publish_time, partition_id, offset_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM ev
)
SELECT *, coalesce(event_time < seen_max - INTERVAL 5 SECOND, false) AS is_late FROM seen
"""

KEPT_MESSAGES_SQL = f"SELECT * FROM ({_MARKED}) m WHERE NOT is_late AND event_time IS NOT NULL"

LATE_MESSAGE_DROPS_SQL = f"""
SELECT (SELECT count(*) FROM ({_MARKED}) m WHERE is_late) AS late_messages,
       (SELECT count(*) FROM ride_messages WHERE NOT (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)) AS malformed_messages
"""

PICKUP_TUMBLING_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       PULocationID, count(*) AS num_trips
FROM ({KEPT_MESSAGES_SQL}) k GROUP BY 1, 2
"""

HOURLY_TIP_TOTALS_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, sum(tip_amount) AS total_tip
FROM ({KEPT_MESSAGES_SQL}) k GROUP BY 1
"""

PICKUP_SESSION_COUNTS_SQL = f"""
WITH k AS ({KEPT_MESSAGES_SQL}),
g AS (
  SELECT *, lag(event_time) OVER (PARTITION BY PULocationID ORDER BY event_time, partition_id, offset_id) AS prev
  FROM k
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch(event_time) - epoch(prev) > 300 THEN 1 ELSE 0 END)
              OVER (PARTITION BY PULocationID ORDER BY event_time, partition_id, offset_id) AS session_no
  FROM g
)
SELECT min(event_time) AS window_start, max(event_time) + INTERVAL 5 MINUTE AS window_end, PULocationID,
       count(*) AS num_trips
FROM s GROUP BY PULocationID, session_no
"""

BUSIEST_PICKUP_WINDOWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num_trips DESC, window_start, PULocationID NULLS LAST) AS INTEGER) AS rank,
       window_start, PULocationID, num_trips
FROM ({PICKUP_TUMBLING_COUNTS_SQL}) t
ORDER BY num_trips DESC, window_start, PULocationID NULLS LAST LIMIT 3
"""

LONGEST_PICKUP_SESSION_SQL = f"""
SELECT * FROM ({PICKUP_SESSION_COUNTS_SQL}) s
ORDER BY num_trips DESC, window_start, PULocationID NULLS LAST LIMIT 1
"""

TOP_TIP_HOUR_SQL = f"""
SELECT * FROM ({HOURLY_TIP_TOTALS_SQL}) h WHERE total_tip IS NOT NULL
ORDER BY total_tip DESC, window_start LIMIT 1
"""

LONG_TRIP_RUNNING_COUNT_SQL = f"""
SELECT count(*) AS long_trips FROM ({VALID_MESSAGES_SQL}) v WHERE trip_distance > 5
"""

LATE_MESSAGE_LIST_SQL = f"""
SELECT partition_id, offset_id, event_time, seen_max AS max_event_time FROM ({_MARKED}) m WHERE is_late
"""

CLOSED_SESSION_FEED_SQL = f"""
WITH m AS ({_MARKED}),
placed AS (SELECT *, row_number() OVER (ORDER BY publish_time, partition_id, offset_id) AS place FROM m),
closing AS (
  SELECT s.window_start, s.window_end, s.PULocationID, s.num_trips, min(p.place) AS place
  FROM ({PICKUP_SESSION_COUNTS_SQL}) s JOIN placed p ON p.event_time > s.window_end + INTERVAL 5 SECOND
  GROUP BY ALL
)
SELECT c.window_start, c.window_end, c.PULocationID, c.num_trips, p.partition_id AS closed_by_partition, p.offset_id AS closed_by_offset
FROM closing c JOIN placed p USING (place)
"""
