"""Expected-result SQL (DuckDB dialect) for the hash-keyed monthly loads."""

_YELLOW_ID = """md5(concat(coalesce(VendorID, ''),
    coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), ''),
    coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), ''),
    coalesce(PULocationID, ''), coalesce(DOLocationID, ''),
    coalesce(printf('%.2f', fare_amount), ''), coalesce(printf('%.2f', trip_distance), '')))"""

_FIRST_SEEN = """
WITH h AS (SELECT {id} AS unique_row_id, *, regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1) AS period
           FROM {table} {where}),
f AS (SELECT unique_row_id, min(period) AS first_period FROM h GROUP BY 1)
SELECT h.* EXCLUDE (period) FROM h JOIN f ON h.unique_row_id = f.unique_row_id AND h.period = f.first_period
"""

MONTHLY_TRIP_LOAD_SQL = _FIRST_SEEN.format(id=_YELLOW_ID, table="yellow_tripdata", where="")

MONTH_BACKFILL_SQL = _FIRST_SEEN.format(
    id=_YELLOW_ID, table="yellow_tripdata",
    where="WHERE regexp_extract(filename, '(\\d{4}-\\d{2})', 1) BETWEEN '2019-04' AND '2019-09'")

_GREEN_ID = """unhex(md5(concat(coalesce(VendorID, ''),
    coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), ''),
    coalesce(strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), ''),
    coalesce(PULocationID, ''), coalesce(DOLocationID, ''))))"""

WAREHOUSE_GREEN_LOAD_SQL = _FIRST_SEEN.format(id=_GREEN_ID, table="green_tripdata", where="")
