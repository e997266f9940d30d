"""Reports given as SQL text over named views, with their bounds as parameters."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.functions.casts import to_decimal
from tripflow.functions.time import file_period
from tripflow.operators.tables import create_view
from tripflow.session import read_table, use_utc

# Every zone has a row for each month, so months come from the period, not from the trips.
ZONE_FLOW_REPORT = """
WITH ends AS (
  SELECT inline(array(
    named_struct('zone_id', PULocationID, 'at', pickup_datetime, 'leaves', 1, 'enters', 0),
    named_struct('zone_id', DOLocationID, 'at', dropoff_datetime, 'leaves', 0, 'enters', 1)))
  FROM all_taxi_trips
), flows AS (
  SELECT try_cast(zone_id AS INT) AS location_id, CAST(date_trunc('MONTH', at) AS DATE) AS month,
         sum(leaves) AS trips_out, sum(enters) AS trips_in
  FROM ends WHERE at >= :first_day AND at < :end_day
  GROUP BY 1, 2
), calendar AS (
  SELECT LocationID AS location_id, Zone AS zone,
         explode(sequence(trunc(:first_day, 'MONTH'), date_sub(:end_day, 1), INTERVAL 1 MONTH)) AS month
  FROM city_zones
)
SELECT location_id, zone, month, coalesce(trips_out, 0) AS trips_out, coalesce(trips_in, 0) AS trips_in,
       coalesce(trips_in - trips_out, 0) AS net_flow
FROM calendar LEFT JOIN flows USING (location_id, month)
"""


def sql_report(spark: SparkSession, text: str, views: Mapping[str, DataFrame], **parameters: Any) -> DataFrame:
    """Run SQL text over the given frames, registered under their names, with ``:name`` parameters bound as values."""
    for name, rows in views.items():
        create_view(rows, name)
    return spark.sql(text, args=parameters)


def zone_flow_report(spark: SparkSession, root: str, first_day: date = date(2019, 1, 1), end_day: date = date(2021, 1, 1)) -> DataFrame:
    """Trips that leave and enter each zone in every month from ``first_day`` to before ``end_day``, and the balance."""
    use_utc(spark)
    trips = [read_table(spark, root, f"{service}_tripdata").select(
        "PULocationID", "DOLocationID", *[F.col(f"{prefix}_{end}_datetime").alias(f"{end}_datetime") for end in ("pickup", "dropoff")])
        for service, prefix in (("yellow", "tpep"), ("green", "lpep"))]
    views = {"all_taxi_trips": trips[0].unionByName(trips[1]), "city_zones": read_table(spark, root, "taxi_zones")}
    return sql_report(spark, ZONE_FLOW_REPORT, views, first_day=first_day, end_day=end_day)


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue that each monthly file adds to a pickup month, and the totals after it.

    The first file with trips of a month states its revenue; each later one restates it.
    """
    use_utc(spark)
    revenue = F.coalesce(to_decimal("total_amount"), F.lit(0).cast("decimal(18,3)"))
    trips = [read_table(spark, root, f"{name.lower()}_tripdata").select(
        F.lit(name).alias("service_type"), F.trunc(f"{prefix}_pickup_datetime", "MONTH").alias("pickup_month"),
        file_period("filename").alias("file_month"), revenue.alias("revenue")) for name, prefix in (("Yellow", "tpep"), ("Green", "lpep"))]
    added = trips[0].unionByName(trips[1]).groupBy("service_type", "pickup_month", "file_month").agg(
        F.count(F.lit(1)).alias("trips_added"), F.sum("revenue").alias("revenue_added"))
    files = Window.partitionBy("service_type", "pickup_month").orderBy("file_month")
    return added.select("*", F.sum("trips_added").over(files).alias("trips_so_far"), F.sum("revenue_added").over(files).cast("decimal(28,3)").alias("revenue_so_far"),
                        (F.row_number().over(files) > 1).alias("is_restatement"))
