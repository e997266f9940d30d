"""Loading files into database tables: recreate the table from a declared schema, then
append the rows in chunks (one write task per file split, bounded rows per output file).

``write_jdbc`` targets an external database over JDBC with a batch size; catalog tables
are the in-cluster equivalent used by ``load_files_to_table``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.files import read_csv_typed

CHUNK_ROWS = 100_000


def recreate_table(spark: SparkSession, table: str, schema: str) -> None:
    """Drop and create ``table`` empty from a declared schema."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.createDataFrame([], schema).write.format("parquet").saveAsTable(table)


def load_files_to_table(spark: SparkSession, paths: Sequence[str], schema: str, table: str,
                        chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Recreate ``table`` from ``schema`` and append every row of the CSV files in chunks."""
    recreate_table(spark, table, schema)
    rows = read_csv_typed(spark, list(paths), schema, strict=True)
    rows.write.option("maxRecordsPerFile", chunk_rows).insertInto(table)
    return spark.table(table)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = CHUNK_ROWS) -> None:
    """Recreate a database table from the frame's schema and insert the rows in batches."""
    df.write.mode("overwrite").option("batchsize", batch_size).jdbc(url, table, properties=properties)
