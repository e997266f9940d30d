"""Writing tables: path datasets, catalog tables in a per-run database, partition layouts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.layout import clustered
from tripflow.session import scratch_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_database(spark: SparkSession, label: str) -> str:
    """Create a fresh catalog database stored under the shared folder; return its name."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = scratch_dir(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Meanwhile a task that writes few partitions keeps a file open for each, so it need not sort its rows by partition."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, "24")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = (), grouped: bool = False) -> DataFrame:
    """Create or replace catalog table ``name`` from a query (the 'table' materialisation).

    Rows are grouped by partition before the write, so a task writes few files; those of a
    partition are sorted by ``cluster_by``. ``grouped`` says that the query's rows already lie together by partition.
    """
    w = (clustered(df, partition_by, cluster_by) if partition_by and not grouped else df).write.mode("overwrite").format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with unsorted_partitions(df.sparkSession) if grouped else nullcontext():
        w.saveAsTable(name)
    return df.sparkSession.table(name)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Register a stored query (the 'view' materialisation); no data is written."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_like(df: DataFrame, name: str, partition_by: Sequence[str] = (), descriptions: Mapping[str, str] | None = None) -> None:
    """Create an empty table with ``df``'s schema if it does not exist, and describe its columns."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        notes = descriptions or {}
        described = df.select(*[F.col(c).alias(c, metadata={"comment": notes[c]}) if c in notes else F.col(c) for c in df.columns])
        w = described.limit(0).write.format("parquet")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.saveAsTable(name)


def insert_overwrite(df: DataFrame, name: str, dynamic: bool = False) -> None:
    """Overwrite a catalog table's rows, keeping its definition; columns taken in table order.

    With ``dynamic`` only the partitions that receive rows are replaced. The session
    setting is switched for the write and restored afterwards, because ``insertInto``
    does not honour the writer option.
    """
    spark = df.sparkSession
    ordered = df.select(*spark.table(name).columns)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic" if dynamic else "static")
    try:
        ordered.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, before)


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows to a catalog table, keeping duplicates; columns taken in table order."""
    spark = df.sparkSession
    df.select(*spark.table(name).columns).write.insertInto(name)


def append_rows_read_back(df: DataFrame, name: str) -> DataFrame:
    """``append_rows``, then the appended rows as the table has them: those of its new files."""
    spark = df.sparkSession
    before = set(spark.table(name).inputFiles())
    append_rows(df, name)
    table = spark.table(name)
    added = [file.rsplit("/", 1)[-1] for file in table.inputFiles() if file not in before]
    return table.where(F.col("_metadata.file_name").isin(added))
