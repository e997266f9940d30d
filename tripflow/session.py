"""Session settings, shared folders and table access used by every job."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; trip times are wall-clock and stream times UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local session
    that names none uses a folder under its warehouse; a cluster must name one.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    folder = warehouse.rstrip("/") + "/_tripflow_shared"
    sc.setCheckpointDir(folder)
    return folder


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to reliable storage and cut its lineage.

    Used where a result must stay identical across several later reads (for example
    partition-derived ids) and where recomputation after an executor loss would be costly.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def set_aside(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` read back from a compressed copy in the shared folder, which is removed at the end.

    For rows that are only needed while a table changes: ``freeze`` keeps them uncompressed, and for longer.
    """
    spark, copy = df.sparkSession, scratch_dir(df.sparkSession, "aside")
    try:
        df.write.parquet(copy)
        yield spark.read.schema(df.schema).parquet(copy)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(copy)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-file-per-table inputs."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of a folder laid out as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def shuffle_partitions(spark: SparkSession) -> int:
    """Current ``spark.sql.shuffle.partitions`` as an int."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
