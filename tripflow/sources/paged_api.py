"""Pages of a trip API: JSON arrays of records, one fetched page per row.

Pages are numbered from 1 and the total is unknown; the first page with an empty array
ends the data. Records are exploded with their position, keys renamed to snake case,
and keys that are null in every record are left out.

``PagedApi`` is a Spark data source that requests ranges of pages in parallel tasks. Since only a page
itself tells whether the data ends there, ranges are read in waves that double, until one has an empty page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tripflow.operators.incremental import append_evolving
from tripflow.operators.tables import create_like
from tripflow.session import freeze

# Pages that one task requests, and those of the first wave.
TASK_PAGES = 8
FIRST_WAVE = 64

# Declared types of the API record keys.
RECORD_SCHEMA = (
    "vendor_name string, Trip_Pickup_DateTime string, Trip_Dropoff_DateTime string, Passenger_Count bigint, "
    "Trip_Distance double, Start_Lon double, Start_Lat double, Rate_Code string, store_and_forward string, "
    "End_Lon double, End_Lat double, Payment_Type string, Fare_Amt double, surcharge double, mta_tax double, "
    "Tip_Amt double, Tolls_Amt double, Total_Amt double"
)
TIME_KEYS = ("Trip_Pickup_DateTime", "Trip_Dropoff_DateTime")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def snake_case(name: str) -> str:
    """Trip_Pickup_DateTime -> trip_pickup_date_time, Fare_Amt -> fare_amt."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    return re.sub(r"_+", "_", s).lower()


def normalize_names(df: DataFrame) -> DataFrame:
    """Snake-case every column name; fails on a collision."""
    names = [snake_case(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"snake-case names collide: {names}")
    return df.toDF(*names)


def api_records(pages: DataFrame) -> DataFrame:
    """One row per record of every page: page_number, record_index and typed fields."""
    fields_ddl = ",".join(":".join(f.strip().split(" ")) for f in RECORD_SCHEMA.split(","))
    arr = F.from_json("body", f"array<struct<{fields_ddl}>>")
    exploded = pages.select("page_number", F.posexplode(arr).alias("record_index", "r"))
    fields = [f.strip().split(" ")[0] for f in RECORD_SCHEMA.split(",")]
    cols = []
    for f in fields:
        c = F.col(f"r.{f}")
        cols.append((F.to_timestamp_ntz(c, F.lit(TIME_FORMAT)) if f in TIME_KEYS else c).alias(f))
    return exploded.select("page_number", F.col("record_index").cast("int"), *cols)


def pages_before_first_empty(pages: DataFrame) -> DataFrame:
    """Pages before the first page whose array is empty; all pages when none is empty."""
    size = F.json_array_length("body")
    first_empty = pages.where(size == 0).agg(F.min("page_number").alias("stop")).first()["stop"]
    return pages if first_empty is None else pages.where(F.col("page_number") < F.lit(first_empty))


def ingest_pages(pages: DataFrame) -> DataFrame:
    """The trip table of a paged API: snake-case columns, all-null keys dropped."""
    return named_records(api_records(pages_before_first_empty(pages)))


def named_records(records: DataFrame) -> DataFrame:
    """Records with snake-case columns, without the keys that none of them fills."""
    data_cols = [c for c in records.columns if c not in ("page_number", "record_index")]
    # One row with a non-null count per key decides which keys carry any value.
    counts = records.agg(*[F.count(c).alias(c) for c in data_cols]).first().asDict()
    keep = [c for c in data_cols if counts[c] > 0]
    return normalize_names(records.select("page_number", "record_index", *keep))


def fetch_page(url: str) -> str:
    """The body at a URL; a page that does not exist is an empty array."""
    try:
        with urlopen(url) as answer:
            return answer.read().decode()
    except HTTPError as error:
        if error.code != 404:
            raise
    except URLError as error:
        if not isinstance(error.reason, FileNotFoundError):
            raise
    return "[]"


class _Pages(DataSourceReader):
    def __init__(self, options: dict):
        self.url, self.first, self.end = options["url"], int(options["first"]), int(options["end"])
        self.step = int(options.get("taskPages", TASK_PAGES))

    def partitions(self) -> list[InputPartition]:
        return [InputPartition((at, min(at + self.step, self.end))) for at in range(self.first, self.end, self.step)]

    def read(self, partition: InputPartition) -> Iterator[tuple[int, str]]:
        for page in range(*partition.value):
            yield page, fetch_page(self.url.format(page=page))


class PagedApi(DataSource):
    """Pages ``first`` to before ``end`` of an API; ``url`` has ``{page}`` in place of the number.

    ``taskPages`` pages are requested by each task, one after the other.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return "page_number bigint, body string"

    def reader(self, schema) -> DataSourceReader:
        return _Pages(self.options)


def read_new_pages(spark: SparkSession, url: str, first: int = 1, wave: int = FIRST_WAVE) -> DataFrame:
    """Pages from ``first`` to before the first empty one, each requested once."""
    spark.dataSource.register(PagedApi)
    source = spark.read.format("paged_api").option("url", url)
    pages = None
    while True:
        found = freeze(source.option("first", first).option("end", first + wave).load())
        pages = found if pages is None else pages.unionByName(found)
        if found.where(F.json_array_length("body") == 0).limit(1).count():
            return pages_before_first_empty(pages)
        first, wave = first + wave, wave * 2


def ingest_new_records(spark: SparkSession, url: str, table: str, wave: int = FIRST_WAVE) -> DataFrame:
    """Append the records that a growing API gained since the last run to ``table``; return them.

    The last record in the table is the position that the run goes on from, so it is saved in one step with
    the rows. Its page is read again, since it may have grown. ``run`` counts the runs that added records. A key
    that is first filled in a later run becomes a new column.
    """
    known = spark.catalog.tableExists(table)
    last = spark.table(table).agg(F.max("run").alias("run"), F.max(F.struct("page_number", "record_index")).alias("at")).first() if known else None
    started = last is not None and last["at"] is not None
    records = api_records(read_new_pages(spark, url, last["at"].page_number if started else 1, wave))
    if started:
        page, index = last["at"]
        records = records.where((F.col("page_number") > page) | (F.col("record_index") > index))
    run = F.lit(last["run"] + 1 if started else 1).cast("int").alias("run")
    new = freeze(named_records(records).select(run, "*"))
    create_like(new, table)
    append_evolving(new, table)
    return new
