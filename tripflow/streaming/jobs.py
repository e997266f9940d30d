"""Structured Streaming jobs over the ride topic and the reports built on their sinks.

The window job reads the topic as a stream and handles each micro-batch with
``foreachBatch``: malformed payloads go to a quarantine, and lateness is decided exactly in
message order (seeded with the largest event time of earlier batches). Each result keeps only
its open windows or sessions as state. A batch merges its rides into them; what no later ride can
join is closed, written once and never read again by the job. All that a batch writes lies in folders
named by its id, so a retried batch replaces its own rows and a restart neither loses nor
repeats any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.relational import top_k
from tripflow.session import read_table, scratch_dir, table_path, use_utc
from tripflow.operators.prefix import prefix_max
from tripflow.streaming.messages import ORDER, decode_messages, encode_messages
from tripflow.streaming.windows import (
    WATERMARK_SECONDS,
    mark_late,
    merge_sessions,
    session_counts,
    tumbling_counts,
    tumbling_sum,
    with_closing_message,
    with_event_time,
)

RAW_MESSAGE_SCHEMA = "partition_id int, offset_id bigint, publish_time timestamp, payload string"
DECODED_COLUMNS = [
    "partition_id", "offset_id", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
    "DOLocationID", "passenger_count", "trip_distance", "tip_amount", "total_amount", "pickup_time", "dropoff_time",
]


_WINDOWS = "window_start timestamp, PULocationID int, num_trips bigint"
_TIPS = "window_start timestamp, total_tip double"
_SESSIONS = "window_start timestamp, window_end timestamp, PULocationID int, num_trips bigint"
_TABLES = {
    "quarantine": RAW_MESSAGE_SCHEMA,
    "messages": "partition_id int, offset_id bigint, PULocationID int, tip_amount double, event_time timestamp, seen_max timestamp, is_late boolean",
    "progress": "latest timestamp",
    "open_windows": _WINDOWS, "closed_windows": _WINDOWS,
    "open_tips": _TIPS, "closed_tips": _TIPS,
    "open_sessions": _SESSIONS, "closed_sessions": f"{_SESSIONS}, closed_by_partition int, closed_by_offset bigint",
}
RESULTS = ("windows", "tips", "sessions")


class RideWindowJob:
    """The windowed ride-stream job writing the named ``results`` under ``out_dir``.

    A job that is restarted must name the same results.
    """

    def __init__(self, spark: SparkSession, out_dir: str, delay_seconds: int = WATERMARK_SECONDS, results: Sequence[str] = RESULTS):
        self.spark = spark
        self.out = out_dir
        self.delay = delay_seconds
        self.results = tuple(results)

    def _read(self, table: str, batch_id: int | None = None) -> DataFrame:
        """A table of the job, or one batch of it; without rows as long as none has been written."""
        one = batch_id is not None
        schema = _TABLES[table] + ("" if one else ", batch_id bigint")
        try:
            return self.spark.read.schema(schema).parquet(f"{self.out}/{table}" + (f"/batch_id={batch_id}" if one else ""))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> DataFrame:
        """Write a batch's rows of a table in place of those of an earlier attempt; return them read back."""
        names = [field.split(" ")[0] for field in _TABLES[table].split(", ")]
        rows.select(*names).write.mode("overwrite").parquet(f"{self.out}/{table}/batch_id={batch_id}")
        return self._read(table, batch_id)

    def _latest(self, batch_id: int):
        """Largest event time up to and including a batch."""
        return self._read("progress", batch_id).agg(F.max("latest")).first()[0]

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        decoded, bad = decode_messages(batch)
        self._write(bad, "quarantine", batch_id)
        before = self._latest(batch_id - 1)
        marked = self._write(mark_late(with_event_time(decoded), self.delay, before, "seen_max"), "messages", batch_id)
        latest = F.greatest(F.max("event_time"), F.lit(before).cast("timestamp"))
        self._write(marked.agg(latest.alias("latest")), "progress", batch_id)
        latest = self._latest(batch_id)
        for result in self.results:
            self._advance(result, marked, batch_id, latest)

    def _advance(self, result: str, marked: DataFrame, batch_id: int, latest) -> None:
        """Merge a batch's rides into the open rows of a result and move those that are complete to its closed rows."""
        kept = marked.where(~F.col("is_late"))
        still_open = self._read(f"open_{result}", batch_id - 1)
        if result == "windows":
            rows = tumbling_counts(kept, "5 minutes").unionByName(still_open)
            rows = rows.groupBy("window_start", "PULocationID").agg(F.sum("num_trips").alias("num_trips"))
            end = F.col("window_start") + F.expr("interval 5 minutes")
        elif result == "tips":
            rows = tumbling_sum(kept, "tip_amount", "total_tip", "1 hour").unionByName(still_open)
            rows = rows.groupBy("window_start").agg(F.sum("total_tip").alias("total_tip"))
            end = F.col("window_start") + F.expr("interval 1 hour")
        else:
            rows, end = merge_sessions(session_counts(kept).unionByName(still_open)), F.col("window_end")
        complete = F.coalesce(F.lit(latest).cast("timestamp") > end + F.make_interval(secs=F.lit(self.delay)), F.lit(False))
        closed = rows.where(complete)
        if result == "sessions":
            closed = with_closing_message(closed, marked, self.delay)
        self._write(closed, f"closed_{result}", batch_id)
        self._write(rows.where(~complete), f"open_{result}", batch_id)

    def run(self, topic_glob: str, files_per_batch: int | None = None) -> None:
        """Process everything available on the topic, then stop (restartable)."""
        reader = self.spark.readStream.schema(RAW_MESSAGE_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(topic_glob)
        query = (stream.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", f"{self.out}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def _result(self, result: str) -> DataFrame:
        """Closed rows of all batches and those that the last one left open."""
        last = self._read("progress").agg(F.max("batch_id")).first()[0]
        still_open = self._read(f"open_{result}", -1 if last is None else last)
        return self._read(f"closed_{result}").select(*still_open.columns).unionByName(still_open)

    def tumbling_counts(self) -> DataFrame:
        return self._result("windows")

    def tip_totals(self) -> DataFrame:
        return self._result("tips")

    def session_counts(self) -> DataFrame:
        return self._result("sessions")

    def closed_sessions(self) -> DataFrame:
        """Sessions that no later ride can join, each with the position of the message that closed it."""
        return self._read("closed_sessions").drop("batch_id")

    def late_count(self) -> DataFrame:
        return self._read("messages").agg(F.count_if("is_late").alias("late_messages"))

    def malformed_count(self) -> int:
        return self._read("quarantine").count()


def topic_glob(root: str) -> str:
    """A file pattern naming the ride topic's Parquet file(s) in an input folder."""
    path = table_path(root, "ride_messages")
    return path[:-1] + "[" + path[-1] + "]"


def _run_job(spark: SparkSession, root: str, result: str) -> RideWindowJob:
    use_utc(spark)
    job = RideWindowJob(spark, scratch_dir(spark, "ride_stream"), results=[result])
    job.run(topic_glob(root))
    return job


# ---------------------------------------------------------------- batch views of the topic


def decoded_batch(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return decode_messages(read_table(spark, root, "ride_messages"))


def kept_batch(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages with event time and lateness decided over the whole topic."""
    good, _ = decoded_batch(spark, root)
    marked = mark_late(with_event_time(good))
    return marked.where(~F.col("is_late"))


# ---------------------------------------------------------------- queries over an input folder


def decode_ride_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages; malformed payloads written to a quarantine with their position."""
    good, bad = decoded_batch(spark, root)
    bad.write.mode("overwrite").parquet(scratch_dir(spark, "ride_quarantine"))
    return good.select(*DECODED_COLUMNS)


def peek_messages(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` valid messages in topic order."""
    good, _ = decoded_batch(spark, root)
    first = top_k(good, [F.col(c).asc() for c in ORDER], n)
    return first.select("partition_id", "offset_id", "pickup_time", "dropoff_time", "PULocationID", "DOLocationID",
                        "passenger_count", "trip_distance", "tip_amount", "total_amount")


def messages_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic partition, valid or not."""
    use_utc(spark)
    return read_table(spark, root, "ride_messages").groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("message_count"))


def late_message_list(spark: SparkSession, root: str) -> DataFrame:
    """The ride messages dropped as late, each with the largest event time seen before it."""
    good, _ = decoded_batch(spark, root)
    timed = with_event_time(good).where("event_time is not null")
    seen = prefix_max(timed, "event_time", ORDER, out="max_event_time")
    late = F.col("event_time") < F.col("max_event_time") - F.make_interval(secs=F.lit(WATERMARK_SECONDS))
    return seen.where(late).select("partition_id", "offset_id", "event_time", "max_event_time")


def late_message_drops(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages dropped as late by the 5-second watermark, and malformed payloads."""
    good, bad = decoded_batch(spark, root)
    late = mark_late(with_event_time(good)).select(
        F.col("is_late").cast("bigint").alias("late"), F.lit(0).cast("bigint").alias("bad"))
    malformed = bad.select(F.lit(0).cast("bigint").alias("late"), F.lit(1).cast("bigint").alias("bad"))
    both = late.unionByName(malformed)
    return both.agg(
        F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("late_messages"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("malformed_messages"),
    )


def pickup_tumbling_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup zone in 5-minute windows, from the streaming job's sink."""
    return _run_job(spark, root, "windows").tumbling_counts()


def pickup_session_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup zone in 5-minute-gap sessions, from the streaming job's sink."""
    return _run_job(spark, root, "sessions").session_counts()


def closed_session_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every pickup session once it is complete, with the message that closed it; open ones are left out."""
    return _run_job(spark, root, "sessions").closed_sessions()


def hourly_tip_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tip totals per UTC hour, from the streaming job's sink."""
    return _run_job(spark, root, "tips").tip_totals()


def busiest_pickup_windows(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` zone windows with the most trips; ties to the earlier window, then smaller zone."""
    counts = tumbling_counts(kept_batch(spark, root))
    best = top_k(counts, [F.col("num_trips").desc(), F.col("window_start").asc(),
                          F.col("PULocationID").asc_nulls_last()], k)
    from pyspark.sql.window import Window

    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(
        F.col("num_trips").desc(), F.col("window_start").asc(), F.col("PULocationID").asc_nulls_last())))
    return ranked.select("rank", "window_start", "PULocationID", "num_trips")


def longest_pickup_session(spark: SparkSession, root: str) -> DataFrame:
    """The pickup session with the most trips."""
    sessions = session_counts(kept_batch(spark, root))
    return top_k(sessions, [F.col("num_trips").desc(), F.col("window_start").asc(),
                            F.col("PULocationID").asc_nulls_last()], 1)


def top_tip_hour(spark: SparkSession, root: str) -> DataFrame:
    """The hour with the largest tip total; ties to the earlier hour."""
    totals = tumbling_sum(kept_batch(spark, root), "tip_amount", "total_tip", "1 hour").where(
        F.col("total_tip").isNotNull())
    return top_k(totals, [F.col("total_tip").desc(), F.col("window_start").asc()], 1)


def long_trip_running_count(spark: SparkSession, root: str, threshold: float = 5.0) -> DataFrame:
    """A running count of valid messages with distance above a threshold, kept in the
    stream's state store and re-emitted whole after each batch; returns the final row."""
    use_utc(spark)
    out = scratch_dir(spark, "long_trips")
    stream = spark.readStream.schema(RAW_MESSAGE_SCHEMA).parquet(topic_glob(root))
    good, _ = decode_messages(stream)
    counts = good.where(F.col("trip_distance") > threshold).groupBy().agg(F.count(F.lit(1)).alias("long_trips"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/result")

    query = (counts.writeStream.outputMode("complete").foreachBatch(emit)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        return spark.read.parquet(f"{out}/result")
    except AnalysisException:
        return spark.createDataFrame([(0,)], "long_trips bigint")


def trip_message_encode(spark: SparkSession, root: str) -> DataFrame:
    """Green trips as keyless JSON ride messages, also published to a folder topic."""
    use_utc(spark)
    messages = encode_messages(read_table(spark, root, "green_tripdata"))
    path = scratch_dir(spark, "ride_topic")
    messages.write.mode("overwrite").text(path)
    return spark.read.text(path)
