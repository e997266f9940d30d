"""Event-time lateness and window aggregates over decoded ride messages.

Lateness follows the message order: a message is late when its event time is more than
the delay behind the largest event time of all earlier messages. That is computed
exactly with a distributed running maximum (see ``operators.prefix``), optionally
seeded with the maximum carried over from earlier micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.functions.time import from_epoch_seconds_floor
from tripflow.operators.prefix import prefix_max
from tripflow.streaming.messages import ORDER

WATERMARK_SECONDS = 5
SESSION_GAP_SECONDS = 300


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Event time: pickup milliseconds divided by 1000, fraction dropped, as UTC timestamp."""
    return decoded.withColumn("event_time", from_epoch_seconds_floor("lpep_pickup_datetime"))


def mark_late(decoded: DataFrame, delay_seconds: int = WATERMARK_SECONDS, prior_max=None, seen: str | None = None) -> DataFrame:
    """Add ``is_late`` to decoded messages carrying ``event_time``.

    ``prior_max`` is the largest event time seen before these messages (for example in
    earlier micro-batches), or None. A column ``seen`` keeps what each message is compared with.
    """
    marked = prefix_max(decoded, "event_time", ORDER, out="_seen_max")
    if prior_max is not None:
        marked = marked.withColumn("_seen_max", F.greatest("_seen_max", F.lit(prior_max).cast("timestamp")))
    late = F.coalesce(F.col("event_time") < F.col("_seen_max") - F.make_interval(secs=F.lit(delay_seconds)), F.lit(False))
    marked = marked.withColumn("is_late", late)
    return marked.withColumnRenamed("_seen_max", seen) if seen else marked.drop("_seen_max")


def tumbling_counts(kept: DataFrame, size: str = "5 minutes", key: str = "PULocationID") -> DataFrame:
    """Messages per key in epoch-aligned tumbling windows: window_start, key, num_trips."""
    rows = kept.where(F.col("event_time").isNotNull())
    return rows.groupBy(F.window("event_time", size).alias("w"), key).agg(F.count(F.lit(1)).alias("num_trips")).select(
        F.col("w.start").alias("window_start"), key, "num_trips"
    )


def tumbling_sum(kept: DataFrame, value: str, out: str, size: str = "1 hour") -> DataFrame:
    """Sum of a value over all keys in tumbling windows; NULL values ignored."""
    rows = kept.where(F.col("event_time").isNotNull())
    return rows.groupBy(F.window("event_time", size).alias("w")).agg(F.sum(value).alias(out)).select(
        F.col("w.start").alias("window_start"), out
    )


def session_counts(kept: DataFrame, key: str = "PULocationID", gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per key: a gap of more than ``gap_seconds`` between consecutive event
    times starts a new one. window_start = first event, window_end = last event + gap.

    Events of one key in a period as long as the gap always share a session, so they are first
    counted together; a hot key then has one row per period, not per event.
    """
    rows = kept.where(F.col("event_time").isNotNull())
    period = F.floor(F.unix_timestamp("event_time") / gap_seconds)
    pieces = rows.groupBy(key, period.alias("_period")).agg(
        F.min("event_time").alias("window_start"),
        (F.max("event_time") + F.make_interval(secs=F.lit(gap_seconds))).alias("window_end"),
        F.count(F.lit(1)).alias("num_trips"),
    )
    return merge_sessions(pieces.drop("_period"), key)


def merge_sessions(sessions: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Join sessions of one key that overlap or touch, such as parts of one from several batches."""
    order = Window.partitionBy(key).orderBy("window_start", "window_end")
    reach = F.max("window_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("window_start") > reach, F.lit(True)).cast("int")
    numbered = sessions.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_session").agg(
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"), F.sum("num_trips").alias("num_trips"),
    ).select("window_start", "window_end", key, "num_trips")


def with_closing_message(closed: DataFrame, messages: DataFrame, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Add the position of the message that closed each session: the first one that carries the largest
    event time more than the delay past ``window_end``.

    ``messages`` has ``event_time`` and ``seen_max``, the largest event time before it. Messages that raise it
    cover the time line without overlap; each session's end lies in the rise of exactly one.
    """
    def hour(c):
        return F.date_trunc("hour", c)

    rises = messages.where("event_time > seen_max").select(
        "seen_max", "event_time", F.col("partition_id").alias("closed_by_partition"), F.col("offset_id").alias("closed_by_offset"),
        F.explode(F.sequence(hour("seen_max"), hour("event_time"), F.expr("interval 1 hour"))).alias("_hour"))
    due = closed.withColumn("_due", F.col("window_end") + F.make_interval(secs=F.lit(delay_seconds))).withColumn("_hour", hour("_due"))
    found = due.join(rises, "_hour").where("seen_max <= _due and _due < event_time")
    return found.select(*closed.columns, "closed_by_partition", "closed_by_offset")
