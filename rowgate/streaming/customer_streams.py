"""Structured Streaming jobs over raw customer records as they land.

Every job takes a streaming DataFrame of bronze rows (for example
``spark.readStream.schema(...).parquet(landing_folder)``), a checkpoint
folder for its progress and state, and an output location.  A stopped job
restarted with the same checkpoint resumes after the last committed
micro-batch: sinks are either Spark's exactly-once file sink or writes keyed
by the micro-batch id that replace, rather than append to, a replayed batch.

``run_available`` drives a job over everything that has landed and stops,
which is how a scheduled incremental run or a backfill uses these jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowgate.functions.rules import CUSTOMER_RULES, Rule
from rowgate.operators import validate as V
from rowgate.sinks.tables import replace_partitions
from rowgate.sources.tables import Namespace

SILVER = "customers_silver"
QUARANTINE = "customers_quarantine"
EVENT = "_event_time"
#: Enough for counts per window: a micro-batch sends on one row for each window and task, however many rows it has.
WINDOW_STATE_PARTS = 2


def as_event_time(col_name: str):
    """A wall-clock ``timestamp_ntz`` column as an instant, independent of the session time zone.

    Watermarks need instants; the wall clock is read as UTC by plain
    arithmetic, so hour and day windows align with the wall clock.
    """
    return F.expr(
        f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col_name}`))"
    )


def as_wall_clock(col):
    """Inverse of :func:`as_event_time`: an instant back to a ``timestamp_ntz`` wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with an available-now trigger has consumed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


# --------------------------------------------------------------------------
# Continuous audited validation.
# --------------------------------------------------------------------------


def write_validated_batch(batch: DataFrame, batch_id: int, spark: SparkSession, ns: Namespace,
                          rules: Sequence[Rule] = CUSTOMER_RULES) -> None:
    """Validate one micro-batch and write both layers, keyed by ``batch_id``.

    The batch is validated once; the outcome is persisted for the two
    writes (lost blocks are recomputed from the batch's source files).  Each
    layer is partitioned by ``batch_id`` and written with dynamic partition
    overwrite, so a batch replayed after a failure replaces its own rows.
    The quarantine time is one instant per micro-batch.
    """
    outcome = V.audited_outcome(batch, rules).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
    try:
        cols = list(batch.columns)
        silver = outcome.where(F.col("layer") == "silver").select(*cols, "batch_id")
        quarantine = outcome.where(F.col("layer") == "quarantine").select(
            *cols, "dq_failures", "quarantined_at", "batch_id"
        )
        replace_partitions(spark, silver, ns.table(SILVER), ["batch_id"])
        replace_partitions(spark, quarantine, ns.table(QUARANTINE), ["batch_id"])
    finally:
        outcome.unpersist()


def start_stream_quarantine(stream: DataFrame, ns: Namespace, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Validate landing records per micro-batch into silver and quarantine tables."""
    spark = stream.sparkSession
    ns.create(spark)
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: write_validated_batch(df, bid, spark, ns)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_stream_outcome(spark: SparkSession, ns: Namespace, columns: Sequence[str]) -> DataFrame:
    """Both layers written by the stream, as one table with ``layer``."""
    silver = spark.read.table(ns.table(SILVER)).select(
        F.lit("silver").alias("layer"), *columns,
        F.lit(None).cast("string").alias("dq_failures"), F.lit(None).cast("timestamp").alias("quarantined_at"),
    )
    quarantine = spark.read.table(ns.table(QUARANTINE)).select(
        F.lit("quarantine").alias("layer"), *columns, "dq_failures", "quarantined_at"
    )
    return silver.unionByName(quarantine)


# --------------------------------------------------------------------------
# Replay removal.
# --------------------------------------------------------------------------


def dedup_records(stream: DataFrame, key: str = "record_id", event_time: str = "loaded_at",
                  delay: str = "1 hour") -> DataFrame:
    """Keep the first delivery of each record; state is kept for ``delay`` of event time.

    Replayed copies share their arrival time, so state older than the delay
    can be dropped without letting a copy through.
    """
    return (
        stream.withColumn(EVENT, as_event_time(event_time))
        .withWatermark(EVENT, delay)
        .dropDuplicatesWithinWatermark([key])
        .drop(EVENT)
    )


def start_file_sink(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                    available_now: bool = True, state_parts: int | None = None) -> StreamingQuery:
    """Write a stream to Parquet files (exactly-once through the sink's commit log).

    Every micro-batch saves the state of each shuffle partition, even an empty
    one, so a new stream gets no more of them than the cluster runs at once, or
    than ``state_parts``.  Its checkpoint keeps that number.
    """
    spark = df.sparkSession
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.outputMode(mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    most = spark.sparkContext.defaultParallelism
    spark.conf.set(key, min(int(previous), most, state_parts or most))
    try:
        return w.start()  # takes the settings as they are now
    finally:
        spark.conf.set(key, previous)


# --------------------------------------------------------------------------
# Hourly failure counts by arrival time.
# --------------------------------------------------------------------------


def _failures_per_window(agg: DataFrame, checks) -> DataFrame:
    """Unpivot per-window rule counts ``f0..fn`` to one row per rule with at least one failure."""
    pairs = F.array(
        *[F.struct(F.lit(r.failure).alias("failure_name"), F.col(f"f{i}").alias("failures"))
          for i, (r, _) in enumerate(checks)]
    )
    return agg.select(
        as_wall_clock(F.col("w.start")).alias("window_start"), F.col("rows"), F.explode(pairs).alias("p")
    ).select(
        "window_start", "p.failure_name", F.col("p.failures").cast("bigint").alias("failures"),
        F.col("rows").cast("bigint").alias("rows"),
    ).where(F.col("failures") >= 1)


def hourly_failure_counts(stream: DataFrame, event_time: str = "loaded_at", delay: str = "1 hour",
                          rules: Sequence[Rule] = CUSTOMER_RULES) -> DataFrame:
    """Per one-hour window of ``event_time``: rows and failures per rule, emitted once closed.

    The aggregation keeps one count per rule and window in state; windows are
    emitted in append mode when the watermark passes their end, unpivoted to
    one row per rule with at least one failure.
    """
    checks = V.rule_checks(stream, rules)
    agg = (
        stream.withColumn(EVENT, as_event_time(event_time))
        .withWatermark(EVENT, delay)
        .groupBy(F.window(EVENT, "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(~ok).alias(f"f{i}") for i, (_, ok) in enumerate(checks)],
        )
    )
    return _failures_per_window(agg, checks)


def hourly_failure_counts_batch(rows: DataFrame, event_time: str = "loaded_at",
                                rules: Sequence[Rule] = CUSTOMER_RULES) -> DataFrame:
    """The same counts over a bounded DataFrame (used to close the windows still open at end of input)."""
    checks = V.rule_checks(rows, rules)
    agg = rows.groupBy(F.window(as_event_time(event_time), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(~ok).alias(f"f{i}") for i, (_, ok) in enumerate(checks)]
    )
    return _failures_per_window(agg, checks)


# --------------------------------------------------------------------------
# Late-row dropping by source change time.
# --------------------------------------------------------------------------


def counts_by_change_day(stream: DataFrame, event_time: str = "updated_at", delay: str = "7 days") -> DataFrame:
    """Daily row counts by source change time; rows older than the watermark are dropped.

    The watermark trails the largest change time seen by ``delay``; a record
    whose change time is already behind it when it arrives no longer counts.
    """
    return (
        stream.withColumn(EVENT, as_event_time(event_time))
        .withWatermark(EVENT, delay)
        .groupBy(F.window(EVENT, "1 day").alias("w"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(as_wall_clock(F.col("w.start")).alias("day_start"), as_wall_clock(F.col("w.end")).alias("day_end"), "rows")
    )


def counts_by_change_day_batch(rows: DataFrame, event_time: str = "updated_at") -> DataFrame:
    return (
        rows.where(F.col(event_time).isNotNull())
        .groupBy(F.window(as_event_time(event_time), "1 day").alias("w"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(as_wall_clock(F.col("w.start")).alias("day_start"), as_wall_clock(F.col("w.end")).alias("day_end"), "rows")
    )


@dataclass(frozen=True)
class Closed:
    """Windows emitted by a stream plus those still open when the input ended."""

    emitted: DataFrame
    flushed: DataFrame

    def all(self) -> DataFrame:
        return self.emitted.unionByName(self.flushed)


def close_open_windows(
    emitted: DataFrame,
    source: DataFrame,
    batch_counts,
    watermark,
    event_time: str,
    window_col: str,
    window: str,
) -> Closed:
    """At the end of a bounded input, count the windows the watermark has not closed yet.

    Only rows at or after the start of the window holding the final
    watermark are aggregated, and windows the stream already emitted are
    left out, so each window appears exactly once.
    """
    tail = source
    if watermark is not None:
        tail = source.where(F.col(event_time) >= F.date_trunc(window, F.lit(watermark).cast("timestamp_ntz")))
    flushed = batch_counts(tail).join(emitted.select(window_col).distinct(), window_col, "left_anti")
    return Closed(emitted, flushed)


def final_watermark(query: StreamingQuery):
    """The event-time watermark after the query's last micro-batch, or None."""
    progress = query.lastProgress or {}
    wm = (progress.get("eventTime") or {}).get("watermark")
    if wm is None:
        for p in reversed(query.recentProgress or []):
            wm = (p.get("eventTime") or {}).get("watermark")
            if wm is not None:
                break
    if wm is None:
        return None
    from datetime import datetime

    return datetime.strptime(wm.replace("Z", ""), "%Y-%m-%dT%H:%M:%S.%f")
