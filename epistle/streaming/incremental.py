"""Hourly traffic windows over arriving records, under two rules for late data.

The windows judged per file run as `foreachBatch` steps.  Their state (open
windows and the largest date seen) is stored in batch-id folders, and every
output folder is written once per batch id, so a replayed batch after a failure
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epistle.streaming.common import committed_attempts, file_stream, read_batches, write_batch
from epistle.streaming.jobs import _records, _trigger

HOUR_MS = 60 * 60 * 1000
WATERMARK_MS = 2 * 24 * HOUR_MS

_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("sender", T.StringType()),
        T.StructField("messages", T.LongType()),
        T.StructField("deliveries", T.LongType()),
    ]
)
_MAX_SCHEMA = T.StructType([T.StructField("max_date", T.LongType())])
_LATE_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("date", T.LongType()), T.StructField("threshold", T.LongType())]
)


def _sub(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _prior_max(batch: DataFrame) -> DataFrame:
    """Per arrival instant of the batch: the largest date among files that arrived strictly earlier.

    Arrival instants are grouped into hour slots; the running maximum is taken
    within each slot and combined with the maxima of earlier slots, so no
    single task orders the whole batch.
    """
    mods = batch.groupBy("modified").agg(F.max("date").alias("mx")).withColumn(
        "slot", F.floor(F.unix_millis("modified") / HOUR_MS)
    )
    slots = mods.groupBy("slot").agg(F.max("mx").alias("smx"))
    before_slot = slots.select(
        "slot", F.max("smx").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)).alias("before")
    )
    within = Window.partitionBy("slot").orderBy("modified").rowsBetween(Window.unboundedPreceding, -1)
    return mods.join(before_slot, "slot").select(
        "modified", F.greatest(F.max("mx").over(within), F.col("before")).alias("prior")
    )


def _window_batch(spark: SparkSession, output: str, watermark_ms: int):
    def process(batch: DataFrame, batch_id: int) -> None:
        if committed_attempts(spark, _sub(output, "max"), batch_id):
            return
        prev_max = read_batches(spark, _sub(output, "max"), _MAX_SCHEMA, batch_id - 1).agg(F.max("max_date")).first()[0]
        open_prev = read_batches(spark, _sub(output, "open"), _WINDOW_SCHEMA, batch_id - 1).drop("batch_id")
        rows = batch.where(F.col("date").isNotNull()).persist()
        prior = _prior_max(rows)
        threshold = F.greatest(F.col("prior"), F.lit(prev_max).cast("long")) - watermark_ms
        judged = rows.join(prior, "modified").withColumn("threshold", threshold)
        late = judged.where(F.col("date") < F.col("threshold"))
        on_time = judged.where(F.col("threshold").isNull() | (F.col("date") >= F.col("threshold")))
        counted = on_time.groupBy(
            F.timestamp_millis(F.floor(F.col("date") / HOUR_MS) * HOUR_MS).alias("window_start"), "sender"
        ).agg(F.count(F.lit(1)).alias("messages"), F.sum("deliveries").cast("long").alias("deliveries"))
        merged = (
            open_prev.unionByName(counted)
            .groupBy("window_start", "sender")
            .agg(F.sum("messages").cast("long").alias("messages"), F.sum("deliveries").cast("long").alias("deliveries"))
        )
        batch_max = rows.agg(F.max("date")).first()[0]
        seen = [v for v in (prev_max, batch_max) if v is not None]
        new_max = max(seen) if seen else None
        write_batch(late.select("path", "date", "threshold"), _sub(output, "late"), batch_id)
        if new_max is None:
            closed, still_open = merged.limit(0), merged
        else:
            end_ms = F.unix_millis("window_start") + HOUR_MS
            closed = merged.where(end_ms <= new_max - watermark_ms)
            still_open = merged.where(end_ms > new_max - watermark_ms)
        write_batch(closed, _sub(output, "windows"), batch_id)
        write_batch(still_open, _sub(output, "open"), batch_id)
        write_batch(spark.createDataFrame([(new_max,)], _MAX_SCHEMA), _sub(output, "max"), batch_id)
        rows.unpersist()

    return process


def start_hourly_windows(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    watermark_ms: int = WATERMARK_MS, files_per_batch: int | None = None, once: bool = True, raw: bool = False,
) -> StreamingQuery:
    """Messages and deliveries per sender and UTC hour, dropping files that arrive too late.

    A file counts only when its date is no older than the largest date among
    files that arrived before it, minus `watermark_ms`.  A window is emitted
    once that watermark passes its end; files dropped as late are logged.
    """
    rec = _records(file_stream(spark, landing, files_per_batch, raw), keep=["modified"]).select(
        F.col("filename").alias("path"), "modified", "date", "sender",
        F.size("recipients").cast("long").alias("deliveries"),
    )
    writer = rec.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _window_batch(spark, output, watermark_ms)
    )
    return _trigger(writer, once).start()


def read_hourly_windows(spark: SparkSession, output: str, include_open: bool = True) -> DataFrame:
    """Emitted windows, plus (by default) the windows still open after the last batch."""
    closed = read_batches(spark, _sub(output, "windows"), _WINDOW_SCHEMA).drop("batch_id")
    if not include_open:
        return closed
    opened = read_batches(spark, _sub(output, "open"), _WINDOW_SCHEMA)
    last = opened.agg(F.max("batch_id")).first()[0]
    return closed.unionByName(opened.where(F.col("batch_id") == F.lit(last)).drop("batch_id"))


def read_late_files(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, _sub(output, "late"), _LATE_SCHEMA).drop("batch_id")


def start_event_time_windows(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    watermark: str = "2 days", files_per_batch: int | None = None, once: bool = True, raw: bool = False,
) -> StreamingQuery:
    """Hourly messages and deliveries per sender with Spark's own event-time watermark.

    A windowed streaming aggregate in append mode: a window is written to the
    Parquet sink once the watermark (largest event time seen minus `watermark`)
    passes its end, and rows whose window has already closed are dropped.  This
    judges lateness by window end, where `start_hourly_windows` judges each
    file by its own date; both keep state only for windows still open.
    """
    rec = _records(file_stream(spark, landing, files_per_batch, raw)).where(F.col("date").isNotNull())
    events = rec.select(
        F.timestamp_millis("date").alias("sent"), "sender", F.size("recipients").cast("long").alias("deliveries")
    )
    windows = (
        events.withWatermark("sent", watermark)
        .groupBy(F.window("sent", "1 hour"), "sender")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("deliveries").alias("deliveries"))
        .select(F.col("window.start").alias("window_start"), "sender", "messages", "deliveries")
    )
    writer = windows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start(output)


def read_event_time_windows(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(_WINDOW_SCHEMA).parquet(output)
