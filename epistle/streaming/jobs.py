"""Structured Streaming jobs over archived mail files as they arrive.

Each `start_*` function starts a streaming query and returns it; progress is
kept in the given checkpoint folder, so stopping and starting again with the
same folders resumes without loss or repeats.  Each `read_*` function reads
the current result from the output folder as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epistle.functions.headers import header_block, structure_defects, worked_out_once
from epistle.operators.extract import extract_mail
from epistle.schema import MAIL_RECORD_SCHEMA, RECORD_COLUMNS
from epistle.sources.files import MESSAGE_SUFFIX
from epistle.streaming.common import UpdateTable, file_stream


def _records(files: DataFrame, keep=()) -> DataFrame:
    msgs = files.where(F.col("path").endswith(MESSAGE_SUFFIX)).withColumnRenamed("path", "filename")
    return extract_mail(msgs, keep=keep)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer


# --- appending records ------------------------------------------------------------------


def start_incremental_ingest(
    spark: SparkSession, landing: str, table: str, checkpoint: str,
    files_per_batch: int | None = None, once: bool = True, raw: bool = False,
) -> StreamingQuery:
    """Append the record of every arriving '.txt' file to the Parquet table at `table`.

    The file sink logs committed batches next to the data, so a restarted
    query neither loses nor repeats a file.  `raw=True` reads the message files
    themselves instead of Parquet files of archived files.
    """
    records = _records(file_stream(spark, landing, files_per_batch, raw)).select(*RECORD_COLUMNS)
    writer = records.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, once).start(table)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(MAIL_RECORD_SCHEMA).parquet(table).select(*RECORD_COLUMNS)


# --- running daily counts ------------------------------------------------------------------

_COUNT_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("day", T.StringType()), T.StructField("n", T.LongType())]
)


def _daily_table(output: str) -> UpdateTable:
    return UpdateTable(output, _COUNT_SCHEMA, ["name", "day"])


def start_daily_counts(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    files_per_batch: int | None = None, once: bool = True, raw: bool = False,
) -> StreamingQuery:
    """Keep messages received per (name, day) current; late files simply add to their day.

    A stateful streaming aggregate; each batch writes the counts that it changed.
    """
    received = _records(file_stream(spark, landing, files_per_batch, raw)).select(
        F.explode("recipients").alias("name"), "day"
    )
    counts = received.groupBy("name", "day").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_daily_table(output).write)
    )
    return _trigger(writer, once).start()


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    return _daily_table(output).read(spark).orderBy(F.col("name").asc(), F.col("day").asc_nulls_last())


# --- leaders ------------------------------------------------------------------------------

_LEADER_SCHEMA = T.StructType(
    [T.StructField("role", T.StringType()), T.StructField("name", T.StringType()), T.StructField("n", T.LongType())]
)


def _leader_table(output: str) -> UpdateTable:
    return UpdateTable(output, _LEADER_SCHEMA, ["role", "name"])


def start_leaders(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    files_per_batch: int | None = None, once: bool = True, raw: bool = False,
) -> StreamingQuery:
    """Keep direct-message counts per recipient and broadcast counts per sender current."""
    rec = _records(file_stream(spark, landing, files_per_batch, raw))
    size = F.size("recipients")
    roles = rec.where(size > 0).select(
        F.when(size == 1, F.lit("direct")).otherwise(F.lit("broadcast")).alias("role"),
        F.when(size == 1, F.get("recipients", 0)).otherwise(F.col("sender")).alias("name"),
    )
    counts = roles.groupBy("role", "name").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_leader_table(output).write)
    )
    return _trigger(writer, once).start()


def read_leaders(spark: SparkSession, output: str) -> DataFrame:
    """Current top direct recipient and top broadcaster; ties to the smallest name."""
    best = _leader_table(output).read(spark).groupBy("role").agg(F.min(F.struct((-F.col("n")).alias("neg"), "name")).alias("b"))
    return best.select("role", F.col("b.name").alias("name"), (-F.col("b.neg")).alias("n"))


# --- defect monitor -----------------------------------------------------------------------

_LABEL_SCHEMA = T.StructType([T.StructField("defect", T.StringType()), T.StructField("files", T.LongType())])


def _label_table(counts: str) -> UpdateTable:
    return UpdateTable(counts, _LABEL_SCHEMA, ["defect"])


def _labelled(spark: SparkSession, landing: str, files_per_batch: int | None, raw: bool) -> DataFrame:
    files = file_stream(spark, landing, files_per_batch, raw).select(
        "path", "content", structure_defects(header_block(F.col("content"))).alias("structure")
    )
    rec = _records(files, keep=["structure"])
    return rec.select(F.col("filename").alias("path"), worked_out_once(F.concat("defects", "structure")).alias("labels"))


def start_defect_monitor(
    spark: SparkSession, landing: str, quarantine: str, counts: str, checkpoint: str,
    files_per_batch: int | None = None, once: bool = True, raw: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Write each defective '.txt' file with its labels to `quarantine`; keep files per label current."""
    labelled = _labelled(spark, landing, files_per_batch, raw)
    q1 = _trigger(
        labelled.where(F.size("labels") > 0)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine")
        .outputMode("append"),
        once,
    ).start(quarantine)
    per_label = labelled.select(F.explode(F.array_distinct("labels")).alias("defect")).groupBy("defect").agg(
        F.count(F.lit(1)).alias("files")
    )
    q2 = _trigger(
        per_label.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/counts")
        .foreachBatch(_label_table(counts).write),
        once,
    ).start()
    return q1, q2


def read_defect_counts(spark: SparkSession, counts: str) -> DataFrame:
    return _label_table(counts).read(spark)
