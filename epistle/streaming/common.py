"""Pieces shared by the streaming jobs: the file stream source and idempotent batch output.

Archived files arrive as Parquet files of the mail file schema in a landing
folder; the stream reads them oldest first (by file modification time).  Jobs
that need more than Spark's built-in sinks use `foreachBatch` and write each
micro-batch to a folder named by batch id, each attempt in a folder of its own.
Only an attempt that was committed is ever read.  A batch that is replayed
after a failure skips the write when an attempt was committed, and else starts
a new one beside the half-written one; so no row counts twice and nothing is
ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epistle.schema import MAIL_FILE_SCHEMA
from epistle.sources.files import written_path


def file_stream(
    spark: SparkSession, landing: str, files_per_batch: int | None = None, raw: bool = False
) -> DataFrame:
    """Streaming DataFrame of archived files landing under `landing` (glob allowed).

    By default the landing files are Parquet files of the mail file schema.
    With `raw=True` they are the message files themselves: each file is read
    whole, only names ending in '.txt' are listed, and path, arrival time and
    size come from the file's metadata.
    """
    reader = spark.readStream.option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if not raw:
        return reader.schema(MAIL_FILE_SCHEMA).parquet(landing)
    text = reader.option("pathGlobFilter", "*.txt").text(landing, wholetext=True)
    return text.select(
        written_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("content"),
    )


def committed_attempts(spark: SparkSession, root: str, batch: int | str = "*") -> list[str]:
    """Folders of the committed batches under `root`, or of one batch; a batch has one at most."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{root.rstrip('/')}/batch_id={batch}/attempt=*/_SUCCESS"
    )
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getParent().toString() for found in fs.globStatus(pattern) or []]


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under `root`, once per batch id, optionally in partition folders."""
    if committed_attempts(df.sparkSession, root, batch_id):
        return
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, root: str, schema, batch: int | str = "*") -> DataFrame:
    """All committed batches under `root`, or one, with their `batch_id` column; empty when none yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    attempts = committed_attempts(spark, root, batch)
    if not attempts:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*attempts).select(*full.names)


def latest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The values of each key from the most recent batch that reported it."""
    latest = F.max_by(F.struct(*values), "batch_id")
    return updates.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


class UpdateTable:
    """The current values of a stream's keys: a snapshot and the batches after it.

    Each batch appends the values that it changed.  After `batches` of them the
    next one first writes a snapshot of all values so far and then starts a new
    section, so a read opens one snapshot and less than `batches` + 1 batches,
    however long the stream has run.  `batches` must stay the same for a folder.
    """

    def __init__(self, root: str, schema: T.StructType, keys: list[str], batches: int = 100):
        self.root, self.schema, self.keys, self.batches = root.rstrip("/"), schema, keys, batches

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Write the changed values of one batch, once, and the snapshot before it if one is due."""
        section, snapshots = batch_id // self.batches, f"{self.root}/snapshots"
        if section and not committed_attempts(changed.sparkSession, snapshots, section):
            write_batch(self.read(changed.sparkSession, before=section), snapshots, section)
        write_batch(changed, f"{self.root}/section={section}", batch_id)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current values, or those at the end of the last section before the given one."""
        sections = [s for s in self._sections(spark) if before is None or s < before]
        last = max(sections, default=0)
        # A snapshot's number is never greater than that of a batch after it, so the batches win.
        rows = read_batches(spark, f"{self.root}/snapshots", self.schema, last)
        rows = rows.unionByName(read_batches(spark, f"{self.root}/section={last}", self.schema))
        return latest_per_key(rows, self.keys, [f.name for f in self.schema.fields if f.name not in self.keys])

    def _sections(self, spark: SparkSession) -> list[int]:
        """Sections with a committed batch."""
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/section=*")
        found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        numbers = sorted((int(f.getPath().getName().partition("=")[2]) for f in found), reverse=True)
        newest = next((n for n in numbers if committed_attempts(spark, f"{self.root}/section={n}")), None)
        return [n for n in numbers if newest is not None and n <= newest]
