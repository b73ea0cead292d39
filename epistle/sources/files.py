"""Readers for raw message files and prose files.

Two shapes of input are supported:

* a folder tree (or glob, or list) of raw files, one message per file; names
  are filtered while listing, before any content is read.  Mounted folders are
  listed and read inside tasks, everything else by Spark's whole-file text
  reader, which holds the status of every file on the driver;
* a Parquet table of archived files (`path, modified, length, content`), read
  with its declared schema; the suffix filter is pushed to the scan.

Both give `(filename, content)` rows for extraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.schema import MAIL_FILE_SCHEMA, PROSE_FILE_SCHEMA
from epistle.sources.folders import list_files, mounted_folder, read_files

MESSAGE_SUFFIX = ".txt"


def written_path(uri: Column) -> Column:
    """A file's path as written, from the URI in its metadata, where spaces and other characters are escaped."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def scan_message_files(spark: SparkSession, paths: str | Sequence[str], suffix: str = MESSAGE_SUFFIX) -> DataFrame:
    """One row per raw file under `paths` whose name ends in `suffix` (case-sensitive).

    The suffix acts at listing time, so skipped files are never opened.  An
    empty file gives no row.
    """
    folders = [mounted_folder(spark, path) for path in ([paths] if isinstance(paths, str) else paths)]
    if folders and all(folders):
        return read_files(list_files(spark, folders, suffix))
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}")
    raw = reader.text(paths if isinstance(paths, str) else list(paths), wholetext=True)
    return raw.select(written_path(F.col("_metadata.file_path")).alias("filename"), F.col("value").alias("content"))


def scan_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per text line of the files under `paths` (column `value`)."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths))


def read_mail_files(spark: SparkSession, path: str) -> DataFrame:
    """Archived mail files stored as Parquet, with the fixed file schema."""
    return spark.read.schema(MAIL_FILE_SCHEMA).parquet(path)


def read_prose_files(spark: SparkSession, path: str) -> DataFrame:
    """Archived prose files stored as Parquet, with the fixed prose schema."""
    return spark.read.schema(PROSE_FILE_SCHEMA).parquet(path)


def message_files(files: DataFrame, suffix: str = MESSAGE_SUFFIX) -> DataFrame:
    """(filename, content) of archived files whose path ends in `suffix`.

    The suffix test is a plain column predicate, so Catalyst pushes it into the
    Parquet scan.  Content is passed through unchanged.
    """
    return files.where(F.col("path").endswith(suffix)).select(
        F.col("path").alias("filename"), F.col("content")
    )
