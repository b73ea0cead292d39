"""Reading, checking and writing the mail record table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epistle.schema import MAIL_RECORD_SCHEMA, RECORD_COLUMNS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared record schema."""


def _shape(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_record_schema(stored: T.StructType) -> None:
    """Raise SchemaMismatch unless `stored` has exactly the record columns and types."""
    want, got = _shape(MAIL_RECORD_SCHEMA), _shape(stored)
    if want != got:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        wrong = sorted(k for k in set(want) & set(got) if want[k] != got[k])
        raise SchemaMismatch(f"record table schema differs: missing={missing} extra={extra} wrong_type={wrong}")


def read_mail_records(spark: SparkSession, path: str, check: bool = True) -> DataFrame:
    """The stored record table with its declared schema.

    The footer schema is compared with the declared one first (metadata only,
    no data scan), so a table of another shape fails instead of being read with
    columns silently filled with nulls.
    """
    if check:
        check_record_schema(spark.read.parquet(path).schema)
    return spark.read.schema(MAIL_RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)


def one_per_file(records: DataFrame) -> DataFrame:
    """One row per filename.

    Rows sharing a filename are copies of one message, so any of them will do.
    This is one shuffle keyed by filename, which is unique per message and so
    cannot be skewed; Catalyst prunes the columns a query does not use before
    the exchange.
    """
    return records.dropDuplicates(["filename"])


def load_messages(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Stored records reduced to one row per message file, optionally registered for SQL."""
    messages = one_per_file(read_mail_records(spark, path)).select(*RECORD_COLUMNS)
    if view:
        messages.createOrReplaceTempView(view)
    return messages


def write_mail_records(records: DataFrame, path: str) -> None:
    """Write records as Parquet; fails if `path` already exists, leaving it untouched."""
    records.select(*RECORD_COLUMNS).write.mode("errorifexists").parquet(path)


def compact_mail(records: DataFrame, partitions: int) -> DataFrame:
    """Merge small partitions (one per tiny file) into at most `partitions` and keep the result for repeated queries.

    `coalesce` only merges partitions, so no shuffle is added; the persisted
    copy spills to disk when it does not fit in memory.
    """
    return records.coalesce(partitions).persist(StorageLevel.MEMORY_AND_DISK)
