"""Message files read straight from gzip-compressed tar archives."""

from __future__ import annotations

import io
import tarfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epistle.sources.files import MESSAGE_SUFFIX

BATCH_CHARACTERS = 16 * 1024 * 1024


def _members(archives: Iterator[pa.RecordBatch], suffix: str) -> Iterator[pa.RecordBatch]:
    names, texts, held = [], [], 0
    for batch in archives:
        for content in batch.column("content"):
            with tarfile.open(fileobj=io.BytesIO(content.as_buffer()), mode="r|gz") as archive:
                for member in archive:
                    if not (member.isfile() and member.name.endswith(suffix)):
                        continue
                    text = archive.extractfile(member).read().decode("utf-8", "replace")
                    names.append(member.name)
                    texts.append(text)
                    held += len(text)
                    if held >= BATCH_CHARACTERS:
                        yield pa.RecordBatch.from_pydict({"filename": names, "content": texts})
                        names, texts, held = [], [], 0
    if names:
        yield pa.RecordBatch.from_pydict({"filename": names, "content": texts})


def scan_tarballs(spark: SparkSession, paths: str | Sequence[str], suffix: str = MESSAGE_SUFFIX) -> DataFrame:
    """(filename, content) of every file in the archives whose member name ends in `suffix`.

    A gzip stream can only be read from its start, so one task reads each
    archive, member by member; Spark hands it over compressed, at most 2 GB.
    Small archives share a task up to `spark.sql.files.maxPartitionBytes`.
    """
    archives = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths)).select("content")
    return archives.mapInArrow(lambda batches: _members(batches, suffix), "filename string, content string")
