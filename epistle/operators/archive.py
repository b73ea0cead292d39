"""Housekeeping over the archive: folders, copies, arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.functions.headers import header_block, header_value, parse_date, unfold, worked_out_once
from epistle.operators.skew import dealt_anew
from epistle.sources.files import MESSAGE_SUFFIX, message_files

DAY_MS = 24 * 60 * 60 * 1000


def folder_message_counts(files: DataFrame) -> DataFrame:
    """Files, '.txt' files and bytes per (mailbox, folder) of paths root/mailbox/folder/name."""
    parts = F.split("path", "/")
    return files.groupBy(F.get(parts, 1).alias("mailbox"), F.get(parts, 2).alias("folder")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("path").endswith(MESSAGE_SUFFIX).cast("long")).alias("txt_files"),
        F.sum("length").cast("long").alias("bytes"),
    )


def duplicate_message_copies(files: DataFrame) -> DataFrame:
    """Groups of two or more '.txt' files with identical content.

    Files are grouped by the SHA-256 digest and byte length of their content,
    so the shuffle carries 40 bytes per file instead of the text; equal digests
    of equal length stand for equal content.
    """
    msgs = message_files(files)
    keyed = msgs.select(
        F.sha2(F.col("content"), 256).alias("digest"),
        F.octet_length("content").alias("bytes"),
        F.col("filename").alias("path"),
    )
    groups = keyed.groupBy("digest", "bytes").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("path").alias("first_path"),
        F.sort_array(F.collect_list("path")).alias("paths"),
    )
    return groups.where(F.col("copies") >= 2).select("first_path", "copies", "paths")


def distinct_messages(mail: DataFrame) -> DataFrame:
    """One row per message filed under several names: equal sender, date, subject and recipient set.

    Filenames are gathered as a set, so repeated rows of one file change nothing.
    """
    keyed = mail.select(
        "filename", "sender", "date", "subject", F.array_sort(F.array_distinct("recipients")).alias("rset")
    )
    return keyed.groupBy("sender", "date", "subject", "rset").agg(
        F.min("filename").alias("filename"),
        F.sort_array(F.collect_set("filename")).alias("filenames"),
    ).select("filename", "filenames", "sender", "date", "subject")


def _dated_files(files: DataFrame) -> DataFrame:
    """(path, modified, date) of the '.txt' files with a valid Date header."""
    written = header_value(unfold(header_block(F.col("content"))), "date")
    messages = files.where(F.col("path").endswith(MESSAGE_SUFFIX)).select("path", "modified", worked_out_once(written).alias("written"))
    date = worked_out_once(parse_date(F.col("written"))["ms"])
    return messages.select("path", "modified", date.alias("date")).where("date is not null")


def late_file_arrivals(files: DataFrame, threshold_ms: int = DAY_MS) -> DataFrame:
    """'.txt' files that arrived more than threshold_ms after their Date, or before it.

    The check is a single narrow pass over the files that parses each Date once.
    """
    delay = F.unix_millis("modified") - F.col("date")
    return _dated_files(files).select("path", "date", "modified", delay.alias("delay_ms")).where(
        (F.col("delay_ms") > threshold_ms) | (F.col("delay_ms") < 0)
    )


def mailbox_folder_traffic(mail: DataFrame) -> DataFrame:
    """Per (mailbox, folder) of filenames root/mailbox/folder/name: messages, copies filed elsewhere, share.

    A message counts as a copy when another filename holds the same sender,
    date, subject and recipient set.  Group sizes are a map-side-combined
    aggregate joined back on a string key (nulls encoded, so they match), and
    a group of thousands of copies is split by adaptive skew handling.
    """
    parts = F.split("filename", "/")
    key = F.to_json(F.struct("sender", "date", "subject", F.array_sort(F.array_distinct("recipients")).alias("r")))
    keyed = mail.select(
        F.get(parts, 1).alias("mailbox"), F.get(parts, 2).alias("folder"), key.alias("key")
    )
    sizes = dealt_anew(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "key")
    return (
        keyed.join(sizes, "key")
        .groupBy("mailbox", "folder")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum((F.col("n") > 1).cast("long")).alias("copies"))
        .select("mailbox", "folder", "messages", "copies", (F.col("copies") / F.col("messages")).alias("share"))
    )


def late_arrival_by_folder(files: DataFrame, threshold_ms: int = DAY_MS, accuracy: int = 10_000) -> DataFrame:
    """Per (mailbox, folder): dated '.txt' files, those arriving more than threshold_ms late, median delay.

    The delay is arrival time minus the Date header.  The median comes from a
    mergeable quantile digest (rank error at most 1/accuracy of the count), so
    no folder's delays are gathered in one place.
    """
    parts = F.split("path", "/")
    dated = _dated_files(files).select(
        F.get(parts, 1).alias("mailbox"), F.get(parts, 2).alias("folder"),
        (F.unix_millis("modified") - F.col("date")).alias("delay_ms"),
    ).where(F.col("delay_ms").isNotNull())
    return dated.groupBy("mailbox", "folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum((F.col("delay_ms") > threshold_ms).cast("long")).alias("late_files"),
        F.percentile_approx("delay_ms", 0.5, accuracy).alias("median_delay_ms"),
    )
