"""From raw message text to typed mail records.

`extract_mail` is one projection over `(filename, content)` rows: no shuffle,
no Python.  The header block is cut off and unfolded once; every field reads
that small string, never the body.  The single-field operators below expose
the same expressions for inspection and for quality checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.functions.headers import (
    day_in_zone,
    decode_encoded_words,
    header_block,
    header_lines,
    header_value,
    parse_date,
    recipient_list,
    sender_address,
    structure_defects,
    unfold,
    worked_out_once,
)
from epistle.schema import (
    MISSING_DATE,
    MISSING_SUBJECT,
    NO_FROM,
    NO_FROM_FIELD,
    NO_RECIPIENTS,
    NO_SUBJECT,
    RECORD_COLUMNS,
)


def _with_headers(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Adds `headers`: the unfolded header block; `content` is dropped."""
    return files.select("filename", worked_out_once(unfold(header_block(F.col("content")))).alias("headers"), *keep)


def _fields(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw field values of each message, before defaults are applied."""
    h = F.col("headers")
    return _with_headers(files, keep).select(
        "filename",
        *keep,
        sender_address(header_value(h, "from")).alias("sender"),
        recipient_list(header_value(h, "to"), header_value(h, "cc"), header_value(h, "bcc")).alias("recipients"),
        parse_date(header_value(h, "date")).alias("when"),
        header_value(h, "subject").alias("raw_subject"),
    )


def field_defect_labels(sender: str, recipients: str, date: str, raw_subject: str):
    """Labels of the defaults a record needed, in record order."""
    return F.array_compact(
        F.array(
            F.when(F.col(raw_subject).isNull(), F.lit(MISSING_SUBJECT)),
            F.when(F.size(recipients) == 0, F.lit(NO_RECIPIENTS)),
            F.when(F.col(sender).isNull(), F.lit(NO_FROM_FIELD)),
            F.when(F.col(date).isNull(), F.lit(MISSING_DATE)),
        )
    )


def extract_mail(files: DataFrame, tz: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One mail record per `(filename, content)` row.

    sender: first From entry or '(no from)'.  recipients: distinct To, Cc, Bcc
    entries.  date: epoch ms or null.  day: local day in the header's offset,
    or in zone `tz` when given.  subject: encoded words decoded, '(no subject)'
    when missing.  defects: labels of the defaults used.  Columns named in
    `keep` are carried through unchanged after the record columns.
    """
    f = _fields(files, keep).select("filename", *keep, "sender", "recipients", "raw_subject", worked_out_once(F.col("when")).alias("when"))
    day = F.col("when.day") if tz is None else day_in_zone(F.col("when.ms"), tz)
    return f.select(
        "filename",
        F.coalesce("sender", F.lit(NO_FROM)).alias("sender"),
        "recipients",
        F.col("when.ms").alias("date"),
        day.alias("day"),
        F.coalesce(decode_encoded_words(F.col("raw_subject")), F.lit(NO_SUBJECT)).alias("subject"),
        field_defect_labels("sender", "recipients", "when.ms", "raw_subject").alias("defects"),
        *keep,
    ).select(*RECORD_COLUMNS, *keep)


def header_values(files: DataFrame) -> DataFrame:
    """One row per header line of each message: position from 1, lower-cased name, value."""
    h = _with_headers(files)
    return h.select("filename", F.posexplode(header_lines(F.col("headers"))).alias("pos", "header")).select(
        "filename",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("header.name").alias("name"),
        F.col("header.value").alias("value"),
    )


def message_sender(files: DataFrame) -> DataFrame:
    return _fields(files).select("filename", F.coalesce("sender", F.lit(NO_FROM)).alias("sender"))


def message_recipients(files: DataFrame) -> DataFrame:
    return _fields(files).select("filename", "recipients")


def message_sent_time(files: DataFrame) -> DataFrame:
    return _fields(files).select("filename", F.col("when.ms").alias("date"))


def message_sent_day(files: DataFrame, tz: str | None = None) -> DataFrame:
    """Calendar day in the header's offset, or in zone `tz`."""
    f = _fields(files)
    day = F.col("when.day") if tz is None else day_in_zone(F.col("when.ms"), tz)
    return f.select("filename", day.alias("day"))


def message_subject(files: DataFrame) -> DataFrame:
    return _fields(files).select(
        "filename", F.coalesce(decode_encoded_words(F.col("raw_subject")), F.lit(NO_SUBJECT)).alias("subject")
    )


def field_defects(files: DataFrame) -> DataFrame:
    return _fields(files).select(
        "filename", field_defect_labels("sender", "recipients", "when.ms", "raw_subject").alias("defects")
    )


def header_defects(files: DataFrame) -> DataFrame:
    """One row per file and structural problem of its header block."""
    labels = structure_defects(header_block(F.col("content")))
    return files.select("filename", F.explode(labels).alias("defect"))
