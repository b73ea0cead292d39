"""Fixed schemas of the tables the library reads and writes.

Schemas are declared, never inferred: a record table with a different shape
is an error, not something to guess around.
"""

from pyspark.sql import types as T

# One row per archived file: where it lives, when it reached the archive,
# its UTF-8 byte length and its whole text.
MAIL_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

# One row per message file: the header fields every report reads.
MAIL_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sender", T.StringType()),
        T.StructField("recipients", T.ArrayType(T.StringType())),
        T.StructField("date", T.LongType()),
        T.StructField("day", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("defects", T.ArrayType(T.StringType())),
    ]
)

# Column order in which extraction hands out records.
RECORD_COLUMNS = ["filename", "sender", "recipients", "date", "day", "subject", "defects"]

# Plain text files for word counts.
PROSE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

# Placeholders a record uses when a header is absent.
NO_FROM = "(no from)"
NO_SUBJECT = "(no subject)"

# Field defect labels, in the order a record lists them.
MISSING_SUBJECT = "Missing subject"
NO_RECIPIENTS = "No or empty recipients!"
NO_FROM_FIELD = "No or empty FROM field!"
MISSING_DATE = "Missing date"
FIELD_DEFECT_LABELS = [MISSING_SUBJECT, NO_RECIPIENTS, NO_FROM_FIELD, MISSING_DATE]

# Header structure defect labels, in report order.
FIRST_LINE_CONTINUATION = "FirstHeaderLineIsContinuationDefect"
MISPLACED_ENVELOPE = "MisplacedEnvelopeHeaderDefect"
MISSING_SEPARATOR = "MissingHeaderBodySeparatorDefect"
HEADER_DEFECT_LABELS = [FIRST_LINE_CONTINUATION, MISPLACED_ENVELOPE, MISSING_SEPARATOR]
