"""Sources and sinks: raw files, archived file tables, the record table."""

from epistle.sources.files import (
    message_files,
    read_mail_files,
    read_prose_files,
    scan_lines,
    scan_message_files,
)
from epistle.sources.records import (
    SchemaMismatch,
    check_record_schema,
    load_messages,
    one_per_file,
    read_mail_records,
    write_mail_records,
)

__all__ = [
    "SchemaMismatch",
    "check_record_schema",
    "load_messages",
    "message_files",
    "one_per_file",
    "read_mail_files",
    "read_mail_records",
    "read_prose_files",
    "scan_lines",
    "scan_message_files",
    "write_mail_records",
]
