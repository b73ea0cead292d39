"""epistle: e-mail archive analytics as Spark DataFrame jobs.

Raw message files become one typed mail record per file; reports over the
records count traffic, find leaders, match replies to their originals under
three definitions, flag damaged messages and tally words.  Every operator is a
function from DataFrame to DataFrame built from Spark SQL expressions, so
Catalyst plans and distributes the work.
"""

from epistle.schema import MAIL_FILE_SCHEMA, MAIL_RECORD_SCHEMA, PROSE_FILE_SCHEMA

__all__ = ["MAIL_FILE_SCHEMA", "MAIL_RECORD_SCHEMA", "PROSE_FILE_SCHEMA"]
