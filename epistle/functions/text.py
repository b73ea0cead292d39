"""Column expressions over subjects, prose and times.

All of them are built-in Spark expressions, evaluated inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epistle.functions.headers import utc_datetime

# Any run of leading 're:' prefixes, each in any case with optional white space after it;
# the possessive repeat matches a run of any length without recursion.
_REPLY_PREFIXES = r"^(?i:re:\s*)++"


def thread_key(subject: Column) -> Column:
    """Subject without its leading 're:' prefixes; 'Fw:' and case of the rest are kept."""
    return F.regexp_replace(subject, _REPLY_PREFIXES, "")


def subject_words(subject: Column) -> Column:
    """Distinct runs of non-white-space characters, case-sensitive, in order of first appearance."""
    return F.array_distinct(F.regexp_extract_all(subject, F.lit(r"\S+"), 0))


def words_contained(words: Column, other: Column) -> Column:
    """True when every element of `words` occurs in `other`."""
    return F.size(F.array_except(words, other)) == 0


def text_lines(content: Column) -> Column:
    """Lines of a text, ending at LF, CR LF or CR; a final line end adds no empty line."""
    stripped = F.regexp_replace(content, r"(?:\r\n|\r|\n)\z", "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\r\n|\r|\n", -1)
    )


def space_words(text: Column) -> Column:
    """Pieces of a text between runs of space characters, empty pieces dropped."""
    return F.filter(F.split(text, " +", -1), lambda w: w != "")


def instant_text(ms: Column) -> Column:
    """ISO-8601 UTC instant: yyyy-MM-ddTHH:mm:ssZ, with .SSS only for non-zero milliseconds."""
    t = utc_datetime(ms)
    base = F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d",
        F.year(t),
        F.month(t),
        F.dayofmonth(t),
        F.hour(t),
        F.minute(t),
        F.floor(F.second(t)).cast("int"),
    )
    millis = F.pmod(ms, F.lit(1000))
    return F.concat(base, F.when(millis != 0, F.format_string(".%03d", millis)).otherwise(F.lit("")), F.lit("Z"))


def duration_text(ms: Column) -> Column:
    """ISO-8601 duration of non-negative milliseconds, e.g. 236000 -> PT3M56S, 0 -> PT0S."""
    hours = F.floor(ms / 3_600_000)
    minutes = F.floor(F.pmod(ms, F.lit(3_600_000)) / 60_000)
    seconds = F.floor(F.pmod(ms, F.lit(60_000)) / 1000)
    millis = F.pmod(ms, F.lit(1000))
    fraction = F.regexp_replace(F.format_string("%03d", millis), "0+$", "")
    sec_text = F.concat(
        seconds.cast("string"),
        F.when(millis != 0, F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
        F.lit("S"),
    )
    body = F.concat(
        F.when(hours != 0, F.concat(hours.cast("string"), F.lit("H"))).otherwise(F.lit("")),
        F.when(minutes != 0, F.concat(minutes.cast("string"), F.lit("M"))).otherwise(F.lit("")),
        F.when((seconds != 0) | (millis != 0), sec_text).otherwise(F.lit("")),
    )
    return F.concat(F.lit("PT"), F.when(body == "", F.lit("0S")).otherwise(body))
