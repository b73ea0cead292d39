"""A copy of the record table that can be shared: readable by the reports, but not by people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK = r" \t\n\x0B\f\r"


def pseudonym(text: Column, key: str) -> Column:
    """Equal texts get equal pseudonyms, which lead back to no text without the key."""
    return F.substring(F.sha2(F.concat(F.lit(key), text), 256), 1, 16)


def _shared_subject(subject: Column, key: str) -> Column:
    """Every word replaced, but for white space and `re:` prefixes, by which replies are matched."""

    def shared(part: Column) -> Column:
        prefix = F.regexp_extract(part, "^(?:[rR][eE]:)*+", 0)
        rest = F.substr(part, F.length(prefix) + 1)
        return F.when(part.rlike(f"^[{_BLANK}]") | (rest == ""), part).otherwise(F.concat(prefix, pseudonym(rest, key)))

    parts = F.regexp_extract_all(subject, F.lit(f"[{_BLANK}]+|[^{_BLANK}]+"), 0)
    return F.array_join(F.transform(parts, shared), "")


def shareable_mail_records(mail: DataFrame, key: str) -> DataFrame:
    """Records with pseudonyms for filenames, addresses and the words of subjects; dates and defects stay."""
    return mail.select(
        pseudonym(F.col("filename"), key).alias("filename"),
        pseudonym(F.col("sender"), key).alias("sender"),
        F.transform("recipients", lambda r: pseudonym(r, key)).alias("recipients"),
        "date",
        "day",
        _shared_subject(F.col("subject"), key).alias("subject"),
        "defects",
    )
