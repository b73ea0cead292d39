"""One entry per mail address, however people write it."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistle.schema import NO_FROM

# 'display name <address>': the last '<' and the first '>' after it.
_BRACKETED = r"(?s)^(.*)<([^<>]*)>[^<]*$"


def entry_address(entry: Column) -> Column:
    """The bare address of an entry: its last bracketed part, or all of it; A-Z in lower case."""
    bare = F.when(entry.rlike(_BRACKETED), F.regexp_extract(entry, _BRACKETED, 2)).otherwise(entry)
    return F.translate(F.btrim(bare, F.lit(" \t")), string.ascii_uppercase, string.ascii_lowercase)


def entry_name(entry: Column) -> Column:
    """The display name before the bracketed address, without quotes; null when there is none."""
    return F.nullif(F.btrim(F.regexp_extract(entry, _BRACKETED, 1), F.lit(' \t"')), F.lit(""))


def address_directory(mail: DataFrame) -> DataFrame:
    """Per address: its usual display name, every form it is written in, messages sent and received.

    Each message gives its facts once (an address that it lists in two forms
    receives it once), and equal facts are counted map-side before they meet,
    so an address that stands in a third of all messages costs one row per task
    and form.
    """
    sender = F.when(F.col("sender") != NO_FROM, F.array("sender")).otherwise(F.array().cast("array<string>"))
    entries = F.concat(sender, F.col("recipients"))

    def facts(values: Column, kind: str, value) -> Column:
        return F.array_distinct(
            F.transform(
                values,
                lambda e: F.struct(
                    entry_address(e).alias("address"), F.lit(kind).alias("kind"), value(e).cast("string").alias("value")
                ),
            )
        )

    counted = (
        mail.select(
            F.inline(
                F.concat(
                    facts(sender, "sent", lambda e: F.lit(None)),
                    facts(F.col("recipients"), "received", lambda e: F.lit(None)),
                    facts(entries, "name", entry_name),
                    facts(entries, "form", lambda e: e),
                )
            )
        )
        .groupBy("address", "kind", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def of(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    named = (F.col("kind") == "name") & F.col("value").isNotNull()
    return counted.groupBy("address").agg(
        F.min(F.when(named, F.struct(-F.col("n"), "value")))["value"].alias("name"),
        F.sort_array(F.collect_set(of("form", F.col("value")))).alias("forms"),
        F.coalesce(F.sum(of("sent", F.col("n"))), F.lit(0)).cast("long").alias("sent"),
        F.coalesce(F.sum(of("received", F.col("n"))), F.lit(0)).cast("long").alias("received"),
    )
