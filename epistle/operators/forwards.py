"""Forwarded mail: which message was passed on, and whom it newly reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistle.operators.skew import dealt_anew

DAY_MS = 24 * 60 * 60 * 1000

# The run of reply and forward prefixes that a subject starts with.
_PREFIXES = r"^(?i:(?:re|fwd?):\s*)++"


def latest_received_before(deliveries: DataFrame, asked: DataFrame) -> DataFrame:
    """Per asked (title, person, date), the newest delivery of that title to that person before it.

    `deliveries` holds (title, person, date, filename).  Any time may lie
    between the two, so the search runs in two steps: within each day, and over
    the newest delivery of each earlier day.  One title or person with a large
    share of the mail is thereby spread over its days.
    """
    key = ["title", "person"]
    instants = (
        deliveries.select(*key, "date", "filename", F.lit(False).alias("asked"))
        .unionByName(asked.select(*key, "date", F.lit(None).cast("string").alias("filename"), F.lit(True).alias("asked")))
        .groupBy(*key, "date")
        .agg(F.max("filename").alias("filename"), F.max("asked").alias("asked"))
        .select(
            *key, "date", "asked", F.floor(F.col("date") / DAY_MS).alias("span"),
            F.when(F.col("filename").isNotNull(), F.struct("date", "filename")).alias("delivery"),
        )
    )

    def before(partition: list[str], order: str):
        earlier = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last("delivery", ignorenulls=True).over(earlier)

    same_day = instants.select(*key, "date", "span", "asked", before([*key, "span"], "date").alias("same_day"))
    days = instants.groupBy(*key, "span").agg(F.max("delivery").alias("delivery"))
    earlier_day = days.select(*key, "span", before(key, "span").alias("earlier_day"))
    found = same_day.where("asked").join(earlier_day, [*key, "span"])
    return found.select(*key, "date", F.coalesce("same_day", "earlier_day").alias("original"))


def forwarded_messages(mail: DataFrame) -> DataFrame:
    """Per forward: the message it passes on, the time between them, and how many people are new to it.

    The original is the newest earlier message of the same title that the
    forward's sender received; without one, its three columns are null.
    """
    dated = mail.where(F.col("date").isNotNull()).select(
        "filename", "sender", "recipients", "date",
        F.regexp_replace("subject", _PREFIXES, "").alias("title"),
        F.regexp_extract("subject", _PREFIXES, 0).rlike("(?i)fwd?:").alias("is_forward"),
    )
    forwards = dated.where("is_forward").withColumnRenamed("sender", "person")
    deliveries = dated.select("title", F.explode("recipients").alias("person"), "date", "filename")
    found = latest_received_before(deliveries, forwards)
    traced = forwards.join(found, ["title", "person", "date"], "left").select(
        "filename", F.col("person").alias("sender"), "recipients",
        F.col("original.filename").alias("original_filename"),
        (F.col("date") - F.col("original.date")).alias("lag_ms"),
    )
    reached = mail.select(
        F.col("filename").alias("original_filename"), F.array_append("recipients", F.col("sender")).alias("reached")
    )
    return traced.join(dealt_anew(reached, "original_filename"), "original_filename", "left").select(
        "filename", "sender", "original_filename", "lag_ms",
        F.when(F.col("reached").isNotNull(), F.size(F.array_except("recipients", "reached")))
        .cast("long").alias("new_recipients"),
    )
