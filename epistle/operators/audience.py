"""How many different people each sender reached in any period, from stored daily summaries.

A summary is a HyperLogLog sketch of the people mailed on one day.  Sketches
merge without loss, so a period is answered from its days alone, in any order
and however often days were summarised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRECISION = 13  # 2 ** 13 registers: a standard error of about 1.2%, and at most 8 kB a sketch


def daily_audience(mail: DataFrame) -> DataFrame:
    """(sender, day, messages, people) per sender and day; `people` is the sketch.

    `mail` has one row per message; null days and messages without recipients are left out.
    """
    each = mail.where("day is not null").select("sender", "day", F.posexplode("recipients").alias("place", "recipient"))
    return each.groupBy("sender", "day").agg(
        F.count_if(F.col("place") == 0).alias("messages"),
        F.hll_sketch_agg("recipient", F.lit(PRECISION)).alias("people"),
    )


def audience(summaries: DataFrame, periods: Column, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """(sender, period, messages, audience) from stored summaries of the days from `first_day` to `last_day`.

    `periods` are the names of the periods that a day belongs to, as an array.
    """
    if first_day:
        summaries = summaries.where(F.col("day") >= first_day)
    if last_day:
        summaries = summaries.where(F.col("day") <= last_day)
    rows = summaries.select("sender", "messages", "people", F.explode(periods).alias("period"))
    return rows.groupBy("sender", "period").agg(
        F.sum("messages").alias("messages"), F.hll_sketch_estimate(F.hll_union_agg("people")).alias("audience")
    )


def calendar_periods(day: Column) -> Column:
    """The month and year of a day, and 'all'."""
    return F.array(F.substring(day, 1, 7), F.substring(day, 1, 4), F.lit("all"))
