"""Who could have learned what one person knew, through mail passed on in order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.operators.skew import dealt_anew
from epistle.operators.traffic import top_broadcaster
from epistle.sources.steps import written_step


def reachable_people(mail: DataFrame, source: str | None = None, since: int | None = None) -> DataFrame:
    """(address, reached_date, told_by) of everyone whom news from `source` can have reached.

    Whoever gets a message from a person who knew before it was sent knows from
    its date on.  `since` leaves out earlier messages; without `source` the news
    starts with the top broadcaster.  The earliest dates are found in rounds:
    each follows the mail of those whose date has just become earlier, so there
    are as many rounds as steps on the longest way that brought somebody
    forward.  Of several senders at the earliest date, `told_by` is the smallest.
    """
    if source is None:
        leader = top_broadcaster(mail).first()
        source = leader.name if leader else ""
    sent = mail.where("date is not null").select("sender", F.explode("recipients").alias("recipient"), "date")
    sent = sent.where((F.col("sender") != F.col("recipient")) & (F.col("recipient") != source))
    if since is not None:
        sent = sent.where(F.col("date") >= since)
    sent = written_step(sent.distinct(), "dated-deliveries")
    start = mail.sparkSession.range(1).select(
        F.lit(source).alias("address"), F.lit(None).cast("long").alias("reached_date"), F.lit(True).alias("earlier")
    )
    known = start  # the source has no date: it always knew
    told = F.col("reached_date").isNull() | (F.col("date") > F.col("reached_date"))
    while not known.where("earlier").isEmpty():
        teller = dealt_anew(known.where("earlier").select(F.col("address").alias("sender"), "reached_date"), "sender")
        heard = sent.join(teller, "sender").where(told).groupBy(F.col("recipient").alias("address")).agg(F.min("date").alias("heard"))
        after = known.select("address", "reached_date", F.lit(True).alias("knew")).join(heard, "address", "full")
        earlier = F.col("heard").isNotNull() & (F.col("knew").isNull() | (F.col("heard") < F.col("reached_date")))
        known = written_step(
            after.select("address", F.least("reached_date", "heard").alias("reached_date"), earlier.alias("earlier")),
            "reached-people",
        )
    reached = known.where("reached_date is not null").select("address", "reached_date")
    deliveries = sent.join(
        dealt_anew(reached.select(F.col("address").alias("recipient"), F.col("reached_date").alias("date")), "recipient"),
        ["recipient", "date"],
    )
    tellers = dealt_anew(known.select(F.col("address").alias("sender"), "reached_date"), "sender")
    first = deliveries.join(tellers, "sender").where(told)
    return first.groupBy(F.col("recipient").alias("address"), F.col("date").alias("reached_date")).agg(F.min("sender").alias("told_by"))
