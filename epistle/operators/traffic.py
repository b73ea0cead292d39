"""Who mails whom, and how much.

Input everywhere is a mail table with one row per message file (see
`epistle.sources.one_per_file`).  Every count is a grouped aggregate, which
Spark computes with a map-side partial aggregate before the shuffle, so a hot
address (a mailing list with millions of messages) costs one partial row per
task rather than one task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.functions.headers import day_in_zone, utc_datetime
from epistle.functions.text import thread_key


def delivery_edges(mail: DataFrame) -> DataFrame:
    """One row per message and recipient; messages without recipients give none."""
    return mail.select(
        "filename",
        F.explode("recipients").alias("recipient"),
        "sender",
        "date",
        "day",
        "subject",
        thread_key(F.col("subject")).alias("thread"),
    )


def daily_counts(mail: DataFrame, tz: str | None = None) -> DataFrame:
    """Messages received per (name, day); day in zone `tz` instead of the stored day when given.

    Ordered by name, then day with null days last.
    """
    day = F.col("day") if tz is None else day_in_zone(F.col("date"), tz)
    received = mail.select(F.explode("recipients").alias("name"), day.alias("day"))
    return (
        received.groupBy("name", "day")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("name").asc(), F.col("day").asc_nulls_last())
    )


def daily_sent_counts(mail: DataFrame) -> DataFrame:
    """Messages sent per (sender, day), including messages without recipients."""
    return mail.groupBy("sender", "day").agg(F.count(F.lit(1)).alias("n"))


def direct_messages(mail: DataFrame) -> DataFrame:
    """Messages with exactly one recipient, with that recipient."""
    return mail.where(F.size("recipients") == 1).select(
        "filename", "sender", F.get("recipients", 0).alias("recipient"), "date"
    )


def broadcast_messages(mail: DataFrame) -> DataFrame:
    """Messages with two or more recipients; reach is the recipient count."""
    return mail.where(F.size("recipients") > 1).select(
        "filename", "sender", F.size("recipients").cast("long").alias("reach"), "date"
    )


def direct_counts(mail: DataFrame) -> DataFrame:
    """Direct messages per sole recipient."""
    return direct_messages(mail).groupBy(F.col("recipient").alias("name")).agg(F.count(F.lit(1)).alias("n"))


def broadcast_counts(mail: DataFrame) -> DataFrame:
    """Broadcast messages (not deliveries) per sender."""
    return broadcast_messages(mail).groupBy(F.col("sender").alias("name")).agg(F.count(F.lit(1)).alias("n"))


def top_row(counts: DataFrame) -> DataFrame:
    """The row with the largest n, ties to the smallest name; empty input gives no row.

    A top-1 sort: each task keeps its own best row and only those meet.
    """
    return counts.orderBy(F.col("n").desc(), F.col("name").asc()).limit(1)


def top_direct_recipient(mail: DataFrame) -> DataFrame:
    return top_row(direct_counts(mail))


def top_broadcaster(mail: DataFrame) -> DataFrame:
    return top_row(broadcast_counts(mail))


def message_count(mail: DataFrame) -> DataFrame:
    return mail.agg(F.count(F.lit(1)).alias("n"))


def daily_top_recipient(mail: DataFrame) -> DataFrame:
    """Per non-null day, the recipient of most messages; ties to the smallest name.

    The arg-max is a min over struct(-n, name), an aggregate that combines map-side.
    """
    counts = daily_counts(mail).where(F.col("day").isNotNull())
    best = counts.groupBy("day").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("name"))).alias("b"))
    return best.select("day", F.col("b.name").alias("name"), (-F.col("b.neg")).alias("n"))


def self_addressed_messages(mail: DataFrame) -> DataFrame:
    """Messages whose recipients contain the sender exactly."""
    return mail.where(F.array_contains("recipients", F.col("sender"))).select(
        "filename", "sender", F.size("recipients").cast("long").alias("recipients")
    )


def person_activity(mail: DataFrame) -> DataFrame:
    """Per address: sent, received, direct received, broadcasts sent, first and last date.

    Sender-side and recipient-side facts are unioned and summed in one
    grouped aggregate.
    """
    n = F.size("recipients")
    sent = mail.select(
        F.col("sender").alias("address"),
        F.lit(1).alias("sent"),
        F.lit(0).alias("received"),
        F.lit(0).alias("direct"),
        (n > 1).cast("int").alias("broadcasts"),
        "date",
    )
    received = mail.select(
        F.explode("recipients").alias("address"),
        F.lit(0).alias("sent"),
        F.lit(1).alias("received"),
        (n == 1).cast("int").alias("direct"),
        F.lit(0).alias("broadcasts"),
        "date",
    )
    return (
        sent.unionByName(received)
        .groupBy("address")
        .agg(
            F.sum("sent").cast("long").alias("sent"),
            F.sum("received").cast("long").alias("received"),
            F.sum("direct").cast("long").alias("direct"),
            F.sum("broadcasts").cast("long").alias("broadcasts"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def correspondent_pairs(mail: DataFrame) -> DataFrame:
    """Deliveries per ordered (sender, recipient), with date span and mutuality.

    Both directions of a pair are aggregated under the unordered key in one
    shuffle, so whether the reverse pair exists is known without a self-join.
    """
    e = mail.select("sender", F.explode("recipients").alias("recipient"), "date")
    lo, hi = F.least("sender", "recipient"), F.greatest("sender", "recipient")
    forward = F.col("sender") == lo

    def side(cond):
        return (
            F.sum(F.when(cond, 1).otherwise(0)).cast("long"),
            F.min(F.when(cond, F.col("date"))),
            F.max(F.when(cond, F.col("date"))),
        )

    f_n, f_min, f_max = side(forward)
    b_n, b_min, b_max = side(~forward)
    pairs = e.groupBy(lo.alias("lo"), hi.alias("hi")).agg(
        f_n.alias("f_n"), f_min.alias("f_min"), f_max.alias("f_max"),
        b_n.alias("b_n"), b_min.alias("b_min"), b_max.alias("b_max"),
    )
    mutual = ((F.col("f_n") > 0) & (F.col("b_n") > 0)) | (F.col("lo") == F.col("hi"))
    rows = F.array(
        F.struct(F.col("lo").alias("sender"), F.col("hi").alias("recipient"), F.col("f_n").alias("messages"),
                 F.col("f_min").alias("first_date"), F.col("f_max").alias("last_date")),
        F.struct(F.col("hi").alias("sender"), F.col("lo").alias("recipient"), F.col("b_n").alias("messages"),
                 F.col("b_min").alias("first_date"), F.col("b_max").alias("last_date")),
    )
    return (
        pairs.select(F.explode(rows).alias("p"), mutual.alias("mutual"))
        .where(F.col("p.messages") > 0)
        .select("p.sender", "p.recipient", "p.messages", "p.first_date", "p.last_date", "mutual")
    )


def thread_summary(mail: DataFrame) -> DataFrame:
    """Per thread key: messages, distinct participants, first and last date.

    Participants are counted from distinct (thread, address) pairs, a two-level
    aggregate that stays balanced when one thread is huge.
    """
    m = mail.select("filename", thread_key(F.col("subject")).alias("thread"), "sender", "recipients", "date")
    stats = m.groupBy("thread").agg(
        F.count(F.lit(1)).alias("messages"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    people = (
        m.select("thread", F.explode(F.array_union(F.array("sender"), F.col("recipients"))).alias("address"))
        .distinct()
        .groupBy("thread")
        .agg(F.count(F.lit(1)).alias("participants"))
    )
    return stats.join(people, "thread").select("thread", "messages", "participants", "first_date", "last_date")


def weekly_broadcast_share(mail: DataFrame) -> DataFrame:
    """Per ISO week (Monday, UTC) of dated messages: messages, broadcasts, their share, the top broadcaster.

    The week start is date arithmetic on the UTC day, so the session time zone
    never enters.  The top broadcaster (ties to the smallest name) is an
    arg-max aggregate; weeks without broadcasts have a null top.
    """
    day = utc_datetime(F.col("date")).cast("date")
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    m = mail.where(F.col("date").isNotNull()).select(
        monday.cast("string").alias("week"), "sender", (F.size("recipients") > 1).alias("broadcast")
    )
    totals = m.groupBy("week").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("broadcast").cast("long")).alias("broadcasts")
    )
    per_sender = m.where("broadcast").groupBy("week", "sender").agg(F.count(F.lit(1)).alias("n"))
    top = per_sender.groupBy("week").agg(F.min(F.struct((-F.col("n")).alias("neg"), "sender")).alias("t"))
    return totals.join(top, "week", "left").select(
        "week",
        "messages",
        "broadcasts",
        (F.col("broadcasts") / F.col("messages")).alias("share"),
        F.col("t.sender").alias("top_broadcaster"),
        (-F.col("t.neg")).alias("top_broadcasts"),
    )
