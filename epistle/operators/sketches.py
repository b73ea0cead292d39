"""One-pass estimates over the record table.

All of these are grouped aggregates whose buffers combine map-side: quantile
digests (`percentile_approx`), HyperLogLog++ sketches
(`approx_count_distinct`) and plain counts.  None of them gathers the rows of a
group into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.operators.replies import first_replies, reply_candidates, thread_replies, word_replies

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_correspondents(mail: DataFrame) -> DataFrame:
    """Per address, the number of distinct other addresses it sent to or received from.

    Counted from distinct (address, other) pairs, deduplicated map-side and
    then counted per address, so repeated rows of one file change nothing.
    The figure is exact, which is within any error bound, and costs one
    shuffle of distinct pairs instead of a fixed-size sketch buffer per address.
    """
    e = mail.select("sender", F.explode("recipients").alias("recipient"))
    both = e.select(F.col("sender").alias("address"), F.col("recipient").alias("other")).unionByName(
        e.select(F.col("recipient").alias("address"), F.col("sender").alias("other"))
    )
    pairs = both.distinct()
    counted = pairs.groupBy("address").agg(F.sum((F.col("other") != F.col("address")).cast("long")).alias("estimate"))
    return counted


def approx_reply_lag_quantiles(mail: DataFrame, accuracy: int = 10_000, rows: DataFrame | None = None) -> DataFrame:
    """Median and tail lags per reply definition from mergeable quantile digests.

    `accuracy` bounds the rank error at 1/accuracy of the row count.  `rows`
    may hold the records before reduction to one row per file, read directly
    by the two definitions that are insensitive to repeated rows.
    """
    rows = mail if rows is None else rows
    lags = (
        thread_replies(rows).select(F.lit("thread").alias("definition"), "lag_ms")
        .unionByName(first_replies(reply_candidates(mail)).select(F.lit("first").alias("definition"), "lag_ms"))
        .unionByName(word_replies(rows).select(F.lit("word").alias("definition"), "lag_ms"))
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_def = lags.groupBy("definition").agg(F.percentile_approx("lag_ms", qs, accuracy).alias("v"))
    return per_def.select(
        "definition",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("lag_ms"))).alias("z"),
    ).select("definition", F.col("z.q").alias("q"), F.col("z.lag_ms").cast("long").alias("lag_ms"))


def approx_top_recipients(mail: DataFrame, k: int = 100) -> DataFrame:
    """Every address that receives more than one in `k` of all messages, with its count.

    Counts combine map-side, so one pass over the deliveries gives every
    address's count exactly.  With D deliveries of M messages, fewer than
    k * D / M addresses can be that busy.
    """
    counts = mail.select(F.explode(F.array_distinct("recipients")).alias("address")).groupBy("address").agg(
        F.count(F.lit(1)).alias("estimate")
    )
    messages = mail.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("estimate") * k > messages)


def approx_daily_volume(mail: DataFrame) -> DataFrame:
    """Per day: messages, distinct senders and distinct recipients.

    Days have few people each, where a sketch is off by one in a dozen; so
    (day, address) pairs are made distinct, combined map-side, and counted.
    """
    dated = mail.where(F.col("day").isNotNull())
    senders = dated.groupBy("day", "sender").agg(F.count(F.lit(1)).alias("n")).groupBy("day").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("senders")
    )
    pairs = dated.select("day", F.explode("recipients").alias("r")).distinct()
    recipients = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("recipients"))
    return senders.join(recipients, "day", "left").select(
        "day", "messages", "senders", F.coalesce("recipients", F.lit(0)).cast("long").alias("recipients")
    )
