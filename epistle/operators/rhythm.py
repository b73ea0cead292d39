"""When people write: sittings between two people, and bursts of one sender."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistle.operators.replies import DAY_MS
from epistle.operators.traffic import delivery_edges

SITTING_GAP_MS = 60 * 60 * 1000


def mail_sittings(mail: DataFrame, gap_ms: int = SITTING_GAP_MS) -> DataFrame:
    """Stretches of mail between two people without a pause of more than `gap_ms`.

    (person_a, person_b, start_date, end_date, from_a, from_b), person_a being
    the smaller address.  Spark's session windows find the sittings within each
    day, so that a busy pair is shared by many tasks; those that touch across
    midnight are then joined.  That second step sees at most one row per pair
    and `gap_ms` of time, however much the two wrote.
    """
    e = delivery_edges(mail).where("date is not null and sender <> recipient")
    a, b = F.least("sender", "recipient").alias("person_a"), F.greatest("sender", "recipient").alias("person_b")
    # Half a millisecond more, so that a pause of exactly gap_ms continues a sitting.
    pause = f"{int(gap_ms)} milliseconds 500 microseconds"
    within = e.groupBy(a, b, F.floor(F.col("date") / DAY_MS).alias("slot"), F.session_window(F.timestamp_millis("date"), pause)).agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count_if(F.col("sender") < F.col("recipient")).alias("from_a"),
        F.count_if(F.col("sender") > F.col("recipient")).alias("from_b"),
    )
    in_order = Window.partitionBy("person_a", "person_b").orderBy("start_date")
    apart = F.coalesce(F.col("start_date") - F.lag("end_date").over(in_order) > gap_ms, F.lit(True))
    numbered = within.withColumn("apart", apart.cast("int")).withColumn("sitting", F.sum("apart").over(in_order))
    return numbered.groupBy("person_a", "person_b", "sitting").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("from_a").alias("from_a"),
        F.sum("from_b").alias("from_b"),
    ).drop("sitting")


def best_spans(days: list[dict], share: float, entry: float) -> list[tuple[int, int, int, float]]:
    """(first, last, messages, gain) of the spans of days that together gain most, in order.

    `days` are the days on which the sender wrote, in order: `place`, `sent`,
    all mail of the `day` and all mail `before` it.  Every message gains ln 2,
    every message that anyone sent in the span costs `share`, and every span
    costs `entry`.  The best way to stand outside or inside a span after each
    day follows from the best ways of the day before.
    """
    outside: tuple = (0.0, None)  # total, (span, spans before)
    inside: tuple = (-math.inf, None, None)  # total, spans before, (first, last, messages, gain)
    until = 0
    for d in days:
        gain, quiet = d["sent"] * math.log(2) - d["day"] * share, (d["before"] - until) * share
        starts, goes_on = outside[0] - entry + gain, inside[0] - quiet + gain
        if goes_on >= starts:
            first, _, sent, so_far = inside[2]
            now = (goes_on, inside[1], (first, d["place"], sent + d["sent"], so_far - quiet + gain))
        else:
            now = (starts, outside[1], (d["place"], d["place"], d["sent"], gain - entry))
        inside, until = now, d["before"] + d["day"]
        if inside[0] > outside[0]:
            outside = (inside[0], (inside[2], inside[1]))
    spans, rest = [], outside[1]
    while rest:
        span, rest = rest
        spans.append(span)
    return spans[::-1]


def sender_bursts(mail: DataFrame) -> DataFrame:
    """Spans of days in which a sender wrote far more than usual: sender, first_day, last_day, messages, gain.

    `mail` has one row per message with its sender and day; null days are left
    out.  A two-state model: a sender writes a fixed share of each day's mail,
    or twice that share during a burst; starting a burst costs the logarithm of
    the number of days.  Days without mail by anyone do not count.

    Messages are counted per sender and day before anything is gathered, so a
    sender's list is never longer than the calendar.  Senders with too few
    messages for any burst are dropped before that.
    """
    dated = mail.where("day is not null")
    per_sender = dated.groupBy("sender", "day").agg(F.count(F.lit(1)).alias("sent"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # over one row per calendar day
    days = dated.groupBy("day").agg(F.count(F.lit(1)).alias("all")).select(
        F.col("day"),
        F.col("all"),
        F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"),
        F.row_number().over(Window.orderBy("day")).alias("place"),
    ).persist()
    count, whole = days.agg(F.count(F.lit(1)), F.sum("all")).first()
    entry = math.log(count) if count else 0.0
    on_day = F.struct("place", "sent", F.col("all").alias("day"), "before")
    lists = per_sender.join(F.broadcast(days), "day").groupBy("sender").agg(
        F.sum("sent").alias("written"), F.sort_array(F.collect_list(on_day)).alias("days")
    )
    lists = lists.where(F.col("written") * math.log(2) > entry)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (sender, *span)
                for sender, written, some in zip(*(c.to_pylist() for c in batch.columns))
                for span in best_spans(some, written / whole, entry)
            ]
            kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["sender", "first", "last", "messages", "gain"])

    spans = lists.mapInArrow(found, "sender string, first int, last int, messages long, gain double")
    names = [days.select(F.col("place").alias(side), F.col("day").alias(f"{side}_day")) for side in ("first", "last")]
    named = spans.join(F.broadcast(names[0]), "first").join(F.broadcast(names[1]), "last")
    return named.select("sender", "first_day", "last_day", "messages", "gain")
