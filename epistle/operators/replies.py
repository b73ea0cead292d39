"""Matching replies to their originals, under three definitions.

* thread scan (`thread_replies`): within a thread key and an unordered pair of
  people, a delivery answers the delivery just before it when that one went the
  other way, within 20 minutes;
* join and rank (`reply_candidates` then `first_replies`): every later
  delivery back within an hour is a candidate; per original and replier only
  the quickest survive, ties included;
* word subset (`word_replies`): the nearest earlier mutual message, within 30
  minutes, whose subject words all occur in the reply's subject.

Every definition caps the lag, so all of them partition time into buckets at
least one cap wide and add the bucket to the shuffle key.  A pair of people who
exchange millions of messages, or one thread holding a third of the archive,
then spreads over as many tasks as it spans buckets, and no pair of messages
further apart than the cap is ever compared.

Joins of deliveries are sort-merge joins by hint: one message becomes hundreds
of deliveries, which Spark's size estimates do not foresee, and a side that
looks small would be sent whole through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistle.functions.headers import utc_datetime
from epistle.functions.text import duration_text, instant_text, subject_words, thread_key, words_contained
from epistle.operators.traffic import delivery_edges
from epistle.sources.steps import written_step

THREAD_LAG_MS = 20 * 60 * 1000
CANDIDATE_LAG_MS = 60 * 60 * 1000
WORD_LAG_MS = 30 * 60 * 1000
DAY_MS = 24 * 60 * 60 * 1000

PAIR_COLUMNS = ["original_filename", "reply_filename", "original_sender", "reply_sender"]


def _dated_edges(mail: DataFrame) -> DataFrame:
    return delivery_edges(mail).where(F.col("date").isNotNull())


def thread_span(max_lag_ms: int) -> int:
    """Width of the time buckets that cut thread-scan groups: a day, or the cap if longer."""
    return max(DAY_MS, int(max_lag_ms))


def thread_edges(mail: DataFrame, max_lag_ms: int = THREAD_LAG_MS) -> DataFrame:
    """Dated deliveries keyed for the thread scan: thread, unordered pair (lo, hi) and time bucket."""
    span = thread_span(max_lag_ms)
    return _dated_edges(mail).select(
        "filename", "sender", "recipient", "thread", "date",
        F.least("sender", "recipient").alias("lo"),
        F.greatest("sender", "recipient").alias("hi"),
        F.floor(F.col("date") / span).alias("bucket"),
    )


def collapse_runs(edges: DataFrame) -> DataFrame:
    """One row per (thread, pair, bucket, date) with its first and last delivery by filename.

    Within deliveries of one group at one instant, only the first can answer
    an earlier delivery (the others follow one with lag 0) and only the last
    can be answered (it is the one just before the next instant).  Collapsing
    them is exact, and is a grouped aggregate that combines map-side, so
    thousands of copies of one message cost one row per task.
    """
    who = F.struct("filename", "sender", "recipient")
    return edges.groupBy("thread", "lo", "hi", "bucket", "date").agg(
        F.min(who).alias("head"), F.max(who).alias("tail")
    )


def with_context(edges: DataFrame, max_lag_ms: int = THREAD_LAG_MS) -> DataFrame:
    """Collapsed runs, each in its own bucket and, when it falls in the bucket's last
    max_lag_ms, also in the next bucket as context (context=true); one pass, no union."""
    span = thread_span(max_lag_ms)
    runs = collapse_runs(edges)
    near_end = F.col("date") >= (F.col("bucket") + 1) * span - max_lag_ms
    shifts = F.when(near_end, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return runs.select("thread", "lo", "hi", "bucket", "date", "head", "tail", F.explode(shifts).alias("shift")).select(
        "thread", "lo", "hi", (F.col("bucket") + F.col("shift")).alias("bucket"), "date", "head", "tail",
        (F.col("shift") == 1).alias("context"),
    )


def scan_thread_pairs(keyed: DataFrame, max_lag_ms: int = THREAD_LAG_MS) -> DataFrame:
    """Thread-scan pairs over collapsed runs with context rows; keeps the group key columns."""
    w = Window.partitionBy("thread", "lo", "hi", "bucket").orderBy("date")
    prev = F.lag(F.struct(F.col("tail.filename").alias("filename"), F.col("tail.sender").alias("sender"), "date")).over(w)
    scanned = keyed.select("*", prev.alias("p"))
    lag = F.col("date") - F.col("p.date")
    return scanned.where(
        ~F.col("context")
        & (F.col("p.sender") == F.col("head.recipient"))
        & (lag > 0)
        & (lag < max_lag_ms)
    ).select(
        F.col("p.filename").alias("original_filename"),
        F.col("head.filename").alias("reply_filename"),
        F.col("p.sender").alias("original_sender"),
        F.col("head.sender").alias("reply_sender"),
        "thread",
        lag.alias("lag_ms"),
        F.col("p.date").alias("original_date"),
        "lo", "hi", "bucket",
    )


def thread_replies(mail: DataFrame, max_lag_ms: int = THREAD_LAG_MS) -> DataFrame:
    """Thread-scan replies: (original, reply) where the reply follows directly.

    Deliveries are grouped by (thread, unordered pair) and ordered by (date,
    filename); a delivery answers its predecessor when that went the other way
    and 0 < lag < max_lag_ms.  Groups are cut into time buckets of at least a
    day; the deliveries in the last max_lag_ms of a bucket are copied into the
    next one as context, so the first delivery of a bucket still sees any
    predecessor close enough to count.  Each delivery is judged in exactly one
    bucket, so each pair is found once.  Repeated rows of one file collapse with
    the runs, so the input need not be reduced to one row per file first.
    """
    keyed = with_context(thread_edges(mail, max_lag_ms), max_lag_ms)
    return scan_thread_pairs(keyed, max_lag_ms).drop("original_date", "lo", "hi", "bucket")


def reply_candidates(mail: DataFrame, max_lag_ms: int = CANDIDATE_LAG_MS) -> DataFrame:
    """Every delivery paired with each later delivery back in the same thread within the cap.

    An equi-join on (thread, swapped addresses, time bucket): originals are
    offered to their own bucket and the next, replies only to their own, so a
    pair with 0 < lag < max_lag_ms meets exactly once.
    """
    e = _dated_edges(mail).select(
        "filename", "sender", "recipient", "thread", "date", "subject",
        F.floor(F.col("date") / max_lag_ms).alias("b"),
    )
    o = e.select(
        F.col("filename").alias("original_filename"),
        F.col("sender").alias("original_sender"),
        F.col("recipient").alias("o_recipient"),
        F.col("thread").alias("o_thread"),
        F.col("date").alias("original_date"),
        F.col("subject").alias("original_subject"),
        F.explode(F.array("b", F.col("b") + 1)).alias("o_bucket"),
    )
    r = e.select(
        F.col("filename").alias("reply_filename"),
        F.col("sender").alias("reply_sender"),
        F.col("recipient").alias("r_recipient"),
        F.col("thread").alias("r_thread"),
        F.col("date").alias("reply_date"),
        F.col("b").alias("r_bucket"),
    )
    joined = o.hint("merge").join(
        r,
        (F.col("o_thread") == F.col("r_thread"))
        & (F.col("o_recipient") == F.col("reply_sender"))
        & (F.col("original_sender") == F.col("r_recipient"))
        & (F.col("o_bucket") == F.col("r_bucket")),
        "inner",
    )
    lag = F.col("reply_date") - F.col("original_date")
    return joined.where(
        (F.col("original_filename") != F.col("reply_filename")) & (lag > 0) & (lag < max_lag_ms)
    ).select(*PAIR_COLUMNS, "original_date", "original_subject", lag.alias("lag_ms"))


_FIRST_KEY = ["original_date", "original_subject", "original_sender", "reply_sender"]


def first_replies(candidates: DataFrame) -> DataFrame:
    """Candidates with the smallest lag of their (original date, subject, sender, replier) group.

    The candidates are written first, so their join runs once.  The group
    minimum is a map-side-combined aggregate; the rows are then kept by a
    semi-join on the group key plus the lag, so a huge group is spread by its
    lag values instead of landing in one task.
    """
    candidates = written_step(candidates, "reply-candidates")
    best = candidates.groupBy(*_FIRST_KEY).agg(F.min("lag_ms").alias("lag_ms"))
    return candidates.hint("merge").join(best, _FIRST_KEY + ["lag_ms"], "left_semi").select(*PAIR_COLUMNS, "lag_ms")


def word_replies(mail: DataFrame, max_lag_ms: int = WORD_LAG_MS) -> DataFrame:
    """Per message, the nearest earlier mutual message whose subject words it contains.

    Candidates meet on the swapped address pair plus a time bucket (an equi-join
    that needs no thread key, since word subsets are not equalities); the best
    candidate per reply, greatest (date, filename), is a max over a struct, an
    aggregate that combines map-side.  Repeated rows of one file collapse in
    both the original reduction and the per-reply maximum, so the input need
    not be reduced to one row per file first.
    """
    m = mail.where(F.col("date").isNotNull()).select(
        "filename", "sender", "recipients", "date",
        subject_words(F.col("subject")).alias("words"),
        F.floor(F.col("date") / max_lag_ms).alias("b"),
    )
    # Copies of an original differ only in filename, and among equal dates the
    # greatest filename wins, so each group of copies is reduced to that one.
    originals = (
        m.where(F.size("words") > 0)
        .groupBy("sender", "date", "words", F.array_sort("recipients").alias("rset"))
        .agg(F.max("filename").alias("filename"))
    )
    o = originals.select(
        F.col("filename").alias("original_filename"),
        F.col("sender").alias("original_sender"),
        F.col("date").alias("o_date"),
        F.col("words").alias("o_words"),
        F.explode("rset").alias("o_recipient"),
    ).withColumn("o_bucket", F.explode(F.array(F.floor(F.col("o_date") / max_lag_ms), F.floor(F.col("o_date") / max_lag_ms) + 1)))
    r = m.select(
        F.col("filename").alias("reply_filename"),
        F.col("sender").alias("reply_sender"),
        F.col("date").alias("r_date"),
        F.col("words").alias("r_words"),
        F.explode("recipients").alias("r_recipient"),
        F.col("b").alias("r_bucket"),
    )
    joined = o.hint("merge").join(
        r,
        (F.col("original_sender") == F.col("r_recipient"))
        & (F.col("o_recipient") == F.col("reply_sender"))
        & (F.col("o_bucket") == F.col("r_bucket")),
        "inner",
    )
    lag = F.col("r_date") - F.col("o_date")
    found = joined.where((lag > 0) & (lag <= max_lag_ms) & words_contained(F.col("o_words"), F.col("r_words")))
    best = found.groupBy("reply_filename", "reply_sender", "r_date").agg(
        F.max(F.struct("o_date", "original_filename", "original_sender")).alias("o")
    )
    return best.select(
        F.col("o.original_filename").alias("original_filename"),
        "reply_filename",
        F.col("o.original_sender").alias("original_sender"),
        "reply_sender",
        (F.col("r_date") - F.col("o.o_date")).alias("lag_ms"),
    )


def fastest(pairs: DataFrame, k: int = 5) -> DataFrame:
    """The k smallest lags, ties by original then reply filename, ranked from 1.

    A bounded top-k: each task keeps its k best rows before they meet, and the
    numbering runs over those k rows only.
    """
    top = pairs.orderBy("lag_ms", "original_filename", "reply_filename").limit(k)
    w = Window.orderBy("lag_ms", "original_filename", "reply_filename")
    return top.select(
        F.row_number().over(w).alias("rank"), "original_filename", "reply_filename", "lag_ms"
    )


def reply_definition_comparison(mail: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Every pair found by any definition at its default cap, flagged per definition.

    One union and one grouped aggregate rather than two outer joins.  `rows`
    may hold the records before reduction to one row per file; the thread scan
    and the word subset are insensitive to repeats and read it directly.
    """
    rows = mail if rows is None else rows
    def tagged(df: DataFrame, flag: str) -> DataFrame:
        return df.select(
            "original_filename", "reply_filename", "lag_ms",
            *[F.lit(name == flag).alias(name) for name in ("in_thread", "in_first", "in_word")],
        )

    allpairs = (
        tagged(thread_replies(rows), "in_thread")
        .unionByName(tagged(first_replies(reply_candidates(mail)), "in_first"))
        .unionByName(tagged(word_replies(rows), "in_word"))
    )
    return allpairs.groupBy("original_filename", "reply_filename").agg(
        F.max("lag_ms").alias("lag_ms"),
        F.max("in_thread").alias("in_thread"),
        F.max("in_first").alias("in_first"),
        F.max("in_word").alias("in_word"),
    )


def reply_time_labels(mail: DataFrame) -> DataFrame:
    """Thread-scan pairs with the original's send instant and the lag as ISO-8601 text."""
    keyed = with_context(thread_edges(mail))
    pairs = scan_thread_pairs(keyed)
    return pairs.select(
        "original_filename",
        "reply_filename",
        instant_text(F.col("original_date")).alias("sent_at"),
        duration_text(F.col("lag_ms")).alias("lag_text"),
    )


def reply_response_times(mail: DataFrame) -> DataFrame:
    """Per replier under the thread scan: replies, lower median lag and largest lag.

    Exact order statistics from `positional_quantiles`: the lag cap bounds how
    many distinct lag values one replier can have, so no group grows with the
    archive.
    """
    q = positional_quantiles(
        thread_replies(mail), ["reply_sender"], "lag_ms", {"median_lag_ms": (1, 2), "max_lag_ms": (1, 1)}
    )
    return q.select("reply_sender", F.col("n").alias("replies"), "median_lag_ms", "max_lag_ms")


def thread_first_response(mail: DataFrame) -> DataFrame:
    """Per subject thread: its first date, the date of its first thread-scan reply, and the time between.

    Messages and replies meet in one grouped minimum that combines map-side, so
    a thread of any size, the blank one included, costs one row per task.
    Repeated rows of one file change nothing.
    """
    dates = mail.select(thread_key(F.col("subject")).alias("thread"), "date", F.lit(None).cast("long").alias("reply_date"))
    replies = scan_thread_pairs(with_context(thread_edges(mail))).select(
        "thread", F.lit(None).cast("long").alias("date"), (F.col("original_date") + F.col("lag_ms")).alias("reply_date")
    )
    return (
        dates.unionByName(replies)
        .groupBy("thread")
        .agg(F.min("date").alias("first_date"), F.min("reply_date").alias("first_reply_date"))
        .withColumn("lag_ms", F.col("first_reply_date") - F.col("first_date"))
    )


def answered_deliveries(mail: DataFrame, max_lag_ms: int = CANDIDATE_LAG_MS) -> DataFrame:
    """Filenames of the originals in `reply_candidates`, found without building pairs; may repeat.

    With buckets as wide as the cap, a delivery has an answer if the last one
    back in its own bucket is later, or if the first one in the next bucket is
    close enough.  So replies shrink to two instants per (thread, addresses,
    bucket) before they meet the originals, each of which meets one row.
    """
    e = _dated_edges(mail).select(
        "filename", "sender", "recipient", "thread", "date", F.floor(F.col("date") / max_lag_ms).alias("bucket")
    )
    back = e.select(
        "thread", F.col("sender").alias("recipient"), F.col("recipient").alias("sender"), F.col("date").alias("at"),
        F.posexplode(F.array("bucket", F.col("bucket") - 1)).alias("ahead", "bucket"),
    )
    key = ["thread", "sender", "recipient", "bucket"]
    bounds = back.groupBy(*key).agg(
        F.max(F.when(F.col("ahead") == 0, F.col("at"))).alias("last"),
        F.min(F.when(F.col("ahead") == 1, F.col("at"))).alias("next"),
    )
    answered = (F.col("last") > F.col("date")) | (F.col("next") - F.col("date") < max_lag_ms)
    return e.hint("merge").join(bounds, key).where(answered).select("filename")


def unanswered_messages(mail: DataFrame) -> DataFrame:
    """Dated messages with recipients that are never an original in `first_replies`.

    Originals with equal date, subject, sender and replier share their
    candidates, so whoever has a candidate also has a first reply.
    """
    return (
        mail.where(F.col("date").isNotNull() & (F.size("recipients") > 0))
        .hint("merge")
        .join(answered_deliveries(mail), "filename", "left_anti")
        .select("filename", "sender", F.size("recipients").cast("long").alias("recipients"), "date")
    )


def subject_word_sets(mail: DataFrame) -> DataFrame:
    """Per message: thread key, subject word set, and whether it can be a word-subset original."""
    words = subject_words(F.col("subject"))
    return mail.select(
        "filename",
        thread_key(F.col("subject")).alias("thread"),
        words.alias("words"),
        (F.size(words) > 0).alias("titled"),
    )


def reply_rates(mail: DataFrame) -> DataFrame:
    """Per address: messages received, how many of them it answered under the thread scan, and the share.

    Both counts are grouped aggregates joined on the address; a message counts
    as answered once however many of its deliveries were answered.
    """
    received = mail.select(F.explode("recipients").alias("address")).groupBy("address").agg(
        F.count(F.lit(1)).alias("received")
    )
    answered = (
        thread_replies(mail)
        .select(F.col("reply_sender").alias("address"), "original_filename")
        .distinct()
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("answered"))
    )
    return received.join(answered, "address", "left").select(
        "address",
        "received",
        F.coalesce("answered", F.lit(0)).cast("long").alias("answered"),
        (F.coalesce("answered", F.lit(0)) / F.col("received")).alias("rate"),
    )


def positional_quantiles(
    df: DataFrame, keys: list[str], value: str, fractions: dict[str, tuple[int, int]]
) -> DataFrame:
    """Per group: row count `n` and, per named fraction a/b, the value at position ceil(n*a/b) ascending.

    Values are first counted per distinct value (an aggregate that combines
    map-side); the running count over those few rows per group then locates
    each position.  Positions use integer arithmetic, so they are exact.
    """
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy(*keys)
    running = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(*keys, value, F.sum("_c").over(running).alias("_upto"), F.sum("_c").over(whole).alias("_n"))
    picks = [
        F.min(F.when(F.col("_upto") >= F.floor((F.col("_n") * a + (b - 1)) / b), F.col(value))).alias(name)
        for name, (a, b) in fractions.items()
    ]
    return ranked.groupBy(*keys).agg(F.first("_n").cast("long").alias("n"), *picks)


def reply_lag_by_hour(mail: DataFrame) -> DataFrame:
    """Thread-scan reply lags by UTC weekday (1 = Monday) and hour of the original: count, median, 90th percentile.

    Lags are exact order statistics: the lower median (position ceil(n/2))
    and the value at position ceil(9n/10).
    """
    pairs = scan_thread_pairs(with_context(thread_edges(mail)))
    t = utc_datetime(F.col("original_date"))
    lags = pairs.select(
        (F.weekday(t) + 1).alias("weekday"), F.hour(t).alias("hour"), "lag_ms"
    )
    q = positional_quantiles(lags, ["weekday", "hour"], "lag_ms", {"median_lag_ms": (1, 2), "p90_lag_ms": (9, 10)})
    return q.select("weekday", "hour", F.col("n").alias("replies"), "median_lag_ms", "p90_lag_ms")


def inbox_backlog(mail: DataFrame) -> DataFrame:
    """Per recipient and day: messages received, and how many of them the recipient never answered.

    Answered means the recipient sent a thread-scan reply to the message.  One
    anti-join on (message, person) and one grouped count; a null day is its own group.
    """
    received = mail.select("filename", F.explode("recipients").alias("name"), "day")
    answered = thread_replies(mail).select(
        F.col("original_filename").alias("filename"), F.col("reply_sender").alias("name")
    ).distinct()
    flagged = received.join(answered.withColumn("answered", F.lit(1)), ["filename", "name"], "left")
    return flagged.groupBy("name", "day").agg(
        F.count(F.lit(1)).alias("received"),
        F.sum(F.when(F.col("answered").isNull(), 1).otherwise(0)).cast("long").alias("unanswered"),
    )


def sender_reply_reciprocity(mail: DataFrame) -> DataFrame:
    """Per pair of different people (person_a < person_b): thread-scan replies each way and mean lag each way.

    `a_replies` counts replies sent by person_a to person_b, `b_replies` the
    reverse; mean lags are null for a direction without replies.  One grouped
    aggregate over the unordered pair, combined map-side.
    """
    pairs = thread_replies(mail).where(F.col("reply_sender") != F.col("original_sender"))
    lo = F.least("reply_sender", "original_sender")
    by_a = F.col("reply_sender") == lo
    grouped = pairs.groupBy(lo.alias("person_a"), F.greatest("reply_sender", "original_sender").alias("person_b"))
    return grouped.agg(
        F.sum(by_a.cast("long")).alias("a_replies"),
        F.sum((~by_a).cast("long")).alias("b_replies"),
        F.avg(F.when(by_a, F.col("lag_ms"))).alias("a_mean_lag_ms"),
        F.avg(F.when(~by_a, F.col("lag_ms"))).alias("b_mean_lag_ms"),
    )
