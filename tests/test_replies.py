"""Reply matching: the documented scenarios, boundaries, and randomized brute-force comparisons."""

import random

import pytest

from epistle.operators import replies
from epistle.schema import MAIL_RECORD_SCHEMA
from reply_models import first_pairs, thread_pairs, word_pairs


def rec(filename, sender, recipients, date, subject):
    return dict(sender=sender, recipients=list(recipients), date=date, day=None, subject=subject,
                filename=filename, defects=[])


def frame(spark, msgs):
    cols = [f.name for f in MAIL_RECORD_SCHEMA.fields]
    return spark.createDataFrame([tuple(m[c] for c in cols) for m in msgs], MAIL_RECORD_SCHEMA)


def triples(df):
    return {(r.original_filename, r.reply_filename, r.lag_ms) for r in df.collect()}


MIN = 60_000


def test_a_reply_answers_the_latest_message_the_other_way(spark):
    # Made-up mail between invented people about two subjects.
    msgs = [
        rec("ask", "nina@x", ["omar@x"], 10 * MIN, "Budget draft"),
        rec("ask again", "nina@x", ["omar@x", "pia@x"], 14 * MIN, "Budget draft"),
        rec("aside", "pia@x", ["nina@x"], 15 * MIN, "Lunch"),
        rec("answer", "omar@x", ["nina@x"], 16 * MIN, "RE: Budget draft"),
        rec("second answer", "omar@x", ["nina@x"], 17 * MIN, "Re: Budget draft"),
        rec("copy to a third", "omar@x", ["quinn@x"], 18 * MIN, "Re: Budget draft"),
        rec("late", "pia@x", ["nina@x"], 35 * MIN, "re: Budget draft"),
    ]
    got = triples(replies.thread_replies(frame(spark, msgs)))
    assert got == thread_pairs(msgs) and ("ask again", "answer", 2 * MIN) in got
    assert not {"aside", "copy to a third", "late"} & {reply for _, reply, _ in got}
    short = triples(replies.thread_replies(frame(spark, msgs), max_lag_ms=MIN))
    assert ("ask again", "answer", 2 * MIN) not in short
    assert triples(replies.thread_replies(frame(spark, msgs[:3]))) == set()


def test_lag_boundaries(spark):
    base = 1_000_000_000_000
    msgs = [rec("o", "a@x", ["b@x"], base, "plan")]
    for minutes in (0, 20, 30, 60):
        msgs.append(rec(f"r{minutes}", "b@x", ["a@x"], base + minutes * MIN, "Re: plan"))
    df = frame(spark, msgs)
    # Each reply is tried against its own predecessor in the thread scan, so
    # only the last of the equal-time and capped ones can match; compare with the model.
    assert triples(replies.thread_replies(df)) == thread_pairs(msgs)
    first = triples(replies.first_replies(replies.reply_candidates(df)))
    assert first == first_pairs(msgs)
    assert ("o", "r60", 60 * MIN) not in first
    words = triples(replies.word_replies(df))
    assert words == word_pairs(msgs)
    assert ("o", "r30", 30 * MIN) in words


def test_definitions_differ_on_prefixes(spark):
    base = 1_000_000_000_000
    msgs = [
        rec("x", "a@x", ["b@x"], base, "budget"),
        rec("fw", "b@x", ["a@x"], base + MIN, "Fw: budget"),
        rec("RE", "c@x", ["d@x"], base, "RE: plan"),
        rec("Re", "d@x", ["c@x"], base + MIN, "Re: plan"),
    ]
    df = frame(spark, msgs)
    thread = triples(replies.thread_replies(df))
    words = triples(replies.word_replies(df))
    assert ("x", "fw", MIN) not in thread and ("x", "fw", MIN) in words
    assert ("RE", "Re", MIN) in thread and ("RE", "Re", MIN) not in words


def test_two_originals_and_repeated_replier(spark):
    base = 1_000_000_000_000
    msgs = [
        rec("o1", "a@x", ["b@x"], base, "topic"),
        rec("o2", "a@x", ["b@x"], base + MIN, "topic"),
        rec("r", "b@x", ["a@x"], base + 2 * MIN, "Re: topic"),
        rec("r2", "b@x", ["a@x"], base + 3 * MIN, "Re: topic"),
    ]
    df = frame(spark, msgs)
    assert triples(replies.thread_replies(df)) == thread_pairs(msgs) == {("o2", "r", MIN)}
    first = triples(replies.first_replies(replies.reply_candidates(df)))
    assert first == first_pairs(msgs)
    assert {("o1", "r", 2 * MIN), ("o2", "r", MIN)} <= first
    words = triples(replies.word_replies(df))
    assert words == word_pairs(msgs)
    assert {("o2", "r", MIN), ("o2", "r2", 2 * MIN)} <= words


def random_mail(seed, n=160):
    # Made-up mail: invented addresses, subjects and times.
    rnd = random.Random(seed)
    people = ["ann@x.com", "Ann@x.com", "bo@x.com", "cy@x.com", '"Dee, D" <dee@x.com>']
    subjects = ["plan", "Re: plan", "RE: re: plan", "Fw: plan", "", " ", "plan b", "Re: plan b", "b plan"]
    base = 1_000_000_000_000
    msgs = []
    for i in range(n):
        sender = rnd.choice(people)
        recipients = rnd.sample(people, rnd.randint(0, 3))
        date = None if rnd.random() < 0.03 else base + rnd.choice([0, 1, 59, 60, 61, 1199, 1200, 1800, 3599, 3600, 7200]) * 1000 + rnd.randint(0, 40) * 60_000
        msgs.append(rec(f"f{i:04d}.txt", sender, recipients, date, rnd.choice(subjects)))
        if rnd.random() < 0.08:
            copy = dict(msgs[-1], filename=f"g{i:04d}.txt")
            msgs.append(copy)
    return msgs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_mail_matches_models(spark, seed):
    msgs = random_mail(seed)
    df = frame(spark, msgs).cache()
    assert triples(replies.thread_replies(df)) == thread_pairs(msgs)
    assert triples(replies.first_replies(replies.reply_candidates(df))) == first_pairs(msgs)
    assert triples(replies.word_replies(df)) == word_pairs(msgs)


def test_thread_scan_across_bucket_boundary(spark):
    day = 24 * 60 * 60 * 1000
    edge = 12_000 * day
    msgs = [
        rec("before", "a@x", ["b@x"], edge - 5 * MIN, "s"),
        rec("after", "b@x", ["a@x"], edge + 5 * MIN, "s"),
        rec("late", "a@x", ["b@x"], edge + 50 * MIN, "s"),
    ]
    assert triples(replies.thread_replies(frame(spark, msgs))) == {("before", "after", 10 * MIN)}


def test_fastest_ranks_and_ties(spark):
    rows = [("b", "y", 5), ("a", "z", 5), ("c", "x", 1)]
    df = spark.createDataFrame(rows, "original_filename string, reply_filename string, lag_ms bigint")
    got = [tuple(r) for r in replies.fastest(df, 2).collect()]
    assert got == [(1, "c", "x", 1), (2, "a", "z", 5)]


def test_time_labels(spark):
    from pyspark.sql import functions as F

    from epistle.functions.text import duration_text, instant_text

    df = spark.createDataFrame([(0,), (236_000,), (3_600_000,), (3_600_500,), (1_500,), (983_848_980_123,)], "ms bigint")
    got = df.select(duration_text(F.col("ms")).alias("d"), instant_text(F.col("ms")).alias("i")).collect()
    assert [r.d for r in got] == ["PT0S", "PT3M56S", "PT1H", "PT1H0.5S", "PT1.5S", got[5].d]
    assert got[0].i == "1970-01-01T00:00:00Z"
    assert got[5].i == "2001-03-06T03:23:00.123Z"


def test_repeated_rows_do_not_change_scan_or_word_pairs(spark):
    msgs = random_mail(4, n=80)
    repeated = msgs + msgs[::3] + msgs[::7]
    df = frame(spark, repeated)
    assert triples(replies.thread_replies(df)) == thread_pairs(msgs)
    assert triples(replies.word_replies(df)) == word_pairs(msgs)
    labels = {(r.original_filename, r.reply_filename) for r in replies.reply_time_labels(df).collect()}
    assert labels == {(o, r) for o, r, _ in thread_pairs(msgs)}


@pytest.mark.parametrize("job", [replies.word_replies, replies.answered_deliveries, replies.reply_candidates])
def test_joins_of_deliveries_do_not_pass_through_the_driver(spark, job, tmp_path):
    people = [f"p{i}@x" for i in range(20)]
    mail = frame(spark, [rec(f"m{i}", people[i % 20], people, 1000 * i, "plan") for i in range(40)])
    mail.write.parquet(f"{tmp_path}/mail")
    found = job(spark.read.parquet(f"{tmp_path}/mail"))
    assert found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    replies.unanswered_messages,
    lambda mail: replies.first_replies(replies.reply_candidates(mail)),
    replies.reply_definition_comparison,
    lambda mail: replies.fastest(replies.word_replies(mail)),
])
def test_answers_do_not_pass_through_the_driver(spark, job, tmp_path):
    people = [f"p{i}@x" for i in range(20)]
    rows = [rec(f"m{i}", people[i % 20], people, 1000 * i, "plan") for i in range(40)]
    frame(spark, [*rows, rec("last", "p1@x", ["p2@x"], 10**9, "plan")]).write.parquet(f"{tmp_path}/mail")
    found = job(spark.read.parquet(f"{tmp_path}/mail"))
    assert found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
