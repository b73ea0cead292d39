"""Reachable people, sittings, bursts and audiences, against plain searches and counts."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from epistle.operators import audience, rhythm, spread, traffic
from epistle.plans import jobs

MAIL = "filename string, sender string, recipients array<string>, date long, day string, subject string"


def made_up_mail(spark, rows):
    return spark.createDataFrame([(f"{i}.txt", s, r, d, None, "x") for i, (s, r, d) in enumerate(rows)], MAIL)


def plain_reach(rows, source, since=None):
    """Messages in order of date; those of one date are all judged by what was known before it."""
    knew, told = {source: -math.inf}, {}
    by_date = defaultdict(list)
    for s, r, d in rows:
        if d is not None and (since is None or d >= since):
            by_date[d].extend((s, x) for x in r)
    for d in sorted(by_date):
        heard = defaultdict(set)
        for s, r in by_date[d]:
            if s in knew and r not in knew:
                heard[r].add(s)
        for r, senders in heard.items():
            knew[r], told[r] = d, min(senders)
    return {(a, knew[a], s) for a, s in told.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_reach_equals_a_plain_search(spark, seed):
    draw = random.Random(seed)
    people = [f"p{i}" for i in range(40)]
    rows = [(draw.choice(people), draw.sample(people, draw.randrange(0, 4)), draw.choice([None, *range(60)])) for _ in range(120)]
    for since in (None, 20):
        got = spread.reachable_people(made_up_mail(spark, rows), "p0", since).collect()
        assert {tuple(r) for r in got} == plain_reach(rows, "p0", since)
        assert len(got) == len({r.address for r in got})


def test_reach_starts_with_the_top_broadcaster(spark):
    mail = jobs.stored_messages(spark, data_dir("sf0.001"))
    leader = traffic.top_broadcaster(mail).first().name
    rows = [(r.sender, r.recipients, r.date) for r in mail.collect()]
    assert {tuple(r) for r in spread.reachable_people(mail).collect()} == plain_reach(rows, leader)
    assert spread.reachable_people(mail.limit(0)).count() == 0


def test_sittings_cross_midnight_and_end_after_the_gap(spark):
    hour, day = 3_600_000, 86_400_000
    rows = [("a", ["b"], day - hour), ("b", ["a"], day), ("a", ["b", "c"], day + hour), ("b", ["a"], day + 2 * hour + 1), ("a", ["a"], day)]
    rows += [("b", ["a"], t) for t in range(-3 * day, -day, hour)]  # two days without a pause
    got = {tuple(r) for r in rhythm.mail_sittings(made_up_mail(spark, rows)).collect()}
    assert got == {
        ("a", "b", day - hour, day + hour, 2, 1),
        ("a", "b", day + 2 * hour + 1, day + 2 * hour + 1, 0, 1),
        ("a", "c", day + hour, day + hour, 1, 0),
        ("a", "b", -3 * day, -day - hour, 0, 48),
    }


def best_gain(gains, entry):
    """The most that any choice of separate spans gains, by trying them all."""
    edges, best = range(len(gains) + 1), 0.0
    for k in range(1, 3):
        for cut in combinations(edges, 2 * k):
            best = max(best, sum(sum(gains[a:b]) - entry for a, b in zip(cut[::2], cut[1::2])))
    return best


def test_bursts_gain_the_most(spark):
    draw = random.Random(6)
    rows = []
    for d in range(1, 12):
        rows += [("busy", f"2001-01-{d:02d}")] * (draw.choice([20, 30]) if d in (3, 4, 8) else draw.choice([0, 1]))
        rows += [("steady", f"2001-01-{d:02d}")] * 25 + [(f"rare{d}", f"2001-01-{d:02d}")]
    rows += [("busy", None)] * 50
    found = rhythm.sender_bursts(spark.createDataFrame(rows, "sender string, day string")).collect()
    dated = [r for r in rows if r[1]]
    days, sent = Counter(d for _, d in dated), Counter(dated)
    order = sorted(days)
    for sender in ("busy", "steady"):
        share = sum(sent[sender, d] for d in order) / len(dated)
        gains = {d: sent[sender, d] * math.log(2) - days[d] * share for d in order}
        own = [r for r in found if r.sender == sender]
        for r in own:
            span = [d for d in order if r.first_day <= d <= r.last_day]
            assert r.gain == pytest.approx(sum(gains[d] for d in span) - math.log(len(order)))
            assert r.messages == sum(sent[sender, d] for d in span)
        assert sum(r.gain for r in own) == pytest.approx(best_gain([gains[d] for d in order], math.log(len(order))))
    assert {r.sender for r in found} == {"busy"}
    assert rhythm.sender_bursts(spark.createDataFrame([], "sender string, day string")).count() == 0


def test_audience_of_any_span_stays_within_the_bound(spark, tmp_path):
    # Made-up mail: every third day the sender reaches a new part of 9,000 people.
    mail = spark.range(300).select(
        F.lit("list").alias("sender"),
        F.date_format(F.date_add(F.lit("2001-01-01"), F.col("id").cast("int")), "yyyy-MM-dd").alias("day"),
        F.transform(F.sequence(F.lit(0), F.lit(199)), lambda i: ((F.col("id") * 67 + i * 3) % 9000).cast("string")).alias("recipients"),
    )
    for part, rows in enumerate((mail.where("day < '2001-05-15'"), mail.where("day >= '2001-05-15'"))):
        audience.daily_audience(rows).write.parquet(str(tmp_path / f"part={part}"))
    stored = spark.read.parquet(str(tmp_path))
    exact = mail.select("day", F.explode("recipients").alias("r")).collect()
    spans = [("2001-01-01", "2001-12-31"), ("2001-02-03", "2001-03-01"), ("2001-05-10", "2001-05-20"), ("2001-04-01", "2001-04-01")]
    for first, last in spans:
        people = {r.r for r in exact if first <= r.day <= last}
        row = audience.audience(stored, F.array(F.lit("span")), first, last).first()
        assert abs(row.audience - len(people)) <= max(0.05 * len(people), 1)
        assert row.messages == len({r.day for r in exact if first <= r.day <= last})


def test_audience_of_calendar_periods(spark):
    folder = data_dir("sf0.01")
    people, messages = defaultdict(set), Counter()
    for r in jobs.stored_messages(spark, folder).collect():
        for period in (r.day[:7], r.day[:4], "all") if r.day and r.recipients else ():
            people[r.sender, period].update(r.recipients)
            messages[r.sender, period] += 1
    got = {(r.sender, r.period): r for r in jobs.period_audience(spark, folder).collect()}
    assert {k: r.messages for k, r in got.items()} == messages
    close = [abs(r.audience - len(people[k])) <= max(0.05 * len(people[k]), 1) for k, r in got.items()]
    assert sum(close) >= 0.95 * len(close)
