"""Word search and quote checks against plain Python statements of the same rules."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from epistle.functions.headers import message_body
from epistle.operators import extract, forwards, quotes, replies, search
from epistle.plans import jobs


def test_search_scores_match_a_full_scan(spark):
    folder = data_dir("sf0.001")
    subjects = {r.filename: r.subject for r in extract.message_subject(jobs.archived_messages(spark, folder)).collect()}
    bodies = jobs.archived_messages(spark, folder).where("content != ''").select("filename", message_body("content").alias("b"))
    words = {}
    for r in bodies.collect():
        subject = "" if subjects[r.filename] == "(no subject)" else subjects[r.filename]
        words[r.filename] = Counter(w.lower() for w in re.findall(r"[^\W_]+", f"{subject} {r.b}"))
    mean = sum(sum(c.values()) for c in words.values()) / len(words)
    want = {}
    for term in ("budget", "call", "tomorrow"):
        holders = sum(term in c for c in words.values())
        for name, c in words.items():
            if term in c:
                f, length = c[term], sum(c.values())
                s = math.log(1 + (len(words) - holders + 0.5) / (holders + 0.5)) * 2.2 * f
                n, score = want.get(name, (0, 0.0))
                want[name] = n + 1, score + s / (f + 1.2 * (0.25 + 0.75 * length / mean))
    found = jobs.search_messages(spark, folder, "Tomorrow, CALL budget call").collect()
    assert {r.filename: r.matched for r in found} == {k: v[0] for k, v in want.items()}
    assert all(r.score == pytest.approx(want[r.filename][1]) for r in found)
    assert [r.score for r in found] == sorted((r.score for r in found), reverse=True)


def test_search_without_words_or_messages(spark):
    files = spark.createDataFrame([("a.txt", "Subject: x\n\nhello"), ("b.txt", "")], "filename string, content string")
    index = search.word_index(files)
    assert search.search_index(index, " ?! ").count() == 0
    assert search.search_index(index.limit(0), "hello").count() == 0
    assert [r.filename for r in search.search_index(index, "HELLO").collect()] == ["a.txt"]


def test_quoted_subjects(spark):
    # Message bodies made up for the test.
    body = (
        "Subject: not quoted\nyes\n -----Original Message-----\r\nFrom: a\n\tSubject:  Lunch \r\nSubject: later\n"
        "-----Original Message-----\nno subject here\n-----Original Message-----\nSubject:\nx\n"
        "> -----Original Message-----\nSubject: inner"
    )
    df = spark.createDataFrame([(body,), ("",), ("-----Original Message-----",)], "b string")
    assert [r[0] for r in df.select(quotes.quoted_subjects(df.b)).collect()] == [["Lunch", ""], [], []]


def test_quote_check_counts(spark):
    folder = data_dir("sf0.01")
    files = jobs.archived_messages(spark, folder)
    quoted = {}
    for r in files.select("filename", message_body("content").alias("b")).collect():
        found, inside, open_quote = [], False, False
        for line in (part.strip(" \t\r") for part in r.b.split("\n")):
            if line == "-----Original Message-----":
                inside = open_quote = True
            elif inside and open_quote and line.startswith("Subject:"):
                found.append(line[8:].strip(" \t\r"))
                open_quote = False
        if found:
            quoted[r.filename] = found
    mail = extract.extract_mail(files).persist()
    subject = {r.filename: r.subject.strip(" \t\r") for r in mail.collect()}
    definitions = {
        "thread": replies.thread_replies(mail),
        "first": replies.first_replies(replies.reply_candidates(mail)),
        "word": replies.word_replies(mail),
    }
    want = {}
    for name, df in definitions.items():
        pairs = {(r.original_filename, r.reply_filename) for r in df.collect()}
        quoting = [(o, r) for o, r in pairs if r in quoted]
        confirmed = sum(subject[o] in quoted[r] for o, r in quoting)
        want[name] = (len(pairs), len(quoting), confirmed, len(quoted.keys() - {r for _, r in pairs}))
    mail.unpersist()
    got = {r.definition: tuple(r)[1:] for r in jobs.reply_quote_check(spark, folder).collect()}
    assert got == want


def test_quote_check_without_messages_gives_zeros(spark):
    files = spark.createDataFrame([], "filename string, content string").withColumn("quoted", F.array(F.lit("x")))
    got = quotes.reply_quote_check(extract.extract_mail(files, keep=["quoted"])).collect()
    assert {tuple(r) for r in got} == {(d, 0, 0, 0, 0) for d in ("thread", "first", "word")}


def test_forward_is_traced_over_days_and_ties(spark):
    # Invented messages: the newest earlier one wins, then the greatest name; a later or equal date never counts.
    day = forwards.DAY_MS
    rows = [
        ("a", "ann", ["bob"], 5, "Plan"),
        ("b", "ann", ["bob"], 9 * day, "RE: Plan"),
        ("c", "cid", ["bob", "eve"], 9 * day, "Plan"),
        ("d", "ann", ["bob"], 20 * day, "Plan"),
        ("f1", "bob", ["eve", "dan", "cid"], 20 * day, "re: FWD: Plan"),
        ("f2", "bob", ["dan"], 9 * day, "Fw:Plan"),
        ("f3", "eve", ["dan"], 5, "Fw: Plan"),
    ]
    mail = spark.createDataFrame(rows, "filename string, sender string, recipients array<string>, date bigint, subject string")
    got = {r.filename: (r.original_filename, r.lag_ms, r.new_recipients) for r in forwards.forwarded_messages(mail).collect()}
    assert got == {"f1": ("c", 11 * day, 1), "f2": ("a", 9 * day - 5, 1), "f3": (None, None, None)}
