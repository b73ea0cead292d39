"""Shareable records, lost originals and transcripts."""

import hashlib
import re

from pyspark.sql import functions as F

from conftest import data_dir
from epistle.operators import quotes, replies, sharing, traffic
from epistle.plans import jobs


def hidden(text, key="archive"):
    return hashlib.sha256((key + text).encode()).hexdigest()[:16]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_subjects_keep_only_prefixes_and_white_space(spark):
    subjects = ["RE: re:Lunch  at\tÄtna", "", "  ", "re:", "Re:re:x", "fwd:re:"]
    mail = spark.createDataFrame([("f", "s", ["a", "b"], 1, None, x, []) for x in subjects],
                                 "filename string, sender string, recipients array<string>, date long, day string, subject string, defects array<string>")
    got = sharing.shareable_mail_records(mail, "k").collect()

    def word(m):
        prefix, rest = re.fullmatch("((?:re:)*)(.*)", m[0], re.I).groups()
        return prefix + (hidden(rest, "k") if rest else "")

    assert [r.subject for r in got] == [re.sub(r"[^ \t\n\v\f\r]+", word, x) for x in subjects]
    assert (got[0].filename, got[0].sender, got[0].recipients) == (hidden("f", "k"), hidden("s", "k"), [hidden("a", "k"), hidden("b", "k")])


def test_reports_work_on_shared_records(spark):
    folder = data_dir("sf0.01")
    mail, shared = jobs.stored_messages(spark, folder), jobs.shareable_mail_records(spark, folder)
    assert rows(traffic.daily_counts(shared)) == sorted(((hidden(r.name), r.day, r.n) for r in traffic.daily_counts(mail).collect()), key=repr)
    # Ties are decided by filenames, so only the lags of all replies are compared.
    assert rows(replies.reply_candidates(shared).select("lag_ms")) == rows(replies.reply_candidates(mail).select("lag_ms"))


QUOTE = "-----Original Message-----"


def test_originals_that_no_file_holds(spark):
    # Messages made up for the test.
    files = {
        "a.txt": "Subject: Plan\nX-From: Ann \n\nhello",
        "b.txt": f"Date: 2 Jan 2001 10:00:00 +0000\nSubject: Re: Plan\n\nyes\n {QUOTE}\r\nFrom: Ann\r\nSubject: Plan\n{QUOTE}\n\tFrom:Bo\nSubject: \n{QUOTE}\nFrom: Cy",
        "c.txt": f"Date: 1 Jan 2001 10:00:00 +0000\n\nno\n{QUOTE}\nSubject:\nFrom: Bo\n{QUOTE}\nFrom: Bo\nSubject:\n{QUOTE}\nFrom: Ann\nSubject: plan",
    }
    found = quotes.missing_originals(spark.createDataFrame(list(files.items()), "filename string, content string"))
    first = 978343200000
    assert {tuple(r) for r in found.select("author", "subject", "quoted_in", "first_quoted").collect()} == {("Bo", "", 2, first), ("Ann", "plan", 1, first)}


def test_transcripts_are_in_order_and_without_quotes(spark):
    # A made-up exchange and a message that nobody answered.
    def mail(sender, to, minute, subject, body):
        return f"Date: 1 Jan 2001 10:{minute:02d}:00 +0000\r\nFrom: {sender}\r\nTo: {to}\r\nSubject: {subject}\r\n\r\n{body}"

    files = [
        ("b.txt", mail("ben", "ann", 5, "RE: x", f"fine\r\n> hm\n\n \n{QUOTE} \nFrom: ann")),
        ("a.txt", mail("ann", "ben", 1, "x", "how are you?\n")),
        ("c.txt", mail("ann", "ben", 9, "Re: x", "")),
        ("d.txt", mail("cy", "ann", 9, "y", "alone")),
    ]
    got = quotes.conversation_transcripts(spark.createDataFrame(files, "filename string, content string")).collect()
    text = "From: ann\nSubject: x\n\nhow are you?\n\nFrom: ben\nSubject: RE: x\n\nfine\n> hm\n\nFrom: ann\nSubject: Re: x\n\n"
    assert [tuple(r) for r in got] == [("a.txt", 3, 2, text)]


def test_transcripts_read_each_message_once(spark):
    # Made-up messages: a question and its answer.
    texts = [f"From: {a}\nTo: {b}\nDate: 1 Jan 2001 00:0{i}:00 +0000\nSubject: x\n\n{i}" for i, (a, b) in enumerate([("p", "q"), ("q", "p")])]
    files = spark.createDataFrame([(f"{i}.txt", text) for i, text in enumerate(texts)], "filename string, content string")
    read = spark.sparkContext.accumulator(0)

    def counted(content):
        read.add(1)
        return content

    found = quotes.conversation_transcripts(files.withColumn("content", F.udf(counted).asNondeterministic()("content")))
    assert [r.messages for r in found.collect()] == [2]
    assert read.value == 2
