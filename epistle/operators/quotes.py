"""The originals that people quote below their answers: checks of matched replies, lost mail, and transcripts without them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistle.functions.headers import decode_encoded_words, header_block, header_value, message_body, unfold
from epistle.operators.extract import extract_mail
from epistle.operators.graph import conversation_chains
from epistle.operators.replies import first_replies, reply_candidates, thread_replies, word_replies
from epistle.sources.steps import written_step

_BLANK = " \t\r"
_QUOTE_START = rf"(?dm)^[{_BLANK}]*-----Original Message-----[{_BLANK}]*$"


def _quotes(body: Column) -> Column:
    return F.slice(F.split(body, _QUOTE_START, -1), F.lit(2), F.length(body) + 1)


def _quoted_value(quote: Column, name: str) -> Column:
    """What follows `name:` in the first line of a quote that begins so; null without one."""
    line = rf"(?dm)^[{_BLANK}]*{name}:([^\n]*)$"
    return F.btrim(F.get(F.regexp_extract_all(quote, F.lit(line), 1), 0), F.lit(_BLANK))


def quoted_subjects(body: Column) -> Column:
    """The subject of each quoted message in a body; quotes without a subject line give none."""
    return F.array_compact(F.transform(_quotes(body), lambda q: _quoted_value(q, "Subject")))


def reply_quote_check(mail: DataFrame) -> DataFrame:
    """How well each reply definition agrees with quotes: pairs, quoting, confirmed and missed.

    `mail` holds records with `quoted`, the subjects quoted in their bodies.  A
    pair is confirmed when its reply quotes the subject of its original; a
    quoting message that a definition takes for no reply at all is missed.
    """
    found = {
        "thread": thread_replies(mail),
        "first": first_replies(reply_candidates(mail)),
        "word": word_replies(mail),
    }
    pairs = None
    for name, df in found.items():
        tagged = df.select(F.lit(name).alias("definition"), "original_filename", "reply_filename")
        pairs = tagged if pairs is None else pairs.unionByName(tagged)
    quoting = mail.where(F.size("quoted") > 0).select(F.col("filename").alias("reply_filename"), "quoted")
    subjects = mail.select(
        F.col("filename").alias("original_filename"), F.btrim("subject", F.lit(_BLANK)).alias("original_subject")
    )
    per_reply = (
        pairs.distinct()
        .join(quoting, "reply_filename", "left")
        .join(subjects, "original_filename")
        .groupBy("definition", "reply_filename")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count("quoted").alias("quoting"),
            F.count_if(F.array_contains("quoted", F.col("original_subject"))).alias("confirmed"),
        )
    )
    per_definition = per_reply.groupBy("definition").agg(
        *[F.sum(c).alias(c) for c in ("pairs", "quoting", "confirmed")],
        F.count_if(F.col("quoting") > 0).alias("matched"),
    )
    every = quoting.agg(F.count(F.lit(1)).alias("messages")).select(
        "messages", F.explode(F.array(*map(F.lit, found))).alias("definition")
    )
    counts = every.join(per_definition, "definition", "left").na.fill(0)
    return counts.select("definition", "pairs", "quoting", "confirmed", (F.col("messages") - F.col("matched")).alias("missed"))


def missing_originals(files: DataFrame) -> DataFrame:
    """Messages that replies quote but no file holds: author, subject, quoted_in, first_quoted.

    `files` are message files (filename, content).  An original is there if a
    file has the quoted subject and names the quoted author in its first X-From
    header.  quoted_in counts the files that quote it; first_quoted is the
    earliest of their dates.
    """
    header = unfold(header_block(F.col("content")))
    subject = F.coalesce(decode_encoded_words(header_value(header, "subject")), F.lit(""))
    held = files.select(*[F.btrim(c, F.lit(_BLANK)).alias(n) for c, n in ((header_value(header, "x-from"), "author"), (subject, "subject"))])

    def named(quote: Column) -> Column:
        return F.struct(_quoted_value(quote, "From").alias("author"), _quoted_value(quote, "Subject").alias("subject"))

    quotes = F.transform(_quotes(message_body(F.col("content"))), named)
    quoting = extract_mail(files.withColumn("quotes", quotes), keep=["quotes"]).select("filename", "date", F.explode(F.array_distinct("quotes")).alias("q"))
    quoting = quoting.select("filename", "date", "q.*").where("author is not null and subject is not null")
    lost = quoting.groupBy("author", "subject").agg(F.count(F.lit(1)).alias("quoted_in"), F.min("date").alias("first_quoted"))
    return lost.join(held.distinct(), ["author", "subject"], "left_anti")


def conversation_transcripts(files: DataFrame) -> DataFrame:
    """The messages of each conversation in order, as one text without quoted originals: conversation, messages, people, text.

    A conversation's text is one value, so it has to fit into a row.
    """
    body = F.replace(message_body(F.col("content")), F.lit("\r\n"), F.lit("\n"))
    own = F.rtrim(F.get(F.split(body, _QUOTE_START, 2), 0), F.lit(" \t\n"))
    mail = written_step(extract_mail(files.withColumn("own", own), keep=["own"]), "own-texts")
    part = F.concat(F.lit("From: "), "sender", F.lit("\nSubject: "), "subject", F.lit("\n\n"), "own")
    members = conversation_chains(mail).join(mail.select("filename", "date", "sender", part.alias("part")), "filename")
    return members.groupBy("conversation").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("sender").alias("people"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("date", "filename", "part"))), lambda m: m["part"]), "\n\n").alias("text"),
    )
