"""Tracing passages quoted with '>' to the earlier message they were taken from.

Whole passages are compared by digests of blocks of 1, 2, 4, ... lines, each
made from two digests of half its length.  A passage of any length is covered
by two blocks of one such size, one at its start and one at its end, so two
equal digests in the right distance find it anywhere in another message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistle.functions.headers import message_body
from epistle.operators.extract import extract_mail
from epistle.operators.replies import DAY_MS
from epistle.sources.steps import written_step

CONTENT = ["lines", "head", "tail"]


def _line_digest(line: Column) -> Column:
    return F.xxhash64(F.regexp_replace(line, r"\r\z", ""))


def _doubled(blocks: Column, half: int) -> Column:
    """Digests of blocks of twice `half` lines, from those of `half` lines at every line."""
    starts = F.sequence(F.lit(0), F.size(blocks) - half - 1)
    pairs = F.transform(starts, lambda i: F.xxhash64(F.get(blocks, i), F.get(blocks, i + half)))
    return F.when(F.size(blocks) > half, pairs).otherwise(F.array().cast("array<bigint>"))


def _blocks(rows: DataFrame, longest: int) -> tuple[DataFrame, list[int]]:
    """`rows` with `digests` and the columns b1, b2, b4, ...: digests of all blocks of so many lines."""
    rows, sizes = rows.withColumn("b1", F.col("digests")), [1]
    while 2 * sizes[-1] <= longest:
        half = sizes[-1]
        rows = rows.withColumn(f"b{2 * half}", _doubled(F.col(f"b{half}"), half))
        sizes.append(2 * half)
    return rows, sizes


def quoted_passages(body: Column) -> Column:
    """The runs of lines starting with '>' in a body, each as digests of its lines without that mark."""
    parts = F.split(body, r"\n(?!>)", -1)  # one line and the quoted lines below it
    quoted = F.transform(parts, lambda part: F.filter(F.split(part, "\n", -1), lambda line: line.startswith(">")))
    digests = F.transform(quoted, lambda q: F.transform(q, lambda line: _line_digest(F.regexp_replace(line, "^> ?", ""))))
    return F.filter(digests, lambda q: F.size(q) > 0)


def _latest_before(asked: DataFrame, held: DataFrame) -> DataFrame:
    """For each (content, date) asked for, the latest message of an earlier date that holds the content.

    Sources of the same day are found among that day's rows, all others among
    the best of each day, so a line that stands in every message is shared by many tasks.
    """
    day = F.floor(F.col("date") / DAY_MS).alias("slot")
    message = F.struct("date", F.col("source").alias("filename"))
    rows = asked.select(*CONTENT, "date", F.lit(None).cast("string").alias("source")).unionByName(held.select(*CONTENT, "date", "source"))
    rows = rows.select("*", day).withColumn("message", F.when(F.col("source").isNotNull(), message))
    to_date = Window.partitionBy(*CONTENT, "slot").orderBy("date").rangeBetween(Window.unboundedPreceding, -1)
    to_day = Window.partitionBy(*CONTENT).orderBy("slot").rangeBetween(Window.unboundedPreceding, -1)
    earlier_days = rows.groupBy(*CONTENT, "slot").agg(F.max("message").alias("message"))
    earlier_days = earlier_days.select(*CONTENT, "slot", F.max("message").over(to_day).alias("older"))
    same_day = rows.withColumn("newer", F.max("message").over(to_date)).where("source is null")
    found = F.coalesce("newer", "older").alias("found")
    return same_day.join(earlier_days, [*CONTENT, "slot"]).select(*CONTENT, "date", found).select(
        *CONTENT, "date", F.col("found.filename").alias("source_filename")
    )


def quote_sources(files: DataFrame) -> DataFrame:
    """(filename, quote, lines, source_filename) per quoted passage of the message files.

    The source is the latest message of an earlier date whose body holds all
    quoted lines, directly one after another; null if there is none.  A CR at a
    line's end is ignored.  Quotes are numbered from 1 within their message.
    """
    bodies = extract_mail(files.withColumn("body", message_body(F.col("content"))), keep=["body"]).select("filename", "date", "body")
    bodies = written_step(bodies, "message-bodies")
    quotes = bodies.select("filename", "date", F.posexplode(quoted_passages(F.col("body"))).alias("place", "digests"))
    quotes = written_step(quotes.withColumn("lines", F.size("digests")), "quoted-passages")
    longest = quotes.agg(F.max("lines")).first()[0] or 1
    blocks, sizes = _blocks(quotes, longest)
    size = F.lit(1)
    head, tail = F.get("b1", F.lit(0)), F.get("b1", F.col("lines") - 1)
    for n in sizes[1:]:  # the largest block that fits
        fits = F.col("lines") >= n
        size, head = F.when(fits, n).otherwise(size), F.when(fits, F.get(f"b{n}", F.lit(0))).otherwise(head)
        tail = F.when(fits, F.get(f"b{n}", F.col("lines") - n)).otherwise(tail)
    asked = written_step(
        blocks.select("filename", "date", (F.col("place") + 1).cast("long").alias("quote"), "lines", size.alias("size"), head.alias("head"), tail.alias("tail")),
        "quote-blocks",
    )

    lines = F.split(F.regexp_replace("body", r"\n\z", ""), "\n", -1)
    texts = bodies.where("date is not null and body <> ''").select(
        "filename", "date", F.transform(lines, _line_digest).alias("digests")
    )
    texts, _ = _blocks(texts, longest)
    by_size = F.explode(F.array(*[F.struct(F.lit(n).alias("size"), F.col(f"b{n}").alias("blocks")) for n in sizes]))
    places = texts.select("filename", "date", by_size.alias("x")).select("filename", "date", "x.size", F.posexplode("x.blocks").alias("at", "block"))
    ends = asked.select("size", F.explode(F.array("head", "tail")).alias("block")).distinct()
    hits = written_step(places.join(ends, ["size", "block"]), "quoted-blocks")

    contents = asked.select("size", *CONTENT).distinct()
    starts = hits.join(contents.withColumn("block", F.col("head")), ["size", "block"]).select(
        "filename", "date", "size", *CONTENT, (F.col("at") + F.col("lines") - F.col("size")).alias("at"), F.col("tail").alias("block")
    )
    held = starts.join(hits, ["filename", "date", "size", "at", "block"]).select(*CONTENT, "date", F.col("filename").alias("source")).distinct()
    sources = _latest_before(asked.where("date is not null").select(*CONTENT, "date").distinct(), held)
    found = asked.join(sources, [*CONTENT, "date"], "left")
    return found.select("filename", "quote", F.col("lines").cast("long").alias("lines"), "source_filename")
