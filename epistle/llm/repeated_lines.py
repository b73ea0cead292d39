"""Deletion of runs of lines that stand earlier in the corpus, found by winnowing.

A run is a stretch of whole lines with enough words; blank lines have none and
do not count.  Every place where half as many words start has a fingerprint,
and of all fingerprints within half a run the smallest is selected.  So any two
equal runs share a selected fingerprint, though only a few lines have one.
Selected fingerprints that stand in more than one place are extended both ways
to all shortest runs around them; of equal runs the first stays, and what later
ones cover is deleted.  Overlapping runs add up, so a long repeated stretch goes
from its first line to its last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epistle.llm.shingles import bound
from epistle.llm.storage import stored

TEXT = ["doc_id", "version"]  # a document, and a digest of its text in case its key is repeated


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _within(words: int, by: str = "before") -> WindowSpec:
    """The shortest run of lines from each one on with so many words, or up to each one if negative."""
    span = (0, words - 1) if words > 0 else (words + 1, 0)
    return Window.partitionBy(*TEXT).orderBy(by).rangeBetween(*span)


def text_lines(docs: DataFrame, text: str, key: str) -> DataFrame:
    """(doc_id, version, at, hash, words, start, through, before) of every line with words; `at` counts all lines from 1.

    `start` is the first of the blank lines before it, or the line itself;
    `before` and `through` are the text's words up to the line's start and end.
    """
    lines = F.transform(_lines(F.col(text)), lambda x: F.btrim(x, F.lit(" \t\r")))
    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("version"), F.posexplode(lines).alias("at", "line"))
    words = F.size(F.split("line", r"\s+")).alias("words")
    rows = rows.where("line <> ''").select(*TEXT, (F.col("at") + 1).alias("at"), F.xxhash64("line").alias("hash"), words)
    # Repeated rows of one document count once; this and the windows need no second shuffle.
    rows = rows.repartition(*TEXT).groupBy(*TEXT, "at").agg(F.first("hash").alias("hash"), F.first("words").alias("words"))
    in_order = Window.partitionBy(*TEXT).orderBy("at")
    through = F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    start = F.coalesce(F.lag("at").over(in_order) + 1, F.lit(1))
    return rows.select("*", start.alias("start"), through.alias("through"), (through - F.col("words")).alias("before"))


def selected_fingerprints(lines: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, version, at, end, print): the window minima, each with the lines it stands for."""
    part = (min_words + 1) // 2
    # Sums of shortened hashes stay within 64 bits; they only select, and whole runs are compared later.
    near = _within(part)
    prints = lines.withColumn("print", F.sum(F.shiftrightunsigned("hash", 8)).over(near)).withColumn("end", F.max("at").over(near))
    prints = prints.withColumn("enough", F.sum("words").over(_within(min_words)) >= min_words)
    lowest = F.min(F.struct("print", "at", "end")).over(_within(min_words - part + 1))
    return prints.withColumn("lowest", lowest).where("enough").select(*TEXT, "lowest.at", "lowest.end", "lowest.print").distinct()


def runs_around(lines: DataFrame, prints: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, version, start, at, end, run): the shortest runs, in both directions, that hold one of the fingerprints."""
    marked = lines.join(prints.select(*TEXT, "at", F.col("end").alias("print_end")), [*TEXT, "at"], "left")
    both = []
    for run in (_within(min_words), _within(-min_words, "through")):
        whole = marked.select(
            *TEXT,
            F.min("start").over(run).alias("start"),
            F.min("at").over(run).alias("at"),
            F.max("at").over(run).alias("end"),
            F.sum("words").over(run).alias("words"),
            F.min("print_end").over(run).alias("print_end"),
            F.collect_list("hash").over(run).alias("hashes"),
        )
        both.append(whole.where((F.col("words") >= min_words) & (F.col("print_end") <= F.col("end"))))
    runs = both[0].unionByName(both[1])
    return runs.select(*TEXT, "start", "at", "end", F.struct(F.xxhash64("hashes"), F.get("hashes", F.lit(0)), F.size("hashes")).alias("run"))


def without_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = 50) -> DataFrame:
    """The same rows and columns, with later copies of runs of lines deleted from the text, plus `removed_lines`.

    A run is a stretch of whole lines with `min_words` words or more.  Lines are
    compared without outer spaces, tabs and carriage returns; blank lines are
    skipped, and those before a deleted line go with it.  The copy that stays is
    the first by key, then by line.  A null text stays null; a text whose every
    line is deleted becomes empty; rows that repeat a key with the same text are
    one document and do not delete each other.  An empty table gives an empty
    one.  An existing column `removed_lines` is replaced.
    """
    lines = stored(text_lines(docs, text, key), "text-lines")
    prints = stored(selected_fingerprints(lines, min_words), "line-fingerprints")
    place = F.struct(*TEXT, "at")
    again = prints.groupBy("print").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    again = stored(prints.join(again.select("print"), "print").drop("print"), "repeated-fingerprints")

    # Documents with a repeated fingerprint are few beside all lines.
    suspects = lines.join(again.select(*TEXT).distinct(), TEXT, "left_semi")
    runs = stored(runs_around(suspects, again, min_words), "line-runs")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    firsts = stored(firsts.where("first < last").drop("last"), "first-line-runs")
    later = runs.join(firsts, "run").where(place > F.col("first"))
    removed = later.groupBy(*TEXT).agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end")))).alias("gone"))

    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("doc_id"), F.xxhash64(text).alias("version"))
    # Hashing the line numbers spares sorting all texts.
    rows = rows.join(removed.hint("shuffle_hash"), TEXT, "left")

    def kept(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(1), F.size(lines)), F.col("gone"))
        return F.array_join(F.transform(stay, lambda i: F.element_at(lines, i)), "\n")

    old = F.col(f"doc.`{text}`")
    new = F.when(F.col("gone").isNull(), old).otherwise(bound(_lines(old), kept))
    n = F.when(F.col("gone").isNull(), F.lit(0)).otherwise(F.size("gone"))
    return rows.select(F.col("doc").withField(f"`{text}`", new).withField("removed_lines", n).alias("doc")).select("doc.*")
