"""Word counts over prose files and message bodies.

Each file is one row; splitting into lines and words happens inside that row
with array expressions, so whole texts are processed and nothing is cut.  The
tallies are grouped aggregates with map-side combining: a word as common as
'the' costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistle.functions.headers import message_body
from epistle.functions.text import space_words, text_lines
from epistle.operators.ranking import number_rows

MODES = ("line", "file")


def prose_lines(prose: DataFrame) -> DataFrame:
    """One row per line of each file, numbered from 1; terminators removed, other white space kept."""
    return prose.select("path", F.posexplode(text_lines(F.col("content"))).alias("pos", "value")).select(
        "path", (F.col("pos") + 1).cast("int").alias("line"), "value"
    )


def _mode_words(prose: DataFrame) -> DataFrame:
    """(mode, path, words) with words in text order for both reading modes."""
    by_line = F.flatten(F.transform(text_lines(F.col("content")), space_words))
    by_file = space_words(F.col("content"))
    return prose.select(
        "path",
        F.explode(
            F.array(
                F.struct(F.lit("line").alias("mode"), by_line.alias("words")),
                F.struct(F.lit("file").alias("mode"), by_file.alias("words")),
            )
        ).alias("m"),
    ).select(F.col("m.mode").alias("mode"), "path", F.col("m.words").alias("words"))


def tokenize_words(prose: DataFrame) -> DataFrame:
    """One row per word occurrence, numbered from 1 within its path and mode in text order."""
    return _mode_words(prose).select(
        "mode", "path", F.posexplode("words").alias("pos", "word")
    ).select("mode", "path", (F.col("pos") + 1).cast("long").alias("seq"), "word")


def word_counts(prose: DataFrame) -> DataFrame:
    """Occurrences per mode and exact word."""
    words = _mode_words(prose).select("mode", F.explode("words").alias("word"))
    return words.groupBy("mode", "word").agg(F.count(F.lit(1)).alias("tally"))


def top_words(prose: DataFrame, k: int = 2) -> DataFrame:
    """Per mode, the k most frequent words (tally desc, then word), ranked from 1.

    The rank filter becomes a per-task group limit before the shuffle, so only
    k rows per mode and task move.
    """
    w = Window.partitionBy("mode").orderBy(F.col("tally").desc(), F.col("word").asc())
    ranked = word_counts(prose).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("mode", "rank", "word", "tally")


def word_count_report(prose: DataFrame) -> DataFrame:
    """Every word per mode with its tally and its rank (tally desc, then word).

    The rank is a cluster-wide numbering, not a single-task window, because the
    vocabulary is unbounded.
    """
    counts = word_counts(prose)
    ranked = number_rows(counts, [F.col("tally").desc(), F.col("word").asc()], group="mode")
    return ranked.select("mode", "word", "tally", "rank")


def mail_body_word_counts(files: DataFrame) -> DataFrame:
    """Per word of message bodies: occurrences and number of files containing it.

    Both counts come from one shuffle: each body contributes its words (for the
    tally) and its distinct words (for the file count) to one grouped sum.
    """
    words = F.regexp_extract_all(message_body(F.col("content")), F.lit(r"\S+"), 0)
    per_file = files.select(words.alias("w"))
    facts = per_file.select(
        F.explode(
            F.concat(
                F.transform("w", lambda x: F.struct(x.alias("word"), F.lit(1).alias("t"), F.lit(0).alias("f"))),
                F.transform(F.array_distinct("w"), lambda x: F.struct(x.alias("word"), F.lit(0).alias("t"), F.lit(1).alias("f"))),
            )
        ).alias("x")
    )
    return facts.groupBy(F.col("x.word").alias("word")).agg(
        F.sum("x.t").cast("long").alias("tally"), F.sum("x.f").cast("long").alias("files")
    )
