"""Word search over message subjects and bodies, ranked by BM25.

The index is a table of (word, filename, uses, length).  It is sorted by word
over its files, so a query reads only the row groups that can hold its words,
and a word found in most messages spreads over as many files as it needs.
Every message also has one entry under the empty word; these give the number
of messages and their mean length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.functions.headers import decode_encoded_words, header_block, header_value, message_body, unfold, worked_out_once
from epistle.sources.steps import written_step

_WORD = r"[\p{L}\p{Nd}]+"
WHOLE_MESSAGE = ""

# BM25: how soon repeats of a word stop counting, and how much long texts are held back.
SATURATION = 1.2
LENGTH_SHARE = 0.75


# An index gets one part for so many bytes of text, so that sorting a part takes the same memory in any archive.
PART_BYTES = 16 * 1024 * 1024


def _words(files: DataFrame) -> DataFrame:
    """(filename, words) of every non-empty message: its subject's words, then its body's, in lower case."""
    subject = decode_encoded_words(header_value(unfold(header_block(F.col("content"))), "subject"))
    text = F.concat(F.coalesce(subject, F.lit("")), F.lit(" "), message_body(F.col("content")))
    words = F.transform(F.regexp_extract_all(text, F.lit(_WORD), 0), F.lower)
    return files.where(F.col("content") != "").select("filename", worked_out_once(words).alias("words"))


def _by_word(messages: DataFrame, *keep: str) -> DataFrame:
    """(*keep, word, positions) per message and distinct word of its `words`, which are numbered from 1.

    A message's words are sorted and cut into runs of equal ones within its own
    row, so its occurrences are never shuffled one by one.
    """
    numbered = F.transform("words", lambda word, i: F.struct(word.alias("word"), (i + 1).alias("place")))
    rows = messages.select(*keep, worked_out_once(F.sort_array(numbered)).alias("sorted"))

    def start(entry: Column, i: Column) -> Column:
        return F.when((i == 0) | (entry["word"] != F.get("sorted", i - 1)["word"]), i)

    starts, places = F.array_compact(F.transform("sorted", start)), F.transform("sorted", lambda entry: entry["place"])
    rows = rows.select(*keep, "sorted", worked_out_once(F.struct(starts.alias("starts"), places.alias("places"))).alias("x"))
    rows = rows.select(*keep, "sorted", "x.places", F.col("x.starts").alias("starts"), F.posexplode("x.starts").alias("run", "start"))
    end = F.coalesce(F.get("starts", F.col("run") + 1), F.size("sorted"))
    return rows.select(
        *keep, F.get("sorted", F.col("start"))["word"].alias("word"), F.slice("places", F.col("start") + 1, end - F.col("start")).alias("positions")
    )


def _write_sorted(index: DataFrame, files: DataFrame, path: str) -> None:
    """Write an index of `files` to a new folder, sorted by word over its parts."""
    size = files.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    parts = index.repartitionByRange(1 + size // PART_BYTES, "word", "filename").sortWithinPartitions("word", "filename")
    parts.write.mode("errorifexists").parquet(path)


def word_index(files: DataFrame) -> DataFrame:
    """(word, filename, uses, length) of every non-empty message; length is its number of words."""
    messages = _words(files).select(
        "filename", F.size("words").cast("long").alias("length"), F.array_append("words", F.lit(WHOLE_MESSAGE)).alias("words")
    )
    uses = F.size("positions").cast("long").alias("uses")
    return _by_word(messages, "filename", "length").select("word", "filename", uses, "length")


def write_word_index(files: DataFrame, path: str) -> None:
    """Write the index of `files` (filename, content) to a new folder."""
    # Choosing the parts reads all entries once more, so they are worked out and written before.
    _write_sorted(written_step(word_index(files), "word-entries"), files, path)


def query_words(spark: SparkSession, query: str) -> list[str]:
    """The words of a query, split and lowered as those of messages are."""
    words = F.transform(F.regexp_extract_all(F.lit(query), F.lit(_WORD), 0), F.lower)
    return spark.range(1).select(words.alias("w")).first()["w"]


def search_index(index: DataFrame, query: str) -> DataFrame:
    """Messages with any word of `query`, best first: filename, matched (distinct query words), score."""
    terms = list(dict.fromkeys(query_words(index.sparkSession, query)))
    hits = index.where(F.col("word").isin(terms))
    messages = index.where(F.col("word") == WHOLE_MESSAGE).agg(
        F.count(F.lit(1)).alias("messages"), F.avg("length").alias("mean_length")
    )
    total, mean_length = messages.select("messages").scalar(), messages.select("mean_length").scalar()
    holders = F.col("holders")
    rarity = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holders")).select(
        "word", F.log(1 + (total - holders + 0.5) / (holders + 0.5)).alias("rarity")
    )
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean_length)
    weight = F.col("rarity") * (SATURATION + 1) * F.col("uses") / (F.col("uses") + held_back)
    return (
        hits.join(F.broadcast(rarity), "word")  # one row per query word
        .groupBy("filename")
        .agg(F.count(F.lit(1)).alias("matched"), F.sum(weight).alias("score"))
        .orderBy(F.col("score").desc(), "filename")
    )


def position_index(files: DataFrame) -> DataFrame:
    """(word, filename, positions) of every non-empty message; its words are numbered from 1 in reading order."""
    return _by_word(_words(files), "filename").select("word", "filename", "positions")


def write_position_index(files: DataFrame, path: str) -> None:
    """Write the word positions of `files` (filename, content) to a new folder, sorted by word."""
    _write_sorted(position_index(files), files, path)


def _moved_back(positions: Column, offset: int) -> Column:
    return F.transform(positions, lambda p: p - offset)


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """Messages that hold the words of `phrase` one directly after another: filename, occurrences, first_position.

    Only the phrase's words are read from the index.  Each word's positions are
    moved back by its place in the phrase; where all words then have a position
    in common, the phrase starts.  A phrase without words finds nothing.
    """
    words = query_words(index.sparkSession, phrase)
    places = {w: [i for i, other in enumerate(words) if other == w] for w in words}
    hits = index.where(F.col("word").isin(list(places)))
    starts = F.lit(None).cast("array<int>")
    for word, offsets in places.items():
        moved = [_moved_back(F.col("positions"), offset) for offset in offsets]
        starts = F.when(F.col("word") == word, reduce(F.array_intersect, moved)).otherwise(starts)
    per_word = hits.select("filename", starts.alias("starts")).groupBy("filename").agg(F.collect_list("starts").alias("all"))
    together = F.reduce(F.slice("all", 2, max(len(places), 1)), F.get("all", F.lit(0)), F.array_intersect)
    found = per_word.where(F.size("all") == len(places)).select("filename", together.alias("starts")).where("size(starts) > 0")
    return found.select("filename", F.size("starts").cast("long").alias("occurrences"), F.array_min("starts").cast("long").alias("first_position"))
