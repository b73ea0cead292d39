"""Benchmark items that stand in documents, word for word or nearly.

Documents are read in windows as long as each item.  Windows get SimHash
fingerprints of their word shingles and meet the items of their length on
blocks of equal bits; with one block more than bits may differ, no pair within
the radius is missed.  Pairs that pass are compared shingle by shingle.

Only windows that could be similar enough are fingerprinted: they must hold a
large share of an item's shingles, which a first pass over all texts finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistle.llm.shingles import bound, shingle_hashes
from epistle.llm.storage import stored

# At similarity 0.8 two fingerprints differ in about 10 of 64 bits, with a standard deviation of 3.
RADIUS = 21


def fingerprint(shingles: Column) -> Column:
    """64 bits, each set if it is set in over half of the shingle hashes."""

    def of(hashes: Column) -> Column:
        def add(bits: Column, b: Column) -> Column:
            ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.call_function("shiftright", h, b).bitwiseAND(1).cast("int"))
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), b)
            return bits.bitwiseOR(F.when(2 * ones > F.size(hashes), bit).otherwise(F.lit(0).cast("long")))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)

    return bound(shingles, of)


def blocks(bits: str, radius: int) -> Column:
    """(block, value): the fingerprint cut into radius + 1 blocks, of which close pairs share at least one."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    cuts = [F.shiftrightunsigned(bits, a).bitwiseAND((1 << b - a) - 1) for a, b in zip(edges, edges[1:])]
    return F.posexplode(F.array(*cuts)).alias("block", "value")


def block_pairs(windows: DataFrame, asked: DataFrame, radius: int) -> DataFrame:
    """Windows (doc_id, start, item, bits) with their item's `asked_bits`, one row per block that both share.

    A window meets only the item of which it holds enough shingles, so their
    number grows with the matches and not with windows times items.
    """
    index = asked.select("item", "asked_bits", blocks("asked_bits", radius))
    return windows.select("doc_id", "start", "item", "bits", blocks("bits", radius)).join(index, ["item", "block", "value"])


def similarity(a: Column, b: Column) -> Column:
    """Shared over all shingles, each weighted by how often it occurs."""
    common = F.array_intersect(a, b)

    def weight(shingle: Column) -> Column:
        times = [F.size(F.filter(x, lambda s: s == shingle)) for x in (a, b)]
        return F.least(*times)

    repeats = (F.size(F.array_distinct(a)) < F.size(a)) & (F.size(F.array_distinct(b)) < F.size(b))
    weighted = F.aggregate(common, F.lit(0), lambda n, s: n + weight(s))
    shared = F.when(repeats, weighted).otherwise(F.size(common))
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    item_text: str = "text",
    item_key: str = "item_id",
    shingle_words: int = 5,
    least: float = 0.8,
    radius: int = RADIUS,
) -> DataFrame:
    """(doc_id, item_id, start_word, similarity, differing_bits): the best window of each document for each item in it.

    A window counts if its weighted shingle similarity with the item is `least`
    or more.  Case and punctuation do not matter.  start_word counts from 0.
    Items and documents without words match nothing; items shorter than a
    shingle match only texts of exactly these words.  Repeated items and
    repeated documents give one row; of equal windows the first is given.  An empty
    table on either side gives an empty one; other columns are ignored.
    """
    asked = items.select(F.col(item_key).alias("item_id"), shingle_hashes(F.col(item_text), shingle_words).alias("asked"))
    asked = asked.where(F.size("asked") > 0).distinct()
    asked = asked.select("*", F.size("asked").alias("n"), F.xxhash64("item_id", "asked").alias("item"))
    asked = stored(asked.withColumn("asked_bits", fingerprint(F.col("asked"))), "benchmark-items")

    # All texts once: where shingles of an item stand, and which windows hold enough of them.
    wanted = stored(asked.select("item", "n", F.explode(F.array_distinct("asked")).alias("shingle")), "benchmark-shingles")
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    shingles = texts.select("doc_id", F.posexplode(shingle_hashes(F.col("text"), shingle_words)).alias("at", "shingle"))
    met = shingles.join(wanted, "shingle").groupBy("doc_id", "item", "n").agg(F.array_sort(F.collect_set("at")).alias("at"))
    enough = F.ceil(F.col("n") * least).cast("int")

    def starts(at: Column) -> Column:
        """Starts of the windows of n shingles that hold `enough` of those met."""
        first = F.sequence(F.lit(1), F.size(at) - enough + 1)
        spans = F.transform(
            first, lambda i: F.struct(F.element_at(at, i).alias("high"), (F.element_at(at, i + enough - 1) - F.col("n") + 1).alias("low"))
        )
        spans = F.filter(spans, lambda s: s["low"] <= s["high"])
        return F.flatten(F.transform(spans, lambda s: F.sequence(F.greatest(s["low"], F.lit(0)), s["high"])))

    near = met.where(F.size("at") >= enough).select("doc_id", "item", "n", F.explode(bound(F.col("at"), starts)).alias("start"))
    near = near.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n", "item")).alias("near"))
    near = stored(near, "benchmark-suspects")

    # Suspects are few beside the texts, and hashing them spares sorting all texts.
    windows = texts.join(near.hint("shuffle_hash"), "doc_id")
    windows = windows.select("doc_id", "near", shingle_hashes(F.col("text"), shingle_words).alias("all"))

    def cut(every: Column) -> Column:
        return F.transform("near", lambda w: F.struct(w["start"], w["item"], F.slice(every, w["start"] + 1, w["n"]).alias("own")))

    windows = windows.select("doc_id", F.explode(bound(F.col("all"), cut)).alias("w")).select("doc_id", "w.*")
    windows = windows.where(F.size("own") > 0).withColumn("bits", fingerprint(F.col("own")))
    windows = stored(windows, "benchmark-windows")

    pairs = block_pairs(windows, asked, radius)
    apart = F.bit_count(F.col("bits").bitwiseXOR(F.col("asked_bits")))
    pairs = pairs.where(apart <= radius).select("doc_id", "start", "item", apart.alias("differing_bits")).distinct()

    checked = pairs.join(windows.select("doc_id", "start", "item", "own"), ["doc_id", "start", "item"])
    checked = checked.join(asked.select("item", "item_id", "asked"), "item")
    checked = checked.withColumn("similarity", similarity(F.col("own"), F.col("asked"))).where(F.col("similarity") >= least)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("first"), (-F.col("differing_bits")).alias("close")))
    return checked.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id",
        "item_id",
        (-F.col("best.first")).alias("start_word"),
        "best.similarity",
        (-F.col("best.close")).alias("differing_bits"),
    )
