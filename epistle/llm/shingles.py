"""Column expressions over the words of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once even where `use` refers to it from inside a lambda."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, in order; empty for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(text: Column, size: int) -> Column:
    """64-bit hashes of every `size` consecutive words; a shorter text is one shingle, a wordless one has none."""

    def of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - size + 1, F.lit(1)))
        shingles = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, size)))
        return F.when(F.size(hashes) > 0, shingles).otherwise(F.array().cast("array<bigint>"))

    return bound(F.transform(words(text), lambda w: F.xxhash64(w)), of)
