"""Turning texts into fill-in-the-middle examples.

A text is cut twice and its parts are put in another order behind markers, so
that a model learns to write what belongs between two given parts.  Cuts fall
between whole units: lines or words.

The bytes of many texts become one wavelet matrix over classes of characters.
Its rank queries count how often a class occurs before a place; added up they
count units and characters, and bisection on them finds the place of each cut,
for all texts at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
OTHER, CONTINUED, LINE_END, BLANK = range(4)  # classes of UTF-8 bytes; CONTINUED starts no character
UNIT_ENDS = {"line": [LINE_END], "word": [LINE_END, BLANK]}
SLICE_BYTES = 1 << 24  # texts indexed together, unless one alone is longer

_CLASS_OF = np.full(256, OTHER, np.uint8)
_CLASS_OF[0x80:0xC0] = CONTINUED
_CLASS_OF[list(b" \t\r\v\f")] = BLANK
_CLASS_OF[ord("\n")] = LINE_END


class BitRanks:
    """Bits with a quick count of the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """A sequence of symbols below 2 ** bits that counts any symbol before any place."""

    def __init__(self, symbols: np.ndarray, bits: int = 2):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            is_set = symbols >> bit & 1 == 1
            self.levels.append((bit, BitRanks(is_set), len(symbols) - int(is_set.sum())))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often the symbol stands before each place."""
        start, end = np.zeros(1, np.int64), places
        for bit, ranks, zeros in self.levels:
            ones = ranks.ones(start), ranks.ones(end)
            start, end = (zeros + n if symbol >> bit & 1 else at - n for at, n in zip((start, end), ones))
        return end - start


class Units:
    """Units and characters of texts that stand one after another in `data`, text i from ends[i] to ends[i + 1]."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, unit: str):
        self.classes, self.unit_ends = WaveletMatrix(_CLASS_OF[data]), UNIT_ENDS[unit]
        self.starts, self.stops = ends[:-1], ends[1:]
        self.ended = self._ended(self.stops) - self._ended(self.starts)
        open_end = (self.stops > self.starts) & (self._ended(self.stops) == self._ended(np.maximum(self.stops - 1, 0)))
        self.counts = self.ended + open_end

    def _ended(self, places: np.ndarray) -> np.ndarray:
        return sum(self.classes.rank(c, places) for c in self.unit_ends)

    def cut_after(self, units: np.ndarray) -> np.ndarray:
        """The place in `data` behind so many units of each text."""
        low, high, target = self.starts.copy(), self.stops.copy(), self._ended(self.starts) + units
        while (low < high).any():
            middle = (low + high) // 2
            enough = self._ended(middle) >= target
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return low

    def characters(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return stops - starts - self.classes.rank(CONTINUED, stops) + self.classes.rank(CONTINUED, starts)


def _slices(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about SLICE_BYTES of text each."""
    at = 0
    while at < len(ends) - 1:
        to = max(int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1, at + 1)
        yield at, to
        at = to


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """(key, n, form, prefix_chars, middle_chars, output) for every row.

    n counts the text's units: lines with their line feed, or with unit="word"
    words with the one blank after them.  `percent` of the texts are
    rearranged, `suffix_first_percent` of these as form `spm` (suffix, prefix,
    middle), the others as `psm`.  A text that is null, empty or holds a marker
    stays as it is, form `plain`, with null character counts.

    Cuts and forms are drawn from the SHA-256 of '<seed>:<key>', so they never
    depend on other rows, and repeated rows get equal results.  An empty table
    gives an empty one; other columns are ignored.
    """
    drawn = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    draws = [F.conv(F.substring(drawn, at, 8), 16, 10).cast("long").alias(f"h{at}") for at in (1, 9, 17, 25)]
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    rows = docs.select(F.col(key).alias("key"), whole.alias("text"), marked.alias("marked"), *draws)

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            for at, to in _slices(ends):
                yield _arranged(batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])

    def _arranged(part: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        marked, *h = (part.column(i).to_numpy(zero_copy_only=False) for i in range(2, 7))
        units = Units(data, ends, unit)
        cuts = [h[i] % (units.counts + 1) for i in (0, 1)]
        first, second = units.cut_after(np.minimum(*cuts)), units.cut_after(np.maximum(*cuts))
        plain = marked | (units.counts == 0) | (h[2] % 100 >= percent)
        suffix_first = h[3] % 100 < suffix_first_percent
        outputs = []
        for start, a, b, stop, as_is, spm in zip(ends[:-1], first, second, ends[1:], plain, suffix_first):
            prefix, middle, suffix = (data[i:j].tobytes() for i, j in ((start, a), (a, b), (b, stop)))
            if as_is:
                outputs.append(data[start:stop].tobytes())
            elif spm:
                outputs.append(b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle]))
            else:
                outputs.append(b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle]))
        form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
        lengths = [pa.array(units.characters(*span), pa.int64(), mask=plain) for span in ((ends[:-1], first), (first, second))]
        columns = [part.column(0), pa.array(units.counts, pa.int64()), pa.array(form.tolist(), pa.string()), *lengths]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(outputs, pa.binary()).view(pa.string())],
            ["key", "n", "form", "prefix_chars", "middle_chars", "output"],
        )

    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(
        arrange, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )
    return found.withColumnRenamed("key", key)


def original_text(output: Column, form: Column) -> Column:
    """The text from which `fill_in_middle` made an output of this form."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    in_order = F.when(form == "psm", F.array(parts[1], parts[3], parts[2])).otherwise(F.array(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(F.concat_ws("", in_order))
