"""Removal of long byte strings that occur more than once.

Every suffix that starts a repeated string of `span` bytes would sit beside an
equal one in a suffix array sorted to that depth.  The sort goes digit by
digit, most significant first, and only where it can still find equals:

1. Suffixes are bundled.  Each window of `span` bytes has one smallest gram;
   consecutive windows with the same gram form one row.  Equal windows always
   have equal grams, so the gram is the first digit.
2. Rows are sorted by gram, then by the hash of all bytes that their windows
   cover.  Rows equal in both are repeated whole; rows alone with their gram are unique.
3. The few others - edges of repeated passages - are sorted again by longer
   grams, which gather fewer windows, and at last by whole windows.

Before each sort, a task settles what its own rows already show and sends on one
row for each gram.  A passage that stands in a third of all texts therefore adds
a few rows from each task, not one from each text, and a sorted run is read as a stream.

No decision depends on sampling: the result is that of sorting every suffix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.llm.storage import stored

POSITION_BITS = 21
SEGMENT = 1 << 20  # windows bundled at once; longer texts are read in overlapping segments
HELD_ROWS = 400_000  # bundles that a task compares among themselves before it sends them on
ROW = "gram long, whole long, doc long, low long, high long"  # window starts low to high, both included
PLACE = "doc long, low long, high long, equal boolean"


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random odd number per byte value, and powers of an odd base and of its inverse modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    values = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    powers = [np.full(SEGMENT + 4096, b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
        np.cumprod(p, out=p)
    return values, *powers


def _hashes(text: np.ndarray):
    """A function (starts, ends) -> 64-bit hashes of these stretches of the text."""
    values, up, down = _tables()
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(values[text] * up[: len(text)], out=sums[1:])

    def of(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (sums[ends] - sums[starts]) * down[starts]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))

    return of


def bundles(text: np.ndarray, span: int, gram: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(gram hash, hash of all covered bytes, first start, last start) of each bundle of the wanted windows."""
    of, n, width = _hashes(text), len(text) - gram + 1, span - gram + 1
    grams = of(np.arange(n), np.arange(n) + gram)
    # The smallest gram of each window, the first of equals: minima from block starts and to block ends.
    marked = grams >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS) | np.arange(n, dtype=np.uint64)
    blocks = np.append(marked, np.full(-n % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    windows = len(text) - span + 1
    least = np.minimum(ahead[:windows], behind[width - 1 : width - 1 + windows])
    at = (least & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    wanted = np.ones(windows, bool) if wanted is None else wanted
    low = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (wanted[1:] != wanted[:-1])))
    high = np.append(low[1:], windows) - 1
    low, high = low[wanted[low]], high[wanted[low]]
    return grams[at[low]], of(low, high + span), low, high


def merged(doc: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of window starts, given in order, with those that continue each other made one."""
    new = np.append(True, (doc[1:] != doc[:-1]) | (low[1:] != high[:-1] + 1))[: len(doc)]
    return doc[new], low[new], high[np.append(new[1:], True)[: len(doc)]]


def settled_alone(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What rows (gram, whole, ...) show by themselves, as three masks.

    The first marks one row of each gram, to be compared with those of other
    tasks; the second, rows that equal another; the third, one row of each form
    of a gram that has several.
    """
    order = np.lexsort((rows[1], rows[0]))
    gram, whole = rows[0, order], rows[1, order]
    new_gram = np.append(True, gram[1:] != gram[:-1])
    new_form = new_gram | np.append(True, whole[1:] != whole[:-1])
    which = np.cumsum(new_gram) - 1
    several = np.bincount(which, new_form)[which] > 1
    masks = np.zeros((3, len(order)), bool)
    masks[:, order] = new_gram, ~(new_form & np.append(new_form[1:], True)), new_form & several
    return tuple(masks)


def dealt(parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows for the sort, after a look at many at a time.

    Rows already settled have no gram; their `whole` is 1 if they are repeated and 0 if they are open.
    """

    def sent(rows: np.ndarray) -> pa.RecordBatch:
        speaks, equal, is_open = settled_alone(rows)
        places = [rows[2:, speaks], np.stack(merged(*rows[2:, equal])), rows[2:, is_open]]
        done = places[1].shape[1] + places[2].shape[1]
        gram = pa.concat_arrays([pa.array(rows[0, speaks]), pa.nulls(done, pa.int64())])
        whole = np.concatenate([rows[1, speaks], np.arange(done) < places[1].shape[1]])
        return pa.RecordBatch.from_arrays([gram, *map(pa.array, [whole, *np.hstack(places)])], "gram whole doc low high".split())

    held, size = [], 0
    for rows in parts:
        held.append(rows)
        size += rows.shape[1]
        if size >= HELD_ROWS:
            yield sent(np.hstack(held))
            held, size = [], 0
    if size:
        yield sent(np.hstack(held))


def equal_and_open(parts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, bool]]:
    """Sorts out a stream of rows (gram, whole, ...), given as columns of matrices and sorted by the first two.

    Yields (rows, True) for rows that equal a neighbour, and (rows, False) for
    one row of each form of a gram that has several.  It remembers two rows, however long a run is.
    """
    last = first = None
    twin, new_gram, sent = False, True, False
    for rows in parts:
        if last is not None:
            rows = np.column_stack([last, rows])
        if not rows.shape[1]:
            continue
        same_gram = rows[0, 1:] == rows[0, :-1]
        same = same_gram & (rows[1, 1:] == rows[1, :-1])
        like_previous = np.append(twin, same)
        starts_gram = np.append(new_gram, ~same_gram)
        decided = rows[:, :-1]
        yield decided[:, like_previous[:-1] | same], True

        another = ~like_previous[:-1] & ~starts_gram[:-1]  # a further form of the same gram
        home = np.maximum.accumulate(np.where(starts_gram[:-1], np.arange(len(same)), -1)) if len(same) else np.empty(0, int)
        homes = np.unique(home[another])
        if len(homes) and homes[0] == -1:
            if not sent:
                yield first, False
            sent, homes = True, homes[1:]
        yield decided[:, np.sort(np.append(homes, np.flatnonzero(another))).astype(int)], False
        if len(home) and home[-1] >= 0:
            first, sent = decided[:, home[-1] : home[-1] + 1], bool(len(homes) and homes[-1] == home[-1])
        last, twin, new_gram = rows[:, -1:], bool(like_previous[-1]), bool(starts_gram[-1])
    if last is not None:
        if twin:
            yield last, True
        elif not new_gram:
            yield last, False
            if not sent:
                yield first, False


def sorted_out(rows: DataFrame) -> DataFrame:
    """(doc, low, high, equal) of the rows that `dealt` gives: repeated ones (equal) and open ones."""

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(places: np.ndarray, equal: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(equal)], ["doc", "low", "high", "equal"])

        rest: list[pa.RecordBatch] = []
        for batch in batches:  # rows without a gram come first
            done = batch.column(0).null_count
            if done:
                whole, *places = (c.to_numpy() for c in batch.slice(0, done).columns[1:])
                yield found(np.stack(places), whole == 1)
            if done < len(batch):
                rest = [batch.slice(done)]
                break
        speaking = (np.stack([c.to_numpy() for c in b.columns]) for b in chain(rest, batches) if len(b))
        for some, equal in equal_and_open(speaking):
            yield found(some[2:], np.full(some.shape[1], equal))

    place = F.coalesce("gram", F.xxhash64("doc", "low"))
    return rows.repartition(place).sortWithinPartitions("gram", "whole").mapInArrow(settled, PLACE)


def without_repeats(text: bytes, covered: list[list[int]]) -> tuple[bytes, int]:
    """The bytes outside all covered stretches, and how many separate stretches are gone."""
    kept, at, gone = [], 0, 0
    end = -1
    for low, high in sorted(covered):
        if low > end:
            kept.append(text[at:low])
            gone += 1
        end = at = max(end, high)
    return b"".join([*kept, text[at:]]), gone


def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, size, packed) of (doc, text): texts are most of what the joins move."""
    for batch in batches:
        packed = [pa.compress(text.as_buffer(), codec="zstd", asbytes=True) for text in batch.column(1)]
        sizes = pa.compute.binary_length(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(packed, pa.binary())], ["doc", "size", "packed"])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """(doc, text, window starts low and high) of rows (doc, size, packed, places)."""
    for batch in batches:
        for doc, size, packed, places in zip(*batch.columns):
            text = pa.decompress(packed.as_buffer(), size.as_py(), codec="zstd", asbytes=True) if size.as_py() else b""
            found = [places.values.field(i).to_numpy() for i in (0, 1)] if places.is_valid else np.empty((2, 0), int)
            yield doc.as_py(), text, np.stack(found)


def bundle_rows(doc: int, text: bytes, span: int, gram: int, places: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Rows (gram, whole, doc, low, high) for the windows at the given places, or for all."""
    whole = np.frombuffer(text, np.uint8)
    for at in range(0, len(whole) - span + 1, SEGMENT):
        part, wanted = whole[at : at + SEGMENT + span - 1], None
        if places is not None:
            windows = len(part) - span + 1
            low, end = np.clip(places + [[0], [1]] - at, 0, windows)
            wanted = np.cumsum(np.bincount(low, minlength=windows + 1) - np.bincount(end, minlength=windows + 1))[:windows] > 0
        grams, wholes, low, high = bundles(part, span, gram, wanted)
        yield np.stack([grams.view(np.int64), wholes.view(np.int64), np.full(len(low), doc), low + at, high + at])


def remove_repeated_bytes(docs: DataFrame, text: str = "text", key: str = "doc_id", span: int = 200, gram: int = 64) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept, kept_sha256) for every row.

    A byte is removed if any string of `span` bytes around it also starts
    elsewhere in the column, be it in the same text; matches never cross texts.
    `kept` holds the other bytes in order, which may cut a character in two;
    n_spans counts the separate stretches removed.  A null text counts as
    empty.  A key stands for one text: a row that repeats it is a copy.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.encode(F.coalesce(F.col(text), F.lit("")), "utf-8").alias("text"))
    long_ones = texts.where(F.octet_length("text") >= span)

    def beside(rows: DataFrame, places: DataFrame, how: str) -> DataFrame:
        """Texts, compressed, with their places."""
        places = places.groupBy("doc").agg(F.collect_set(F.struct("low", "high")).alias("places"))
        packed = rows.mapInArrow(compressed, "doc long, size int, packed binary")
        return packed.join(places.hint("shuffle_hash"), "doc", how).select("doc", "size", "packed", "places")

    def all_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bodies = ((doc.as_py(), body.as_buffer()) for batch in batches for doc, body in zip(*batch.columns))
        return dealt(rows for doc, body in bodies for rows in bundle_rows(doc, body, span, gram))

    found = stored(sorted_out(long_ones.mapInArrow(all_windows, ROW)), "repeated-bytes")
    repeated = found.where("equal")
    for longer in (span - span // 12, span):

        def open_windows(batches: Iterator[pa.RecordBatch], longer: int = longer) -> Iterator[pa.RecordBatch]:
            return dealt(rows for doc, body, places in unpacked(batches) for rows in bundle_rows(doc, body, span, longer, places))

        edges = beside(long_ones, found.where("not equal"), "inner")
        found = stored(sorted_out(edges.mapInArrow(open_windows, ROW)), "repeated-bytes")
        repeated = repeated.unionByName(found.where("equal"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(unpacked(batches), 500):
            rows = []
            for doc, body, places in some:
                kept, gone = without_repeats(body, (places + [[0], [span]]).T.tolist())
                rows.append((doc, len(body), len(body) - len(kept), gone, kept, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names)

    names = ["doc", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
    kinds = [*[pa.int64()] * 4, pa.binary(), pa.string()]
    result = "doc long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return beside(texts, repeated, "left").mapInArrow(cleaned, result).withColumnRenamed("doc", key)
