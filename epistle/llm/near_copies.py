"""Near-duplicate documents by SimHash.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are linked, and linked documents form groups.  Fingerprints are cut into
more pieces than bits may differ, so any close pair agrees on some choice of
whole pieces: fingerprints meet only where such a choice is equal, and their
real distance is checked there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.llm.storage import stored
from epistle.operators.graph import connected_components

HASH_SEED = 42
LONG_RUN = 4096  # fingerprints that agree on a choice of pieces; more are split further


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half the word-shingle hashes.

    Letters A-Z are lowered and words end at ASCII white space.  A text shorter
    than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends[size - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):  # the unpacked bits of a very long text stay small
        part = hashes[at : at + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 4) -> DataFrame:
    """(doc_id, fp) for every row, fp as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fp"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _piece_masks(pieces: int, max_bits: int) -> list[int]:
    """Signed 64-bit masks, one for each choice of the pieces that `max_bits` changed bits must leave whole."""
    edges = [64 * i // pieces for i in range(pieces + 1)]
    whole = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(whole, pieces - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as index pairs) that connect the same fingerprints as all close pairs would.

    Each fingerprint leaves the open set when first reached, so a dense group
    of n gives n - 1 links and shrinks after its first few comparisons.
    """
    left, right = [], []
    rest, front = np.arange(1, len(prints)), [0]
    while len(rest):
        if not front:
            front, rest = [int(rest[0])], rest[1:]
            continue
        at = front.pop()
        near = np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits
        reached = rest[near]
        left.append(np.full(len(reached), at))
        right.append(reached)
        rest = rest[~near]
        front.extend(reached.tolist())
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def links_of_long_run(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links as `spanning_links` gives, for many different fingerprints that agree on their meeting key.

    The bits in which they differ are cut into two pieces more than bits may
    differ, so every close pair agrees on some two of them; only such are compared.
    """
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    pieces = np.array_split([b for b in range(64) if varying >> b & 1], max_bits + 2)
    left, right = [], []
    for chosen in combinations(pieces, 2):
        keys = prints & np.uint64(sum(1 << int(b) for piece in chosen for b in piece))
        order = np.argsort(keys, kind="stable")
        ends = [0, *(np.flatnonzero(np.diff(keys[order])) + 1).tolist(), len(order)]
        for a, b in zip(ends, ends[1:]):
            if b - a > 1:
                i, j = spanning_links(prints[order[a:b]], max_bits)
                left.append(order[a + i])
                right.append(order[a + j])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def _links_of_runs(choice, key, prints, nodes, max_bits):
    """Links within each run of equal (choice, key); the input is sorted by them."""
    new = np.flatnonzero((key[1:] != key[:-1]) | (choice[1:] != choice[:-1])) + 1
    starts, ends = np.concatenate([[0], new]), np.concatenate([new, [len(key)]])
    pairs = starts[ends - starts == 2]
    close = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
    u, v = [nodes[close]], [nodes[close + 1]]
    for a, b in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
        i, j = (links_of_long_run if b - a > LONG_RUN else spanning_links)(prints[a:b], max_bits)
        u.append(nodes[a + i])
        v.append(nodes[a + j])
    return np.concatenate(u), np.concatenate(v)


def close_links(nodes: DataFrame, max_bits: int, pieces: int) -> DataFrame:
    """(u, v) links that connect all `nodes` (node, fp) whose fingerprints differ in at most `max_bits` bits.

    Rows that agree on a choice of pieces are sorted side by side and read as a
    stream; a task holds one such run of 24-byte rows at a time.
    """
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in _piece_masks(pieces, max_bits)])
    dealt = nodes.select("node", "fp", F.posexplode(keys).alias("choice", "key"))
    dealt = dealt.repartition("choice", "key").sortWithinPartitions("choice", "key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []  # batches since the start of the last, still open run
        for batch in batches:
            now = [batch.column(n).to_numpy() for n in ("choice", "key", "fp", "node")]
            now[2] = now[2].view(np.uint64)
            if not len(now[0]):
                continue
            if held and (held[0][0][0], held[0][1][0]) == (now[0][-1], now[1][-1]):
                held.append(now)
                continue
            rows = [np.concatenate(c) for c in zip(*held, now)] if held else now
            closed = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            open_at = int(closed[-1]) + 1 if len(closed) else 0
            held = [[c[open_at:] for c in rows]]
            if open_at:
                yield links([c[:open_at] for c in rows])
        if held:
            yield links([np.concatenate(c) for c in zip(*held)])

    def links(rows):
        u, v = _links_of_runs(*rows, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

    return dealt.select("choice", "key", "fp", "node").mapInArrow(link, "u long, v long")


def near_copy_groups(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 4, max_bits: int = 4, pieces: int = 7
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    Documents are linked when their fingerprints differ in at most `max_bits`
    bits; component_id is the smallest doc_id reachable over links.  Null and
    blank texts have fingerprint zero and are linked like any other.  Rows that
    repeat a doc_id each get a result.

    `pieces` sets how selective the meeting keys are: with 7 pieces and 4 bits,
    keys hold 27 bits or more, so unrelated fingerprints rarely meet even among
    billions.  Equal fingerprints are one node, whatever their number.
    """
    prints = stored(fingerprints(docs, text, key, shingle_words), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null")
    nodes = stored(nodes, "fingerprint-nodes")
    groups = connected_components(close_links(nodes, max_bits, pieces)).select("node", "component")
    homes = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    homes = stored(homes, "fingerprint-groups")
    return prints.join(homes, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
