"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the vocabulary pieces whose log scores add up to the most
(Viterbi), found by walking a double-array trie.  Characters outside the
vocabulary become byte pieces.  Decoding joins the pieces, turns byte pieces
back into characters and space markers into spaces.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.llm.pieces import MARKER, spaced_parts

UNKNOWN_PENALTY = 10.0  # below the least likely piece, for a character that no piece covers
CACHE_ENTRIES = 800_000  # per worker process


@dataclass
class Vocabulary:
    """pieces and log scores by id; a score of None keeps a piece out of encoding."""

    pieces: list[str]
    scores: list[float | None]
    bytes_at: int | None  # id of the piece for byte 0; the other 255 follow
    unknown: int = 0

    @staticmethod
    def read(model_path: str) -> Vocabulary:
        """The pieces of a SentencePiece model file.

        A file of merge ranks instead of log probabilities (scores 0, -1, -2, ...)
        gets them from Zipf's law: the piece of rank r is 1 / (r + 1) as likely as the first.
        """
        t = sentencepiece.SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        ids = range(t.get_piece_size())
        pieces, raw = [t.id_to_piece(i) for i in ids], np.array([t.get_score(i) for i in ids])
        usable = np.array([not (t.is_control(i) or t.is_unknown(i) or t.is_byte(i) or t.is_unused(i)) for i in ids])
        whole = usable & (raw <= -1e8)  # pieces the user has set to be always taken
        plain = usable & ~whole
        if np.all(raw[plain] == np.round(raw[plain])):
            ranks = -raw[plain] + 1
            raw[plain] = -np.log(ranks) - np.log(np.sum(1 / ranks))
        top = raw[plain].max(initial=0.0) if plain.any() else 0.0
        for i in np.flatnonzero(whole).tolist():
            raw[i] = len(pieces[i]) * top - 0.1
        single = [i for i in ids if t.is_byte(i)]
        scores = [float(s) if u else None for s, u in zip(raw.tolist(), usable.tolist())]
        return Vocabulary(pieces, scores, single[0] if len(single) == 256 else None, t.unk_id())


@dataclass
class Trie:
    """Double array over UTF-8 bytes: byte c leads from state s to base[s] + c if check there is s."""

    base: array = field(default_factory=lambda: array("i", [0] * 512))
    check: array = field(default_factory=lambda: array("i", [-1] * 512))
    piece: array = field(default_factory=lambda: array("i", [-1] * 512))

    @staticmethod
    def of(words: dict[bytes, int]) -> Trie:
        tree: dict = {}
        for word, i in words.items():
            node = tree
            for c in word:
                node = node.setdefault(c, {})
            node[None] = i
        out, free, wide = Trie(), 257, 257  # no free place before free; none for several labels sought before wide
        out.check[0] = 0
        todo = [(0, tree)]
        while todo:
            state, node = todo.pop()
            out.piece[state] = node.pop(None, -1)
            if not node:
                continue
            labels = sorted(node)
            while out.check[free] != -1:
                free += 1
                out._reach(free + 512)
            at = (free if len(labels) == 1 else max(free, wide)) - labels[0]
            while any(out.check[at + c] != -1 for c in labels):
                at += 1
                out._reach(at + 512)
            if len(labels) > 1:
                wide = at + labels[0]
            out.base[state] = at
            for c in labels:
                out.check[at + c] = state
                todo.append((at + c, node[c]))
        return out

    def _reach(self, size: int) -> None:
        if len(self.base) <= size:
            more = size
            self.base.extend([0] * more)
            self.check.extend([-1] * more)
            self.piece.extend([-1] * more)


class Codec:
    """Encodes and decodes whole texts; remembers the pieces of short parts."""

    def __init__(self, vocabulary: Vocabulary, trie: Trie | None = None):
        self.vocabulary = vocabulary
        trie = trie or self.trie_of(vocabulary)
        self.steps = trie.base, trie.check, trie.piece
        self.least = min((s for s in vocabulary.scores if s is not None), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, bytes] = {}
        self.longest = max((len(p.encode()) for p in vocabulary.pieces), default=0)
        first = vocabulary.bytes_at
        self.spelled = [p.replace(MARKER, " ").encode() for p in vocabulary.pieces]
        for b in range(256 if first is not None else 0):
            self.spelled[first + b] = bytes([b])

    @staticmethod
    def trie_of(vocabulary: Vocabulary) -> Trie:
        return Trie.of({p.encode(): i for i, p in enumerate(vocabulary.pieces) if vocabulary.scores[i] is not None and p})

    def _spell(self, raw: bytes) -> list[int]:
        first = self.vocabulary.bytes_at
        return [self.vocabulary.unknown] if first is None else [first + b for b in raw]

    def best_pieces(self, text: str) -> array[int]:
        """Ids of the best-scoring cut of a text whose spaces are written as markers; 16 bytes of memory per byte."""
        raw, scores = text.encode(), self.vocabulary.scores
        (base, check, piece), n = self.steps, len(raw)
        best, starts, pieces = array("d", [-1e300]) * (n + 1), array("i", [0]) * (n + 1), array("i", [-1]) * (n + 1)
        best[0], at = 0.0, 0
        while at < n:
            lead = raw[at]
            after = at + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            here, state, end, covered = best[at], 0, at, False
            for c in raw[at : at + self.longest]:
                step = base[state] + c
                if check[step] != state:
                    break
                state = step
                end += 1
                found = piece[state]
                if found >= 0:
                    if end == after:
                        covered = True
                    score = here + scores[found]
                    if score > best[end]:
                        best[end], starts[end], pieces[end] = score, at, found
            if not covered and here + self.least > best[after]:
                best[after], starts[after], pieces[after] = here + self.least, at, -1
            at = after
        ids = array("i")
        while n:
            at, found = starts[n], pieces[n]
            ids.extend([found] if found >= 0 else reversed(self._spell(raw[at:n])))
            n = at
        ids.reverse()
        return ids

    def best_pieces_of_many(self, texts: list[str]) -> list[list[int]]:
        """`best_pieces` of each of many short texts, all walking the trie at once, one byte column after another."""
        raws = [t.encode() for t in texts]
        sizes = np.array([len(r) for r in raws])
        n, width = len(raws), int(sizes.max())
        raw = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in raws), np.uint8).reshape(n, width)
        base, check, piece = (np.frombuffer(x, np.int32) for x in self.steps)
        scores = np.array([-np.inf if s is None else s for s in self.vocabulary.scores] + [-np.inf])
        best, back = np.full((n, width + 4), -np.inf), np.zeros((2, n, width + 4), np.int32)
        best[:, 0] = 0
        for at in range(width):
            lead = raw[:, at]
            rows = np.flatnonzero((sizes > at) & (lead & 0xC0 != 0x80))
            after = at + 1 + (lead >= 0xC0).astype(int) + (lead >= 0xE0) + (lead >= 0xF0)
            bare = np.zeros(n, bool)
            bare[rows] = True
            state = np.zeros(len(rows), np.int32)
            for end in range(at + 1, min(at + self.longest, width) + 1):
                step = base[state] + raw[rows, end - 1]
                on = (check[step] == state) & (sizes[rows] >= end)
                rows, state = rows[on], step[on]
                if not len(rows):
                    break
                found = piece[state]
                bare[rows[(found >= 0) & (after[rows] == end)]] = False
                score = best[rows, at] + scores[found]
                better = score > best[rows, end]
                to = rows[better]
                best[to, end], back[0, to, end], back[1, to, end] = score[better], at, found[better]
            rows = np.flatnonzero(bare)
            to, score = after[rows], best[rows, at] + self.least
            better = score > best[rows, to]
            rows, to = rows[better], to[better]
            best[rows, to], back[0, rows, to], back[1, rows, to] = score[better], at, -1
        out = []
        for one, end, starts, pieces in zip(raws, sizes.tolist(), back[0].tolist(), back[1].tolist()):
            ids: list[int] = []
            while end:
                at, found = starts[end], pieces[end]
                ids.extend([found] if found >= 0 else reversed(self._spell(one[at:end])))
                end = at
            out.append(ids[::-1])
        return out

    def learn(self, parts: set[str]) -> None:
        """Encode the short ones of new parts together and remember them."""
        new = sorted((p for p in parts if len(p) <= 32 and MARKER not in p and p not in self.known), key=len)
        if len(self.known) + len(new) > CACHE_ENTRIES:
            self.known.clear()
            new = sorted((p for p in parts if len(p) <= 32 and MARKER not in p), key=len)
        for i in range(0, len(new), 4000):
            some = new[i : i + 4000]
            for part, ids in zip(some, self.best_pieces_of_many([p.replace(" ", MARKER) for p in some])):
                self.known[part] = array("i", ids).tobytes()

    def _encode_part(self, part: str) -> bytes:
        ids = array("i")
        for i, stretch in enumerate(part.split(MARKER)):  # a marker in the text itself is no space
            if i:
                ids.extend(self._spell(MARKER.encode()))
            ids.extend(self.best_pieces(stretch.replace(" ", MARKER)))
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        """Piece ids of the whole text as packed 32-bit integers."""
        return self.encode_all([text or ""])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """`encode` of each text; new words of all texts are looked up together."""
        cut = [spaced_parts(t) for t in texts]
        self.learn(set(chain.from_iterable(cut)).difference(self.known))
        known, encode = self.known, self._encode_part
        return [b"".join([known.get(part) or encode(part) for part in parts]) for parts in cut]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.spelled.__getitem__, memoryview(ids).cast("i"))).decode("utf-8", "replace")[1:]


_codecs: dict[str, Codec] = {}  # of this worker process, by broadcast


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, piece_ids, n_pieces, restored) for the whole text of every row.

    `restored` tells whether decoding the ids gives the text back, which holds
    for every text if the vocabulary has byte pieces.  A null text is encoded as
    the empty one: no pieces.  Repeated rows each get a result; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, Codec.trie_of(vocabulary)))
    name = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _codecs:
            _codecs.clear()
            _codecs[name] = Codec(*shared.value)
        codec = _codecs[name]
        for batch in batches:
            for at in range(0, len(batch), 1000):  # ids take more room than texts
                keys, texts = (c.slice(at, 1000) for c in batch.columns)
                bodies = [t.as_py() or "" for t in texts]
                packed = codec.encode_all(bodies)
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                same = [codec.decode(p) == t for p, t in zip(packed, bodies)]
                yield pa.RecordBatch.from_arrays(
                    [keys, ids, pa.array(np.diff(ends), pa.int64()), pa.array(same)],
                    ["key", "piece_ids", "n_pieces", "restored"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    out = f"key {kind}, piece_ids array<int>, n_pieces long, restored boolean"
    return rows.mapInArrow(run, out).withColumnRenamed("key", key)
