"""Language identification by character models.

One interpolated Kneser-Ney model per language, all kept in shared tables: the
polynomial codes of the seen character sequences, sorted, and beside each code
its log probability under every language.  A text goes to the language with the
lowest cross-entropy per character.  Texts that even the best language predicts
much worse than it predicts labelled texts of its own are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epistle.llm.storage import stored

UNKNOWN = "und"
ORDER = 5  # characters per sequence, the predicted one included
CHAR_BITS = 12  # code points above 4,095 share codes, so five characters fit into one long
SEGMENT = 1 << 18  # characters scored at once
APART = re.compile(r"[\s\d_!-/:-@\[-`{-¿‐-⁞]+")  # white space, digits and punctuation


def _padded(text: str) -> str:
    """Lower-cased letters with single spaces between words, after a full context of spaces."""
    return " " * (ORDER - 1) + APART.sub(" ", text.lower()).strip() + " "


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) & np.uint64((1 << CHAR_BITS) - 1)


def _sequences(codes: np.ndarray, n: int) -> np.ndarray:
    """Code of the n characters ending at each position from ORDER - 1 on."""
    out = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for back in range(n - 1, -1, -1):
        end = len(codes) - back
        out = out << np.uint64(CHAR_BITS) | codes[end - len(out) : end]
    return out


def _places(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each code in the sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return at, table[at] == codes


@dataclass
class CharacterModels:
    """Log probabilities by order (1 to ORDER): of seen sequences, and of backing off from seen contexts."""

    languages: list[str]
    seen: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_back_off: list[np.ndarray]
    floor: float
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    sharpness: float = 1.0

    @staticmethod
    def fit(counts: list[tuple[np.ndarray, np.ndarray]], languages: list[str]) -> CharacterModels:
        """counts: per language, the sorted codes of its ORDER-character sequences and how often each occurs."""
        shift, low = np.uint64(CHAR_BITS), lambda n: np.uint64((1 << CHAR_BITS * n) - 1)
        by_order = [counts]
        for n in range(ORDER - 1, 0, -1):  # below the top, a sequence counts once per different character before it
            by_order.insert(0, [np.unique(codes & low(n), return_counts=True) for codes, _ in by_order[0]])
        alphabet = len(np.unique(np.concatenate([codes for codes, _ in by_order[0]]))) + 1
        model = CharacterModels(languages, [], [], [], [], float(-np.log(alphabet)))
        shorter = np.full((1, len(languages)), 1 / alphabet)
        for n, tables in enumerate(by_order, 1):
            seen = np.unique(np.concatenate([codes for codes, _ in tables]))
            contexts = np.unique(seen >> shift)
            own, back = np.zeros((len(seen), len(languages))), np.ones((len(contexts), len(languages)))
            for k, (codes, times) in enumerate(tables):
                once, twice = np.sum(times == 1), np.sum(times == 2)
                discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)
                at = np.searchsorted(contexts, codes >> shift)
                total = np.bincount(at, times, len(contexts))
                kinds = np.bincount(at, minlength=len(contexts))
                own[np.searchsorted(seen, codes), k] = (times - discount) / total[at]
                back[total > 0, k] = discount * kinds[total > 0] / total[total > 0]
            lower = np.searchsorted(model.seen[-1], seen & low(n - 1)) if n > 1 else np.zeros(len(seen), int)
            shorter = own + back[np.searchsorted(contexts, seen >> shift)] * shorter[lower]
            model.seen.append(seen)
            model.log_p.append(np.log(shorter).astype(np.float32))
            model.contexts.append(contexts)
            model.log_back_off.append(np.log(back).astype(np.float32))
        return model

    def log_likelihoods(self, codes: np.ndarray) -> np.ndarray:
        """Of each character from ORDER - 1 on, under each language."""
        out = np.zeros((len(codes) - ORDER + 1, len(self.languages)), np.float32)
        open_at = np.arange(len(out))
        for n in range(ORDER, 0, -1):
            wanted = _sequences(codes, n)[open_at]
            at, found = _places(self.seen[n - 1], wanted)
            out[open_at[found]] += self.log_p[n - 1][at[found]]
            open_at, wanted = open_at[~found], wanted[~found]
            at, found = _places(self.contexts[n - 1], wanted >> np.uint64(CHAR_BITS))
            out[open_at[found]] += self.log_back_off[n - 1][at[found]]
        out[open_at] += self.floor
        return out

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the characters counted."""
        total, length = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        held, owners, size = [], [], 0

        def score() -> None:
            codes = _codes("".join(held))
            scores = self.log_likelihoods(codes)
            starts = np.cumsum([0, *map(len, held)])[:-1]
            for i, start, part in zip(owners, starts.tolist(), held):
                total[i] -= scores[start : start + len(part) - ORDER + 1].sum(axis=0, dtype=np.float64)
                length[i] += len(part) - ORDER + 1

        for i, text in enumerate(texts):
            padded = _padded(text)
            for at in range(0, len(padded) - ORDER + 1, SEGMENT):  # parts overlap by one context
                held.append(padded[at : at + SEGMENT + ORDER - 1])
                owners.append(i)
                size += len(held[-1])
                if size >= SEGMENT:
                    score()
                    held, owners, size = [], [], 0
        if held:
            score()
        return total / np.maximum(length, 1)[:, None], length

    def calibrate(self, texts: list[str], labels: list[str], kept: float, margin: float) -> None:
        """Set the rejection bounds and the sharpness of scores from labelled texts that `fit` has not seen."""
        entropy, length = self.cross_entropies(texts)
        truth = np.array([self.languages.index(x) for x in labels], int)
        own = entropy[np.arange(len(truth)), truth]
        self.centre, self.spread = np.full(len(self.languages), np.inf), np.zeros(len(self.languages))
        for k in set(truth.tolist()):
            mine = truth == k
            self.centre[k] = np.median(own[mine])
            # Short texts vary more: their distance from the centre shrinks with the root of their length.
            self.spread[k] = margin * np.quantile(np.abs(own[mine] - self.centre[k]) * self._steady(length[mine]), kept)
        losses = {}
        for sharpness in (0.25, 0.5, 1, 2, 4, 8, 16):
            p = self.probabilities(entropy, length, sharpness)[np.arange(len(truth)), truth]
            losses[sharpness] = -np.log(np.maximum(p, 1e-9)).mean() if len(p) else 0
        self.sharpness = min(losses, key=losses.get)

    @staticmethod
    def _steady(length: np.ndarray) -> np.ndarray:
        return np.sqrt(length / (length + 200.0))

    @staticmethod
    def probabilities(entropy: np.ndarray, length: np.ndarray, sharpness: float) -> np.ndarray:
        scaled = -sharpness * np.sqrt(length)[:, None] * (entropy - entropy.min(axis=1, keepdims=True))
        return np.exp(scaled) / np.exp(scaled).sum(axis=1, keepdims=True)

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best language (index), its probability, its cross-entropy, and whether the text is rejected."""
        entropy, length = self.cross_entropies(texts)
        best, rows = entropy.argmin(axis=1), np.arange(len(texts))
        lowest = entropy[rows, best]
        far = (lowest - self.centre[best]) * self._steady(length) > self.spread[best]
        return best, self.probabilities(entropy, length, self.sharpness)[rows, best], lowest, far


def train(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    rows_per_language: int = 1000,
    kept: float = 0.99,
    margin: float = 4.0,
) -> CharacterModels | None:
    """Character models from about `rows_per_language` rows of each label, drawn evenly over all rows.

    A fifth of the drawn rows only calibrates: a language rejects what lies
    `margin` times further from its centre than the share `kept` of them.
    Rows without a label or a letter teach nothing; without any others there is no model.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    shares = {k: min(1.0, rows_per_language / n) for k, n in sizes.items()}
    drawn = stored(rows.sampleBy("lang", shares, seed=11), "language-sample")
    spare = F.pmod(F.xxhash64("text"), F.lit(5)) == 0

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                codes, times = np.unique(_sequences(_codes(_padded(body.as_py())), ORDER), return_counts=True)
                columns = [pa.array([name] * len(codes)), pa.array(codes.view(np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "code", "n"])

    counted = drawn.where(~spare).mapInArrow(tally, "lang string, code long, n long")
    table = counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))
    table = table.toPandas().sort_values("code")
    languages = sorted(table["lang"].unique())
    if not languages:  # so few rows that all would have been spared
        return None
    parts = [table[table["lang"] == x] for x in languages]
    model = CharacterModels.fit([(p["code"].to_numpy().view(np.uint64), p["n"].to_numpy()) for p in parts], languages)
    checks = drawn.where(spare & F.col("lang").isin(languages)).toPandas()
    if set(checks["lang"]) != set(languages):
        checks = drawn.where(F.col("lang").isin(languages)).toPandas()
    model.calibrate(checks["text"].tolist(), checks["lang"].tolist(), kept, margin)
    return model


def identify(docs: DataFrame, model: CharacterModels | None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, lang_pred, score, cross_entropy, rejected) for the whole text of every row.

    A null text, a text without letters, and any text when there is no model get
    language `und`, score 0, no cross-entropy, and count as rejected.  Of equally
    likely languages the first by name wins.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            texts = [t.as_py() for t in batch.column(1)]
            known = [i for i, t in enumerate(texts) if models and t and any(map(str.isalpha, t))]
            names = [UNKNOWN] * len(texts)
            score, entropy, rejected = [0.0] * len(texts), [None] * len(texts), [True] * len(texts)
            if known:
                found = (x.tolist() for x in models.predict([texts[i] for i in known]))
                for i, best, p, lowest, far in zip(known, *found):
                    names[i], score[i], entropy[i], rejected[i] = models.languages[best], p, lowest, far
            found = [pa.array(names), pa.array(score), pa.array(entropy, pa.float64()), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], out.names)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    out = T.StructType([rows.schema["key"]])  # any type of key, also a whole row
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("cross_entropy", "double"), ("rejected", "boolean")):
        out = out.add(name, kind)
    return rows.mapInArrow(run, out).withColumnRenamed("key", key)
