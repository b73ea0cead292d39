import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from epistle.llm.repeated_bytes import equal_and_open, remove_repeated_bytes, settled_alone


def expected(text, times, span):
    gone = np.zeros(len(text) + 1, bool)
    for i in range(len(text) - span + 1):
        if times[text[i : i + span]] > 1:
            gone[i : i + span] = True
    kept = bytes(b for b, g in zip(text, gone) if not g)
    return len(text), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("span, gram", [(20, 8), (200, 64)])
def test_equals_counting_every_window(spark, span, gram):
    rng = random.Random(span)
    word = lambda: "".join(rng.choices("abcdé ", k=rng.randint(2, 9)))
    passages = ["".join(word() for _ in range(rng.randint(1, span // 3))) for _ in range(12)]
    texts = [None, "", "short", "x" * (3 * span), "x" * (span - 1), "ab" * span]
    texts += ["".join(rng.choice(passages) if rng.random() < 0.3 else word() for _ in range(rng.randint(1, 60))) for _ in range(120)]
    texts += [texts[20], texts[21] + "!", "." + texts[22]]
    raw = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + span] for t in raw for i in range(len(t) - span + 1))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, doc string")
    rows = remove_repeated_bytes(docs, span=span, gram=gram).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}
    assert len(rows) == len(texts) and got == {i: expected(t, times, span) for i, t in enumerate(raw)}


def test_stream_of_sorted_rows_gives_the_same_in_any_cut():
    rng = np.random.default_rng(2)
    for _ in range(200):
        rows = np.vstack([np.sort(rng.integers(0, 60, 40)) // 6, np.zeros(40, int), np.arange(40)])
        for g in range(10):
            at = rows[0] == g
            rows[1, at] = np.sort(rng.integers(0, 3, at.sum()))
        forms = {g: set(rows[1, rows[0] == g].tolist()) for g in range(10)}
        times = Counter(zip(*rows[:2].tolist()))
        cuts = np.sort(rng.integers(0, 41, 6))
        equal, single = [], []
        for found, is_equal in equal_and_open(iter(np.split(rows, cuts, axis=1))):
            (equal if is_equal else single).extend(map(tuple, found.T.tolist()))
        assert sorted(equal) == [r for r in map(tuple, rows.T.tolist()) if times[r[:2]] > 1]
        assert sorted(r[:2] for r in single) == sorted((g, c) for g in forms for c in forms[g] if len(forms[g]) > 1)


def test_a_task_sends_on_one_row_for_each_gram():
    rows = np.random.default_rng(3).integers(0, 4, (2, 12))
    rows = np.hstack([rows, [[7] * 1000 + [8], [1] * 1000 + [1]]])
    forms, times = {}, Counter(zip(*rows.tolist()))
    for g, w in times:
        forms.setdefault(g, set()).add(w)
    speaks, equal, is_open = settled_alone(rows)
    assert sorted(rows[0, speaks]) == sorted(forms)
    assert equal.tolist() == [times[r] > 1 for r in zip(*rows.tolist())]
    assert sorted(zip(*rows[:, is_open].tolist())) == sorted(r for r in times if len(forms[r[0]]) > 1)


def test_no_rows(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
