import hashlib
import re

import numpy as np
import pytest

from epistle.llm.fill_in_middle import WaveletMatrix, fill_in_middle, original_text

UNITS = {"line": r"[^\n]*\n|[^\n]+", "word": r"[^\s]*\s|[^\s]+"}


def test_ranks_count_symbols():
    symbols = np.random.default_rng(2).integers(0, 8, 1000).astype(np.uint8)
    matrix = WaveletMatrix(symbols, bits=3)
    for symbol in range(8):
        assert (matrix.rank(symbol, np.arange(1001)) == np.concatenate([[0], np.cumsum(symbols == symbol)])).all()


def plain_example(doc_id, text, unit, percent):
    """The same by regular expression, one text at a time."""
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, percent", [("line", 100), ("word", 60)])
def test_equals_plain_cuts_and_gives_every_text_back(spark, unit, percent):
    texts = [None, "", "\n", "one", "one\n", "\n\n\n", "a\r\nb\r\nc", "Äß €\n𝄞 x\n\nlast", "with <P> inside\nx", "a<\nP>\nb", "tab\tand  two\n"]
    texts += [f"line {i}\n" * (i % 7) + "é" * (i % 3) for i in range(200)]
    texts.append("x y\n" * 5_000_000)  # longer than one slice
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, form string").repartition(3)
    found = fill_in_middle(table, unit=unit, percent=percent)
    found = found.withColumn("restored", original_text(found.output, found.form))
    got = sorted(found.collect(), key=lambda r: r.doc_id)
    assert len(got) == len(texts) + 1
    for r in got:
        assert tuple(r)[1:6] == plain_example(r.doc_id, texts[r.doc_id], unit, percent)
        assert r.restored == (texts[r.doc_id] or "")
    assert fill_in_middle(table.limit(0)).count() == 0
