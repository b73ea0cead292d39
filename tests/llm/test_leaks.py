import random
from collections import Counter

from epistle.llm.leaks import benchmark_leaks, block_pairs


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def best_similarity(text, item):
    own, asked = shingles(text), Counter(shingles(item))
    best, n = 0.0, sum(asked.values())
    for i in range(len(own) if n else 0):
        window = Counter(own[i : i + n])
        best = max(best, sum((window & asked).values()) / sum((window | asked).values()))
    return best


def test_equals_comparing_every_window(spark):
    rng = random.Random(6)
    draw = lambda n: rng.choices([f"w{i}" for i in range(400)], k=n)  # made-up words
    items = [" ".join(draw(n)) for n in (12, 30, 30, 60, 3)] + [None, "", "tick tock " * 15]
    texts = [None, "", " ".join(draw(3000)), "tick tock " * 9, "tick tock " * 40, items[4].upper()]
    for item in items[:4]:
        for changes in (0, 1, 2, 4):
            words = item.split()
            for i in rng.sample(range(len(words)), changes):
                words[i] = "other"
            texts.append(", ".join(draw(40) + words + draw(40)))
        texts += [item, item[: len(item) // 2]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    asked = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    rows = benchmark_leaks(docs, asked).collect()
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in rows}
    every = {(d, i): round(best_similarity(t, x), 9) for d, t in enumerate(texts) for i, x in enumerate(items)}
    assert len(rows) == len(got) and got == {k: v for k, v in every.items() if v >= 0.8}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert benchmark_leaks(none, items).count() == 0
    assert benchmark_leaks(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_windows_meet_only_their_own_item(spark):
    windows = spark.createDataFrame([(d, 0, d % 5, d * 7) for d in range(50)], "doc_id long, start int, item long, bits long")
    asked = spark.createDataFrame([(i, 0) for i in range(5)], "item long, asked_bits long")
    pairs = block_pairs(windows, asked, radius=3).select("doc_id", "item").distinct().collect()
    assert sorted((r.doc_id, r.item) for r in pairs) == [(d, d % 5) for d in range(50)]
