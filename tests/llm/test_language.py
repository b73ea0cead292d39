import random

import numpy as np
import pytest

from epistle.llm.language import CHAR_BITS, ORDER, CharacterModels, _codes, _padded, _sequences, identify, train

WORDS = {
    "en": "the and of to in that it was for on are with as his they be at one have this from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "el": "και το να του η της με που την από για στο είναι τα ο σε οι δεν θα τον".split(),
}


def sentences(lang, n, seed):  # made-up texts of frequent words
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS[lang], k=rng.randint(5, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(t, lang) for lang in WORDS for t in sentences(lang, 60, 1)] + [(None, "en"), ("12 !", "de"), ("hm", None)]
    return train(spark.createDataFrame(rows, "text string, lang string"))


def test_probabilities_of_a_context_add_up_to_one():
    texts = ["abracadabra", "banana band"]
    counts = [np.unique(_sequences(_codes(_padded(t)), ORDER), return_counts=True) for t in texts]
    model = CharacterModels.fit(counts, ["x", "y"])
    letters = [int(c) for c in model.seen[0]]
    context = int(_sequences(_codes(_padded("xxabr")), ORDER - 1)[-2])
    total = np.exp([model.log_likelihoods(np.array([*(context >> CHAR_BITS * k & 0xFFF for k in range(ORDER - 2, -1, -1)), c], np.uint64))[0] for c in letters]).sum(axis=0)
    assert np.all(total <= 1 + 1e-5) and np.all(total > 0.8)  # the rest is left to unseen characters


def test_held_out_texts(spark, model):
    rows = [(i, t, lang) for i, (t, lang) in enumerate((t, lang) for lang in WORDS for t in sentences(lang, 40, 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    found = {r.doc_id: r for r in identify(docs.drop("lang"), model).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected and 0 <= found[i].score <= 1 for i, _, lang in rows)


def test_odd_texts(spark, model):
    long = " ".join(WORDS["de"]) * 20_000
    texts = [None, "", "½ ² ① Ⅷ 12 -- !", "xq zzkw vvqj pfx qqq jjx wzx kkq " * 9, long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r for r in sorted(identify(docs, model).collect())]
    assert [r.lang_pred for r in found[:3]] == ["und"] * 3 and [r.score for r in found[:3]] == [0.0] * 3
    assert [r.rejected for r in found] == [True] * 4 + [False] and found[4].lang_pred == "de"


def test_repeated_rows_and_ties(spark):
    # Two languages taught by the same made-up texts: every text is as likely in both.
    lessons = [(t, lang) for lang in ("aa", "bb") for t in sentences("en", 60, 1)]
    same = train(spark.createDataFrame(lessons, "text string, lang string"))
    text = sentences("en", 1, 5)[0]
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [(r.doc_id, r.lang_pred) for r in identify(docs, same).collect()] == [(1, "aa")] * 2
    assert identify(docs.limit(0), same).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in identify(docs, train(docs)).collect()] == [(1, "und", 0.0, None, True)]
