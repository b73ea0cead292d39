"""What each stage of the corpus pipeline keeps, changes and drops."""

import random

import pytest

import corpus_pipeline as stages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
COMMON = "the and of to in that it was for on are with as his they be at one have this from".split()


def prose(seed, n=80):  # made-up text of frequent words
    return " ".join(random.Random(seed).choices(COMMON, k=n))


@pytest.fixture
def table(spark):
    """Documents by id; those from 100 on have no language label."""
    return lambda texts: spark.createDataFrame([(i, t, "en" if i < 100 else None, "s", len(t or "")) for i, t in texts.items()], COLUMNS)


def kept(docs):
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return {r.doc_id: r.text for r in docs.collect()}


def test_only_known_languages_stay(spark, table):
    good = {i: prose(i) for i in range(80)}
    bad = {100: None, 101: "", 102: "12 ½ !", 103: "xq zzkw vvqj pfx qqq jjx wzx kkq " * 12}
    assert kept(stages.keep_known_languages(spark, table(good | bad), "")) == good


def test_repeated_lines_go_and_lengths_follow(spark, table):
    passage = "\n".join(prose(i, 20) for i in range(4))
    docs = table({1: passage, 2: "own line\n" + passage, 3: passage, 4: "own line", 5: None})
    found = stages.delete_repeated_lines(spark, docs, "")
    assert {r.doc_id: r.n_chars for r in found.collect()} == {1: len(passage), 2: 8, 4: 8, 5: 0}
    assert kept(found) == {1: passage, 2: "own line", 4: "own line", 5: None}


def test_the_first_of_near_copies_stays(spark, table):
    text = prose(1, 3000)
    docs = table({3: text, 7: text, 9: text + " more", 11: prose(2, 3000)})
    assert kept(stages.keep_one_near_copy(spark, docs, "")) == {3: text, 11: prose(2, 3000)}


def test_documents_with_benchmark_items_go(spark, table, tmp_path):
    item = " ".join(f"word{i}" for i in range(30))
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = {1: prose(1), 2: None, 3: item[:100]}
    docs = table(clean | {4: f"{prose(2)} {item.upper()} {prose(3)}"})
    assert kept(stages.drop_benchmark_leaks(spark, docs, str(tmp_path))) == clean


def test_every_document_is_encoded(spark, table):
    texts = {1: prose(1), 2: None, 3: "", 4: "Ä  \n▁𝄞"}
    found = {r.doc_id: r for r in stages.encode_pieces(spark, table(texts), "").collect()}
    assert found.keys() == texts.keys()
    assert all(found[i].restored and found[i].n_pieces == len(found[i].piece_ids) for i in texts)
