import random

from epistle.llm.repeated_lines import without_repeated_lines


def expected(texts, min_words):
    """Lines in any stretch with enough words that stands earlier, by trying every stretch of lines with words."""
    seen, gone = {}, set()
    for d, text in enumerate(texts):
        lines = [(i, x.strip(" "), len(x.split())) for i, x in enumerate((text or "").split("\n")) if x.strip(" ")]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(n for _, _, n in lines[a:b]) >= min_words:
                    if seen.setdefault(tuple(x for _, x, _ in lines[a:b]), (d, a)) < (d, a):
                        gone |= {(d, i) for i in range(lines[a - 1][0] + 1 if a else 0, lines[b - 1][0] + 1)}
    return [
        None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in enumerate(texts)
    ]


def test_equals_trying_every_run(spark):
    rng = random.Random(4)
    pool = ["", "a b", "c", "d e f", " g h i j k l ", "m n o p", "q"]
    texts = [None, "", "\n\n", *("\n".join(rng.choices(pool, k=rng.randint(1, 14))) for _ in range(90))]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, doc string, removed_lines string")
    for min_words in (6, 9, 12):
        got = {r.doc_id: r for r in without_repeated_lines(docs, min_words=min_words).collect()}
        want = expected(texts, min_words)
        assert [got[i].text for i in range(len(texts))] == want
        assert got[0].doc == "x" and got[0].removed_lines == 0


def test_short_repeated_lines_stay(spark):
    # Made-up letters that share a closing and many blank lines, but never fifty words in a row.
    own = [" ".join(f"word{d}x{i}" for i in range(60)) for d in range(4)]
    texts = [x + "\n" * 9 + "Regards\n" + "\n" * 9 + "Ann\n- one\n- two\n- three\n- four\n- five\n- six\n- seven" for x in own]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == dict(enumerate(texts))


def test_repeated_rows_are_one_document(spark):
    text = "\n".join(f"made-up line {i} of some text" for i in range(20))
    docs = spark.createDataFrame([(5, text), (5, text), (7, text), (7, "other")], "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in without_repeated_lines(docs).collect())
    assert got == [(5, text), (5, text), (7, ""), (7, "other")]


def test_long_text_and_copies(spark):
    body = "\n".join(f"line {i} of a long made-up report" for i in range(5000))
    docs = spark.createDataFrame([(1, body), (2, "own\n" + body + "\nend"), (3, body)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == {1: body, 2: "own\nend", 3: ""}


def test_copies_with_other_line_ends(spark):
    lines = [f"line {i} of a made-up passage with some words" if i % 3 else "" for i in range(20)]
    texts = ["\n".join(lines), "own\r\n" + "\r\n".join(lines) + "\r\nend\r\n", "\n".join(f"\t{x} \t" for x in lines)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "own\r\nend\r\n", 2: ""}


def test_no_rows(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
