"""Prose lines, tokens, tallies and ranks on made-up texts with odd spacing and line ends."""

from collections import Counter

from epistle.operators import words

# Made-up texts with odd spacing and line ends.
TEXTS = [
    ("a.txt", "the cat  sat\r\n\r\n  The the, cat\tdog \nI I\n"),
    ("b.txt", "I saw the\rthe end"),
    ("c.txt", ""),
    ("d.txt", "\n"),
]


def prose(spark):
    return spark.createDataFrame(TEXTS, "path string, content string")


def py_lines(content):
    if content == "":
        return []
    import re

    return re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", content))


def py_words(text):
    return [w for w in text.split(" ") if w != ""]


def test_lines(spark):
    got = sorted((r.path, r.line, r.value) for r in words.prose_lines(prose(spark)).collect())
    want = sorted((p, i + 1, v) for p, c in TEXTS for i, v in enumerate(py_lines(c)))
    assert got == want
    assert ("d.txt", 1, "") in got and ("a.txt", 2, "") in got


def test_tokens_and_counts(spark):
    df = prose(spark)
    got = sorted(tuple(r) for r in words.tokenize_words(df).collect())
    want = []
    for p, c in TEXTS:
        by_line = [w for line in py_lines(c) for w in py_words(line)]
        want += [("line", p, i + 1, w) for i, w in enumerate(by_line)]
        want += [("file", p, i + 1, w) for i, w in enumerate(py_words(c))]
    assert got == sorted(want)
    tallies = {(r.mode, r.word): r.tally for r in words.word_counts(df).collect()}
    assert tallies == dict(Counter((m, w) for m, _, _, w in want))
    assert ("file", "sat\r\n\r\n") in tallies


def test_top_words_and_full_ranking(spark):
    df = prose(spark)
    report = sorted((r.mode, r.rank, r.word, r.tally) for r in words.word_count_report(df).collect())
    counts = Counter()
    for p, c in TEXTS:
        counts.update(("line", w) for line in py_lines(c) for w in py_words(line))
        counts.update(("file", w) for w in py_words(c))
    want = []
    for mode in ("line", "file"):
        ordered = sorted(((w, n) for (m, w), n in counts.items() if m == mode), key=lambda x: (-x[1], x[0].encode()))
        want += [(mode, i + 1, w, n) for i, (w, n) in enumerate(ordered)]
    assert report == sorted(want)
    top = sorted((r.mode, r.rank, r.word, r.tally) for r in words.top_words(df, 2).collect())
    assert top == sorted(x for x in want if x[1] <= 2)


def test_ranking_spans_many_partitions(spark):
    from pyspark.sql import functions as F

    from epistle.operators.ranking import number_rows

    df = spark.range(0, 5000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7919 % 5000).alias("v")).repartition(13)
    got = number_rows(df, [F.col("v").desc()], group="g").collect()
    for g in (0, 1):
        rows = sorted((r.rank, r.v) for r in got if r.g == g)
        assert [r for r, _ in rows] == list(range(1, 2501))
        assert [v for _, v in rows] == sorted((v for _, v in rows), reverse=True)


def test_body_word_counts(spark):
    files = spark.createDataFrame(
        [("1.txt", "A: b\r\n\r\nhi there hi\n"), ("2.txt", "A: b\n\nhi\tyou"), ("3.txt", "no body here")],
        "filename string, content string",
    )
    got = {r.word: (r.tally, r.files) for r in words.mail_body_word_counts(files).collect()}
    assert got == {"hi": (3, 2), "there": (1, 1), "you": (1, 1)}


def test_scan_lines_from_files(spark, tmp_path):
    from pyspark.sql import functions as F

    from epistle.sources import scan_lines

    (tmp_path / "a.txt").write_text("I saw the cat\nthe  end\n", newline="")
    (tmp_path / "b.txt").write_text("I I the\n", newline="")
    lines = scan_lines(spark, str(tmp_path))
    assert lines.count() == 3
    counts = (
        lines.select(F.explode(F.filter(F.split("value", " +"), lambda w: w != "")).alias("word"))
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(2).collect()
    )
    assert [(r.word, r["count"]) for r in counts] == [("I", 3), ("the", 3)]
