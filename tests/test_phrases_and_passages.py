"""Phrase search and quote sources against plain searches through the texts."""

import random
import re

from pyspark.sql import functions as F

from conftest import data_dir
from epistle.operators import passages, search
from epistle.operators.extract import message_sent_time
from epistle.plans import jobs


def test_phrases_equal_a_text_search(spark, tmp_path):
    draw = random.Random(2)
    # Made-up messages of very few different words.
    texts = {f"{i}.txt": " ".join(draw.choices(["a", "B", "b", "c", "É"], k=draw.randrange(60))) for i in range(80)}
    texts["gap.txt"] = "a,\n\n (b) -- c"
    rows = [(name, f"Subject: {t[:5]}\n\n{t[5:]}") for name, t in texts.items()] + [("empty.txt", "")]
    search.write_position_index(spark.createDataFrame(rows, "filename string, content string"), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    for phrase in ("a b", "B a b", "b b b", "c", "é A", "a b c", "zebra a", "", "?!"):
        wanted, want = re.findall(r"\w+", phrase.lower()), {}
        for name, text in texts.items():
            words = re.findall(r"\w+", f"{text[:5]} {text[5:]}".lower())
            at = [i + 1 for i in range(len(words)) if wanted and words[i : i + len(wanted)] == wanted]
            if at:
                want[name] = (len(at), at[0])
        got = {r.filename: (r.occurrences, r.first_position) for r in search.find_phrase(index, phrase).collect()}
        assert got == want, phrase


def test_phrase_in_the_archive(spark):
    folder = data_dir("sf0.001")
    body = next(r.content for r in jobs.archived_messages(spark, folder).collect() if len(r.content) > 500)
    phrase = " ".join(re.findall(r"[^\W_]+", body[-300:])[2:6])
    assert jobs.phrase_search(spark, folder, phrase).count() >= 1


def plain_sources(texts, dates):
    """Every quote looked for in every earlier body."""
    bodies = {}
    for name, text in texts.items():
        body = re.split(r"\r?\n\r?\n", text, maxsplit=1)[1]
        lines = body.split("\n")
        bodies[name] = lines[:-1] if lines[-1] == "" else lines
    found = {}
    for name, lines in bodies.items():
        runs, run = [], []
        for line in [*lines, ""]:
            if line.startswith(">"):
                run.append(re.sub("^> ?", "", line).removesuffix("\r"))
            elif run:
                runs, run = [*runs, run], []
        for n, quote in enumerate(runs, 1):
            fit = [
                (dates[other], other)
                for other, own in bodies.items()
                if None not in (dates[name], dates[other]) and dates[other] < dates[name]
                and any([x.removesuffix("\r") for x in own[i : i + len(quote)]] == quote for i in range(len(own) - len(quote) + 1))
            ]
            found[name, n] = (len(quote), max(fit)[1] if fit else None)
    return found


def test_sources_equal_a_plain_search(spark):
    draw = random.Random(9)
    texts = {}
    for i in range(120):
        # Made-up bodies of few different lines, so that quotes match in many places or almost match.
        lines = [draw.choice(["x", "y", "", "> x", "z\r"]) for _ in range(draw.randrange(1, 12))]
        if texts and i % 2:
            own = draw.choice(list(texts.values())).split("\n\n", 1)[1].split("\n")
            a = draw.randrange(len(own))
            lines += ["", *("> " + line for line in own[a : a + draw.randrange(1, 9)]), *draw.choice([[], ["end"]])]
        date = "" if i % 17 == 5 else f"Date: {draw.randrange(1, 6)} Jan 2001 {draw.randrange(24):02d}:00:00 +0000\n"
        texts[f"{i:03d}.txt"] = f"{date}Subject: x\n\n" + "\n".join(lines)
    files = spark.createDataFrame(list(texts.items()), "filename string, content string")
    dates = {r[0]: r[1] for r in message_sent_time(files).collect()}
    got = passages.quote_sources(files).collect()
    want = plain_sources(texts, {name: dates.get(name) for name in texts})
    assert {(r.filename, r.quote): (r.lines, r.source_filename) for r in got} == want
    assert len(got) == len(want) and any(s for _, s in want.values())
    assert passages.quote_sources(files.limit(0)).count() == 0


def test_an_index_is_shuffled_once_and_cut_by_its_size(spark, tmp_path, monkeypatch):
    files = spark.createDataFrame([(f"{i}.txt", f"Subject: {i}\n\nb a b c") for i in range(50)], "filename string, content string")
    monkeypatch.setattr(search, "PART_BYTES", 200)
    for build, write in ((search.position_index, search.write_position_index), (search.word_index, search.write_word_index)):
        assert "Exchange" not in build(files)._jdf.queryExecution().executedPlan().toString()
        write(files, f"{tmp_path}/{write.__name__}")
        assert spark.read.parquet(f"{tmp_path}/{write.__name__}").select("_metadata.file_path").distinct().count() > 3


def test_headers_are_read_once(spark):
    files = spark.createDataFrame([("a.txt", "Date: 1 Jan 2001 00:00:00 +0000\n\nx"), ("b.txt", "Date: 2 Jan 2001 00:00:00 +0000\n\n> x")], "filename string, content string")
    read = spark.sparkContext.accumulator(0)

    def counted(content):
        read.add(1)
        return content

    content = F.udf(counted).asNondeterministic()("content")
    assert passages.quote_sources(files.withColumn("content", content)).collect() == [("b.txt", 1, 1, "a.txt")]
    assert read.value == 2
