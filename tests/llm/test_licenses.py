import random

from epistle.llm.licenses import NOTICES, find_licenses, full_texts


def test_notices_headers_and_clean_texts(spark):
    filler = " ".join(f"word{i}" for i in range(300))  # made-up text
    mit = NOTICES[2][1]
    wrapped = "\n".join(mit[i : i + 80] for i in range(0, len(mit), 80)).replace("Software", "software")
    texts = {
        1: None,
        2: "",
        3: filler,
        4: filler + "\nReleased under the MIT license\n" + filler,
        5: filler + " " + mit.upper() + " " + filler,
        6: filler + "\n" + " ".join(mit.split()[:20]),  # under a third of it
        7: "This work is licensed under the GNU General Public License, version 3.",
        8: "Licensed under CC BY-NC 4.0.\n" * 3 + "Licensed under the Apache License, Version 2.0.",
        9: wrapped,
        10: "The committee released the report under pressure.",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, license string")
    rows = find_licenses(docs).collect()
    got = {(r.doc_id, r.license) for r in rows}
    assert got - {(9, "MIT")} == {(4, "MIT"), (5, "MIT"), (7, "GPL-3.0"), (8, "CC-BY-NC-4.0"), (8, "Apache-2.0")}
    assert len(rows) == len(got)


def test_every_template_inside_a_paragraph_and_wrapped(spark):
    texts, want = [], set()
    for license, notice in NOTICES:
        for k in range(20):
            before, after = (" ".join(f"{side}{k}x{i}" for i in range(60)) for side in "ab")  # made-up text
            for shown in (notice, notice.replace(" ", "\n"), notice.replace(" ", "\r\n> ", 2)):
                want.add((len(texts), license))
                texts.append((len(texts), f"{before} {shown} {after}"))
    got = {(r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert want <= got


def test_lookup_misses_no_text_that_holds_enough_of_a_template(spark):
    notice = [f"n{i}" for i in range(24)]  # 20 shingles, of which 16 are enough
    texts = [(i, " ".join(["x", *notice[i : i + 20], "y"])) for i in range(5)] + [(5, " ".join(notice[:19]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = find_licenses(docs, templates=[("own", " ".join(notice))]).collect()
    assert {(r.doc_id, r.containment) for r in rows} == {(i, 0.8) for i in range(5)}


def test_no_rows(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_full_texts_and_scattered_shingles(spark):
    filler = [f"word{i}" for i in range(2000)]  # made-up text
    whole = dict(full_texts())
    texts = [(n, " ".join([*filler[:700], text.replace("\n", "\r\n# "), *filler])) for n, text in enumerate(whole.values())]
    notice = [f"n{i}" for i in range(24)]
    pieces = [" ".join(notice[i : i + 8] + filler[:200]) for i in range(0, 20, 4)]  # all shingles, far apart
    docs = spark.createDataFrame([*texts, (-1, " ".join(pieces))], "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in find_licenses(docs).where("containment = 1").collect()}
    assert set(enumerate(whole)) <= got
    assert find_licenses(docs, templates=[("own", " ".join(notice))]).count() == 0


def test_equals_comparing_every_stretch(spark):
    chance = random.Random(4)
    own = [("a", " ".join(f"a{i}" for i in range(5))), ("b", " ".join(f"b{i}" for i in range(9))), ("c", " ".join(f"c{i}" for i in range(44)))]

    def shingles(words):
        return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]

    texts, must, may = [], set(), set()
    for doc in range(300):
        words = []
        for _ in range(4):
            license, notice = chance.choice(own)
            part = notice.split()
            for _ in range(chance.choice((0, 0, 1, 2))):
                part[chance.randrange(len(part))] = "changed"
            words += [f"w{chance.randrange(50)}" for _ in range(chance.randrange(30))] + part
        texts.append((doc, " ".join(words)))
        held = shingles(words)
        for license, notice in own:
            wanted = set(shingles(notice.split()))
            n = len(wanted)
            best = lambda width: max(len(wanted & set(held[i : i + width])) / n for i in range(len(held)))
            must |= {(doc, license)} if best(n) >= 0.8 else set()
            may |= {(doc, license)} if best(n + n // 2) >= 0.8 else set()
    texts += texts[:3]  # repeated rows
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = [(r.doc_id, r.license) for r in find_licenses(docs, templates=own).collect()]
    assert len(rows) == len(set(rows))
    assert must <= set(rows) <= may


def test_very_long_text(spark):
    text = "lorem ipsum dolor " * 500_000 + NOTICES[0][1]  # made-up text
    rows = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in rows] == [(1, "MIT")]
