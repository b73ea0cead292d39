import os
import random
import tracemalloc
from functools import cache

from epistle.llm.unigram import UNKNOWN_PENALTY, Codec, Vocabulary, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_best_cut_equals_brute_force():
    rng = random.Random(2)
    for _ in range(30):
        pieces = ["<unk>", *sorted({"".join(rng.choices("abé▁", k=rng.randint(1, 4))) for _ in range(12)})]
        scores = [None, *(-rng.random() * 5 for _ in pieces[1:])]
        codec = Codec(Vocabulary(pieces, scores, None))
        by_piece = dict(zip(pieces[1:], scores[1:]))
        text = "".join(rng.choices("abéc▁", k=9))

        @cache
        def best(at):
            if at == len(text):
                return 0.0
            cuts = [s + best(at + len(p)) for p, s in by_piece.items() if text.startswith(p, at)]
            if text[at] not in by_piece:
                cuts.append(min(scores[1:]) - UNKNOWN_PENALTY + best(at + 1))
            return max(cuts)

        ids = codec.best_pieces(text).tolist()
        total = sum(scores[i] if i else min(scores[1:]) - UNKNOWN_PENALTY for i in ids)
        assert abs(total - best(0)) < 1e-9
        short = [text, text[:4], "b", "éé"]
        assert codec.best_pieces_of_many(short) == [codec.best_pieces(t).tolist() for t in short]


def test_every_text_comes_back(spark):
    rng = random.Random(3)
    bits = ["the", "Straße", " ", "  ", "\n", "中文", "😀", "▁", "<s>", "<0x41>", "\x00", "①", "x" * 90]
    texts = [None, "", " ", "a ", *("".join(rng.choices(bits, k=rng.randint(1, 50))) for _ in range(200)), "long word " * 20_000]
    vocabulary = Vocabulary.read(MODEL)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_pieces int")
    rows = encode_texts(docs, vocabulary).collect()
    assert len(rows) == len(texts) and all(r.restored and r.n_pieces == len(r.piece_ids) for r in rows)
    assert {r.doc_id: r.n_pieces for r in rows}[1] == 0


def test_common_words_stay_whole():
    vocabulary = Vocabulary.read(MODEL)
    ids = memoryview(Codec(vocabulary).encode("the world and people")).cast("i")
    assert [vocabulary.pieces[i] for i in ids] == ["▁the", "▁world", "▁and", "▁people"]


def test_memory_of_a_long_text_without_spaces():
    codec = Codec(Vocabulary.read(MODEL))
    text = "".join(random.Random(5).choices("abcdefghij", k=300_000))
    tracemalloc.start()
    ids = codec.encode(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert codec.decode(ids) == text and peak < 40 * len(text)
