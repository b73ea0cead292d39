import numpy as np
import pytest
import xxhash

from epistle.llm.near_copies import links_of_long_run, near_copy_groups, simhash, spanning_links


def plain_simhash(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c d", "É A b\x85c D e f", "x " * 500 + "Y"])
def test_fingerprint_equals_its_definition(text):
    assert simhash(text, 4) % (1 << 64) == plain_simhash(text)


def groups_by_brute_force(prints, bits):
    home = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits and home[i] != home[j]:
                old, new = max(home[i], home[j]), min(home[i], home[j])
                home = [new if h == old else h for h in home]
    return home


def test_spanning_links_connect_what_all_pairs_would():
    rng = np.random.default_rng(3)
    prints = np.array([int(x) & 0xFFF for x in rng.integers(0, 1 << 30, 60)], dtype=np.uint64)
    i, j = spanning_links(prints, 2)
    home = list(range(60))
    for a, b in zip(i.tolist(), j.tolist()):
        old, new = max(home[a], home[b]), min(home[a], home[b])
        home = [new if h == old else h for h in home]
    assert home == groups_by_brute_force([int(p) for p in prints], 2)


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(["ab", "cd", "ef", "gh", "ij", "kl"], 150)) for _ in range(12)]
    texts = [None, "", "  "]  # made-up texts: near copies differ in one word
    for t in base:
        words = t.split()
        texts += [t, t.upper(), *(" ".join(words[:i] + ["zz"] + words[i + 1 :]) for i in rng.integers(0, 150, 6))]
    rows = [(i, t, "kept out") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {r.doc_id: r for r in near_copy_groups(docs).collect()}
    prints = [plain_simhash(t) for t in texts]
    assert [int(found[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == groups_by_brute_force(prints, 4)


def test_no_rows(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_runs_are_split_and_lose_no_link():
    rng = np.random.default_rng(12)
    base = rng.integers(0, 1 << 37, 100_000, dtype=np.uint64)  # all agree on the upper 27 bits
    flips = np.array([sum(1 << int(b) for b in rng.choice(37, 4, replace=False)) for _ in range(2000)], np.uint64)
    prints = np.unique(np.concatenate([base, base[:2000] ^ flips]))
    u, v = links_of_long_run(prints, 4)
    assert (np.bitwise_count(prints[u] ^ prints[v]) <= 4).all()
    parent = list(range(len(prints)))

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(u.tolist(), v.tolist()):
        parent[root(a)] = root(b)
    place = {int(p): i for i, p in enumerate(prints)}
    assert all(root(place[int(p)]) == root(place[int(p ^ f)]) for p, f in zip(base[:2000], flips))
