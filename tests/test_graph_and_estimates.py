"""Components, PageRank and the estimates, against exact brute-force computations."""

from collections import defaultdict

import numpy as np

from conftest import data_dir
from epistle.operators import graph, sketches, traffic
from epistle.plans import jobs


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_of_a_long_chain_and_a_star(spark):
    # Made-up graph: a long chain, a star and a two-way pair.
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    star = [("hub", f"s{i}") for i in range(30)]
    edges = chain + star + [("x", "y"), ("y", "x")]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: (r.component, r.size) for r in graph.connected_components(df).collect()}
    assert got == union_find(edges)


def test_correspondent_components_match_union_find(spark):
    mail = jobs.stored_messages(spark, data_dir("sf0.001"))
    pairs = traffic.correspondent_pairs(mail).where("mutual and sender <> recipient").collect()
    want = union_find([(p.sender, p.recipient) for p in pairs])
    got = {r.address: (r.component, r.size) for r in graph.correspondent_components(mail).collect()}
    assert got == want


def test_pagerank_matches_dense_power_iteration(spark):
    mail = jobs.stored_messages(spark, data_dir("sf0.001"))
    edges = [(r.sender, r.recipient) for r in traffic.delivery_edges(mail).collect()]
    nodes = sorted({a for e in edges for a in e})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, r in edges:
        if s != r:
            w[idx[s], idx[r]] += 1
    out = w.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = score[out == 0].sum()
        flow = (score[out > 0] / out[out > 0]) @ w[out > 0]
        score = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {r.address: r.score for r in graph.correspondent_rank(mail).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a, i in idx.items():
        assert abs(got[a] - score[i]) < 1e-9


def test_estimates_within_bounds(spark):
    mail = jobs.stored_messages(spark, data_dir("odd"))
    exact = defaultdict(set)
    for r in traffic.delivery_edges(mail).collect():
        if r.sender != r.recipient:
            exact[r.sender].add(r.recipient)
            exact[r.recipient].add(r.sender)
    got = {r.address: r.estimate for r in sketches.approx_distinct_correspondents(mail).collect()}
    for a, others in exact.items():
        assert got[a] == len(others)
    m = mail.count()
    received = {r.address: r.received for r in traffic.person_activity(mail).collect() if r.received > 0}
    top = {r.address: r.estimate for r in sketches.approx_top_recipients(mail, 100).collect()}
    assert top == {a: n for a, n in received.items() if n * 100 > m}
    assert top


def test_lag_quantiles_rank_error(spark):
    mail = jobs.stored_messages(spark, data_dir("sf0.001"))
    from epistle.operators import replies

    lags = sorted(r.lag_ms for r in replies.thread_replies(mail).collect())
    got = {(r.definition, r.q): r.lag_ms for r in sketches.approx_reply_lag_quantiles(mail).collect()}
    n = len(lags)
    for q in (0.5, 0.9, 0.99):
        v = got[("thread", q)]
        lo = sum(1 for x in lags if x < v)
        hi = sum(1 for x in lags if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_jobs_reading_repeated_rows_match_one_row_per_file(spark):
    folder = data_dir("odd")
    mail = jobs.stored_messages(spark, folder)

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(jobs.correspondent_components(spark, folder)) == rows(graph.correspondent_components(mail))
    assert rows(jobs.approx_distinct_correspondents(spark, folder)) == rows(sketches.approx_distinct_correspondents(mail))
    assert rows(jobs.conversation_chains(spark, folder)) == rows(graph.conversation_chains(mail))
    got = {(r.definition, r.q): r.lag_ms for r in jobs.approx_reply_lag_quantiles(spark, folder).collect()}
    want = {(r.definition, r.q): r.lag_ms for r in sketches.approx_reply_lag_quantiles(mail).collect()}
    assert got == want


def test_reply_chain_depth_matches_longest_paths(spark):
    from functools import lru_cache

    from epistle.operators import replies

    mail = jobs.stored_messages(spark, data_dir("sf0.01"))
    links = {(r.original_filename, r.reply_filename) for r in replies.thread_replies(mail).collect()}
    parents = defaultdict(set)
    for a, b in links:
        parents[b].add(a)

    @lru_cache(maxsize=None)
    def depth(node):
        return max((depth(p) + 1 for p in parents[node]), default=0)

    comps = union_find(links)
    dates = {r.filename: r.date for r in mail.select("filename", "date").collect()}
    want = defaultdict(lambda: [0, 0, None, None])
    for node, (root, _) in comps.items():
        w = want[root]
        w[0] += 1
        w[1] = max(w[1], depth(node))
        d = dates.get(node)
        if d is not None:
            w[2] = d if w[2] is None else min(w[2], d)
            w[3] = d if w[3] is None else max(w[3], d)
    got = {r.conversation: [r.messages, r.depth, r.first_date, r.last_date] for r in graph.reply_chain_depth(mail).collect()}
    assert got == dict(want)
    assert max(v[1] for v in got.values()) >= 2


def test_subject_drift_matches_union_find(spark):
    import re
    from collections import Counter

    from epistle.operators import replies

    mail = jobs.stored_messages(spark, data_dir("sf0.01"))
    links = {(r.original_filename, r.reply_filename) for r in replies.word_replies(mail).collect()}
    comps = union_find(links)
    threads = {r.filename: re.sub(r"^(?:[Rr][Ee]:\s*)+", "", r.subject) for r in mail.select("filename", "subject").collect()}
    want = {}
    for root in {c for c, _ in comps.values()}:
        counts = Counter(threads[n] for n, (c, _) in comps.items() if c == root)
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0][0]
        want[root] = (sum(counts.values()), len(counts), top)
    got = {r.conversation: (r.messages, r.thread_keys, r.main_thread) for r in graph.subject_drift(mail).collect()}
    assert got == want
    assert max(v[1] for v in got.values()) >= 2


def test_a_hub_is_split_in_component_rounds(spark):
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        edges = spark.range(1, 60_000).selectExpr("0L AS u", "id AS v")
        edges = edges.union(spark.range(60_000, 61_000).selectExpr("id AS u", "id + 5000 AS v")).repartition(16)
        joined = graph._large_star(edges)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_daily_volume_counts(spark):
    mail = jobs.stored_messages(spark, data_dir("sf0.01"))
    people = {}
    for r in mail.where("day is not null").select("day", "sender", "recipients").collect():
        day = people.setdefault(r.day, [0, set(), set()])
        day[0] += 1
        day[1].add(r.sender)
        day[2].update(r.recipients)
    got = {r.day: (r.messages, r.senders, r.recipients) for r in sketches.approx_daily_volume(mail).collect()}
    assert got == {d: (n, len(s), len(r)) for d, (n, s, r) in people.items()}


def test_conversations_do_not_pass_through_the_driver(spark):
    found = graph.subject_drift(jobs.stored_messages(spark, data_dir("sf0.001")))
    assert found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_ranking_rounds_hold_senders_only(spark, monkeypatch):
    # Made-up mail: two people write to each other and to many who never write.
    silent = [f"s{i}" for i in range(50)]
    mail = spark.createDataFrame([("a", ["b", *silent]), ("b", ["a"])], "sender string, recipients array<string>")
    steps, written_step = {}, graph.written_step

    def noted(rows, label):
        steps[label] = written_step(rows, label)
        return steps[label]

    monkeypatch.setattr(graph, "written_step", noted)
    scores = {r.address: r.score for r in graph.correspondent_rank(mail).collect()}
    assert len(scores) == 52 and abs(sum(scores.values()) - 1) < 1e-9
    assert steps["sender-scores"].count() == 2
    # Without any links all are equal.
    alone = graph.correspondent_rank(spark.createDataFrame([("a", ["a"]), ("b", [])], "sender string, recipients array<string>"))
    assert {(r.address, r.score) for r in alone.collect()} == {("a", 1.0)}
