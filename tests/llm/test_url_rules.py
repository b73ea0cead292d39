import random
import re

import numpy as np
import pytest

from epistle.llm.url_rules import DigestArray, judge_urls

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("Example.com/de/", "block"), ("org/fr/", "allow"), ("x.org/f", "block"), ("bad.example", "block")]


def plain_verdict(url):
    """Every rule tried in turn."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = []
    for pattern, verdict in RULES:
        own, slash, start = pattern.partition("/")
        own, start = own.lower(), slash + start
        if (host == own or host.endswith("." + own)) and path.startswith(start):
            fit.append((len(own + start), len(own), own + start, verdict))
    *_, rule, verdict = max(fit, default=(0, 0, None, "allow"))
    return host, path, rule, verdict


def test_equals_trying_every_rule(spark):
    draw = random.Random(4)
    hosts = ["example.net", "EXAMPLE.com", "www.example.com", "x.org", "a.x.org", "org", "notnet", "net", "bad.example", "no-bad.example", "a..net", "É.net", ".org"]
    paths = ["", "/", "/en/1", "/de/", "/fr/a//b", "/f", "/fr", "/en?x=/de/", "?/en/", "#/", "/é/en/", "/en/" + "long" * 5000]
    urls = [f"{draw.choice(['http', 'https', ''])}://{draw.choice(hosts)}{draw.choice(paths)}" for _ in range(600)]
    urls += [None, "", "example.net/en/", "x://", "://net/", "mailto:a@example.net", "http://a.net/http://example.net/en/"]
    table = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, RULES).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert judge_urls(table.limit(0), RULES).count() == 0  # the same list again in one session
    assert {r.verdict for r in judge_urls(table.union(table), [], "block").collect()} == {"block"}
    with pytest.raises(ValueError):
        judge_urls(table, [("a.org/", "allow"), ("A.org/", "block")])


def test_colliding_digests_are_told_apart():
    def clash(text):
        return len(text) % 2

    array = DigestArray(np.frombuffer(DigestArray.pack({b"a": 1, b"bcd": 2, b"": 3, b"xy": 4}, clash), np.uint8))
    assert array.find([b"bcd", b"a", b"c", b"xy", b"", b"zz"], clash) == {b"bcd": 2, b"a": 1, b"xy": 4, b"": 3}
