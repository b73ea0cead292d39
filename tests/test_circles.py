"""Communities and cores of mutual mail, against planted circles and plain peeling."""

import random
from collections import defaultdict

from conftest import data_dir
from epistle.operators import circles
from epistle.operators.circles import core_correspondents, correspondent_communities, mutual_links
from epistle.plans import jobs
from epistle.sources.steps import written_step

SCHEMA = "sender string, recipients array<string>"


def test_planted_circles_are_found(spark):
    # Made-up mail: six circles of ten people who often write to each other, and a little mail between circles.
    draw = random.Random(3)
    people = [f"p{i * 7 % 60:02d}" for i in range(60)]
    rows = [(a, [b]) for i, a in enumerate(people) for j, b in enumerate(people) if i != j and i % 6 == j % 6 and draw.random() < 0.8]
    for _ in range(25):
        a, b = draw.sample(people, 2)
        rows += [(a, [b]), (b, [a])]
    rows += [("loner", ["p00"]), ("self", ["self"]), ("p01", [])]
    found = {r.address: r for r in correspondent_communities(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == set(people)
    for circle in (people[i::6] for i in range(6)):
        assert {found[a].community for a in circle} == {min(circle)}
        assert all(found[a].size == 10 and found[a].inside > found[a].outside for a in circle)


def plain_cores(links):
    """Take away whoever has fewest links left, one at a time."""
    left = {a: set(b) for a, b in links.items()}
    core, k = {}, 0
    while left:
        a = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[a]))
        core[a] = k
        for b in left.pop(a):
            left[b].discard(a)
    return core


def test_cores_equal_plain_peeling(spark):
    mail = jobs.stored_rows(spark, data_dir("sf0.01"))
    links = defaultdict(set)
    for r in mutual_links(mail).collect():
        links[r.u].add(r.v)
    got = core_correspondents(mail).collect()
    assert {r.address: (r.core, r.links) for r in got} == {a: (k, len(links[a])) for a, k in plain_cores(links).items()}


def test_no_mutual_mail(spark):
    mail = spark.createDataFrame([("a", ["b", "c"]), ("b", [])], SCHEMA)
    assert correspondent_communities(mail).count() == 0
    assert core_correspondents(mail).count() == 0


def test_rounds_do_not_pass_through_the_driver(spark, monkeypatch):
    people = [f"p{i}@x" for i in range(6)]
    mail = spark.createDataFrame([(p, people) for p in people], SCHEMA)
    plans = []

    def noted(rows, label):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return written_step(rows, label)

    monkeypatch.setattr(circles, "written_step", noted)
    assert {(r.core, r.links) for r in circles.core_correspondents(mail).collect()} == {(5, 5)}
    assert not [plan for plan in plans if "Broadcast" in plan]
