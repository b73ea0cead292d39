"""Circles of people who mostly write to each other, and the tightly knit core of all people.

Both work on mutual links: two people are linked when each has mailed the
other.  They are iterations of joins and grouped aggregates whose results are
written after every round; only a few sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistle.operators.skew import dealt_anew
from epistle.sources.steps import written_step

LEAST_GAIN = 0.002  # of modularity, for which another round or level is worth its time


def mutual_links(mail: DataFrame) -> DataFrame:
    """(u, v, weight) per linked pair, in both orders; weight is the lesser of the deliveries each way."""
    e = mail.select("sender", F.explode("recipients").alias("recipient")).where("sender <> recipient")
    low, high = F.least("sender", "recipient").alias("low"), F.greatest("sender", "recipient").alias("high")
    pairs = e.groupBy(low, high).agg(
        F.count_if(F.col("sender") < F.col("recipient")).alias("up"),
        F.count_if(F.col("sender") > F.col("recipient")).alias("down"),
    )
    ways = [F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in (("low", "high"), ("high", "low"))]
    linked = pairs.where("up > 0 and down > 0").select(F.least("up", "down").alias("weight"), F.explode(F.array(*ways)).alias("way"))
    return linked.select("way.u", "way.v", "weight")


def _round(links: DataFrame, nodes: DataFrame, whole: int, turn: int) -> DataFrame:
    """Per node: its community, what that weighs (`total`), its links there (`own`), and the community it joins next.

    A node joins the community next to it that raises modularity most, or
    stays.  Nodes move at the same time, but in one turn only to communities with
    greater names and in the next with smaller ones, so that no two swap places;
    and in each turn only half of them may, so that not all crowd into one.
    """
    totals = nodes.groupBy("community").agg(F.sum("strength").alias("total"))
    known = nodes.join(dealt_anew(totals, "community"), "community")
    there = known.select(F.col("node").alias("v"), F.col("community").alias("other"), F.col("total").alias("other_total"))
    near = links.join(dealt_anew(there, "v"), "v").groupBy(F.col("u").alias("node"), "other", "other_total")
    around = known.join(near.agg(F.sum("weight").alias("weight")), "node", "left")
    expected = F.col("strength") / F.lit(float(whole))
    gain = F.col("weight") - expected * F.col("other_total")
    is_open = F.col("other") > F.col("community") if turn % 2 else F.col("other") < F.col("community")
    best = around.groupBy("node", "strength", "community", "total").agg(
        F.max(F.when(is_open, F.struct(gain.alias("gain"), "other"))).alias("best"),
        F.coalesce(F.max(F.when(F.col("other") == F.col("community"), F.col("weight"))), F.lit(0)).alias("own"),
    )
    stay = F.col("own") - expected * (F.col("total") - F.col("strength"))
    may_move = F.xxhash64("node", F.lit(turn)) % 2 == 0
    goes = F.when(may_move & (F.col("best.gain") > stay), F.col("best.other"))
    return best.select("node", "strength", "community", "total", "own", F.coalesce(goes, "community").alias("joins"))


def communities(links: DataFrame) -> DataFrame:
    """(node, community) by modularity: local moves, then the same again with whole communities as nodes.

    `links` holds (u, v, weight) in both orders, whole weights, no loops.  A
    community has the name of one of its nodes.  A level ends when two rounds
    in a row have not raised modularity by LEAST_GAIN, and the levels end with
    the first one that has not; the best division seen counts, so a round in
    which too many nodes joined one community does no harm.
    """
    nodes = links.groupBy(F.col("u").alias("node")).agg(F.sum("weight").alias("strength"))
    nodes = written_step(nodes.withColumn("community", F.col("node")), "community-nodes")
    members = nodes.select("node", "community")
    whole = nodes.agg(F.sum("strength")).first()[0] or 0
    reached = -1.0  # no division has so low a modularity
    while whole:
        outside = links.agg(F.sum("weight")).first()[0] or 0
        level_best, best, idle, turn = reached, None, 0, 0
        while idle < 2:
            state = written_step(_round(links, nodes, whole, turn), "community-round")
            square = F.col("strength").cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)")
            inside, squares = state.agg(F.sum("own"), F.sum(square)).first()
            modularity = (whole - outside + inside) / whole - int(squares) / whole**2
            idle = 0 if modularity > level_best + LEAST_GAIN else idle + 1
            if modularity > level_best:
                level_best, best = modularity, state
            nodes, turn = state.select("node", "strength", F.col("joins").alias("community")), turn + 1
        if best is None or level_best <= reached + LEAST_GAIN:
            break
        reached = level_best
        named = best.select(F.col("node").alias("community"), F.col("community").alias("joined"))
        members = written_step(members.join(named, "community").select("node", F.col("joined").alias("community")), "community-members")
        ends = [dealt_anew(named.select(F.col("community").alias(s), F.col("joined").alias(f"{s}_joined")), s) for s in "uv"]
        links = links.join(ends[0], "u").join(ends[1], "v").where("u_joined <> v_joined")
        links = links.groupBy(F.col("u_joined").alias("u"), F.col("v_joined").alias("v")).agg(F.sum("weight").alias("weight"))
        links = written_step(links, "community-links")
        nodes = best.groupBy(F.col("community").alias("node")).agg(F.sum("strength").alias("strength"))
        nodes = written_step(nodes.withColumn("community", F.col("node")), "community-nodes")
    return members


def correspondent_communities(mail: DataFrame) -> DataFrame:
    """Circles of people who mostly write to each other: address, community, size, inside, outside.

    A community has the name of its smallest address.  `inside` and `outside`
    say how much of a person's mutual mail stays in the circle, counting for
    each correspondent the lesser of the deliveries each way.  People without
    mutual mail have no row.
    """
    links = written_step(mutual_links(mail), "mutual-links")
    found = communities(links)
    names = found.groupBy("community").agg(F.min("node").alias("name"), F.count(F.lit(1)).alias("size"))
    circle = found.join(dealt_anew(names, "community"), "community").select("node", "name", "size")
    ends = [circle.select(F.col("node").alias(side), F.col("name").alias(f"{side}_name")) for side in "uv"]
    mail_of = links.join(dealt_anew(ends[0], "u"), "u").join(dealt_anew(ends[1], "v"), "v").groupBy(F.col("u").alias("node")).agg(
        F.sum(F.when(F.col("u_name") == F.col("v_name"), F.col("weight")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("u_name") != F.col("v_name"), F.col("weight")).otherwise(0)).alias("outside"),
    )
    return circle.join(mail_of, "node").select(
        F.col("node").alias("address"), F.col("name").alias("community"), "size", "inside", "outside"
    )


def core_correspondents(mail: DataFrame) -> DataFrame:
    """How deep each person sits in the network of mutual mail: address, core, links.

    core is the largest k for which the person belongs to a set of people who
    are all linked to at least k others of the set.  Everyone starts with their
    number of links; each round gives them the largest h such that h of their
    correspondents have at least h, until nothing changes.  Correspondents are
    counted by value first, so a hub is a short list of counts, not of people.
    The joins are sort-merge joins by hint, so that the rounds do not send all
    people through the driver again and again.
    """
    links = written_step(mutual_links(mail).select("u", "v"), "mutual-links")
    depth = links.groupBy(F.col("u").alias("address")).agg(F.count(F.lit(1)).alias("links"))
    depth = written_step(depth.withColumn("core", F.col("links")), "core-depth")
    from_the_top = Window.partitionBy("address").orderBy(F.desc("value"))
    changed = not depth.isEmpty()
    while changed:
        there = dealt_anew(depth.select(F.col("address").alias("v"), F.col("core").alias("value")), "v")
        counts = links.hint("merge").join(there, "v").groupBy(F.col("u").alias("address"), "value").agg(F.count(F.lit(1)).alias("n"))
        reached = counts.select("address", F.least("value", F.sum("n").over(from_the_top)).alias("h"))
        lower = reached.groupBy("address").agg(F.max("h").alias("h"))
        after = depth.hint("merge").join(lower, "address").select("address", "links", F.least("core", "h").alias("core"), (F.col("h") < F.col("core")).alias("fell"))
        after = written_step(after, "core-depth")
        changed, depth = not after.where("fell").isEmpty(), after.drop("fell")
    return depth.select("address", "core", "links")
