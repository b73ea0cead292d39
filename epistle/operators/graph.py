"""Graph algorithms over mail: connected components and PageRank.

Both are iterations of joins and grouped aggregates.  Each round's result is
checkpointed to the session's checkpoint directory, which cuts the lineage (a
lost executor recomputes one round, not all of them) and keeps plans small.
The only values brought to the driver per round are a few scalars that decide
whether to go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistle.functions.text import thread_key
from epistle.operators.replies import thread_replies, word_replies
from epistle.operators.skew import dealt_anew
from epistle.operators.traffic import correspondent_pairs
from epistle.session import checkpoint_dir
from epistle.sources.steps import written_step

# How many of a sender's links are kept in one row while people are ranked.
LINKS_A_ROW = 1000


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _normal(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("u") != F.col("v"))
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are re-linked to the smallest node of its neighbourhood."""
    nb = _both_ways(edges)
    low = dealt_anew(nb.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "u")
    return _normal(nb.where(F.col("v") > F.col("u")).hint("merge").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are re-linked to the smallest of them."""
    nb = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = dealt_anew(nb.groupBy("u").agg(F.min("v").alias("m")), "u")
    linked = nb.hint("merge").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        low.select("u", F.col("m").alias("v"))
    )
    return _normal(linked)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star centred on its smallest node."""
    nb = _both_ways(edges)
    shape = nb.groupBy("u").agg(
        F.sum((F.col("v") < F.col("u")).cast("int")).alias("down"),
        F.sum((F.col("v") > F.col("u")).cast("int")).alias("up"),
    )
    bad = shape.where((F.col("down") > 1) | ((F.col("down") >= 1) & (F.col("up") >= 1))).limit(1)
    return bad.count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component, size) for every node on an edge; component is the smallest node.

    `edges` has columns u and v (undirected) of one type that can be ordered.  Alternating large-star and
    small-star rounds shrink every component to a star around its minimum in
    O(log^2 n) rounds; a hub with millions of neighbours is a grouped minimum
    plus a join keyed by the hub, which adaptive execution splits.
    """
    checkpoint_dir(edges.sparkSession)
    current = _normal(edges.select("u", "v")).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    roots = current.select(F.col("u").alias("node"), F.col("u").alias("component"))
    leaves = current.select(F.col("v").alias("node"), F.col("u").alias("component"))
    labels = roots.unionByName(leaves).distinct()
    sizes = dealt_anew(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component")
    return labels.hint("merge").join(sizes, "component").select("node", "component", "size")


def conversation_chains(mail: DataFrame) -> DataFrame:
    """Messages grouped into conversations by thread-scan reply links."""
    links = thread_replies(mail).select(F.col("original_filename").alias("u"), F.col("reply_filename").alias("v"))
    return connected_components(links).select(
        F.col("node").alias("filename"), F.col("component").alias("conversation"), "size"
    )


def correspondent_components(mail: DataFrame) -> DataFrame:
    """People grouped by mutual mail: linked when each mailed the other.

    Only whether mail went both ways matters, so repeated rows of one file
    change nothing and the input need not be reduced to one row per file.
    """
    pairs = correspondent_pairs(mail).where(F.col("mutual") & (F.col("sender") < F.col("recipient")))
    links = pairs.select(F.col("sender").alias("u"), F.col("recipient").alias("v"))
    return connected_components(links).select(
        F.col("node").alias("address"), F.col("component").alias("component"), "size"
    )


def correspondent_rank(mail: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of addresses over delivery counts (self loops dropped; dangling mass spread evenly).

    Runs power iterations until the summed absolute change falls below `tol`;
    each round shrinks it at least by the factor `damping`, so it always does.
    Addresses that mail nobody else pass nothing on but their summed score,
    which is what the others leave of 1.  So the rounds run over the senders
    alone, under short numbers, and one last step scores every address.
    """
    e = mail.select(F.col("sender").alias("src"), F.explode("recipients").alias("dst"))
    nodes = e.select(F.col("src").alias("address")).unionByName(e.select(F.col("dst").alias("address"))).distinct()
    nodes = written_step(nodes, "ranked-addresses")
    n = nodes.count()
    if n == 0:
        return nodes.select("address", F.lit(0.0).alias("score"))
    weights = written_step(e.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")), "delivery-counts")
    senders = weights.groupBy("src").agg(F.sum("w").alias("out"), F.count(F.lit(1)).alias("targets")).withColumn("id", F.monotonically_increasing_id())
    senders = written_step(senders, "ranked-senders")
    numbered = weights.hint("merge").join(dealt_anew(senders.select("src", F.col("id").alias("from"), "targets"), "src"), "src")
    targets = dealt_anew(senders.select(F.col("src").alias("dst"), F.col("id").alias("to")), "dst")
    links = numbered.select("from", "targets", "dst", "w").hint("merge").join(targets, "dst")
    # Every round shuffles the links, so they are packed: up to about LINKS_A_ROW of one sender in a row.
    piece = F.pmod(F.hash("to"), 1 + F.floor(F.col("targets") / LINKS_A_ROW)).alias("piece")
    packed = links.groupBy("from", piece).agg(F.collect_list(F.struct("to", F.col("w"))).alias("links"))
    packed = written_step(packed.select("from", F.col("links.to").alias("to"), F.col("links.w").alias("w")), "sender-links")

    def shares(ranks: DataFrame, source: str) -> DataFrame:
        return ranks.select(source, (F.col("score") / F.col("out")).alias("share"))

    def received(links: DataFrame, target: str) -> DataFrame:
        return links.groupBy(target).agg(F.sum(F.col("share") * F.col("w")).alias("c"))

    def score(dangling_mass: float) -> Column:
        return F.lit((1.0 - damping + damping * dangling_mass) / n) + damping * F.coalesce("c", F.lit(0.0))

    ranks = senders.select(F.col("id").alias("from"), "out", F.lit(1.0 / n).alias("score"))
    dangling_mass, change = 1.0 - senders.count() / n, float("inf")
    moved = change
    while moved >= tol:
        passed_on = packed.hint("merge").join(shares(ranks, "from"), "from").select("share", F.explode(F.arrays_zip("to", "w")).alias("link"))
        sums = received(passed_on.select("share", F.col("link.to").alias("from"), "link.w"), "from")
        ranks_next = written_step(
            ranks.hint("merge").join(sums, "from", "left").select("from", "out", F.col("score").alias("prev"), score(dangling_mass).alias("score")),
            "sender-scores",
        )
        stats = ranks_next.agg(F.sum(F.abs(F.col("score") - F.col("prev"))).alias("change"), F.sum("score").alias("kept")).first()
        # The other addresses' scores move by no more than twice what the senders' did in the round before.
        moved, change = (stats["change"] or 0.0) + 2 * change, stats["change"] or 0.0
        ranks, dangling_mass = ranks_next.drop("prev"), 1.0 - (stats["kept"] or 0.0)
    scored = ranks.join(senders.select("src", F.col("id").alias("from")), "from").select("src", "out", "score")
    sums = received(weights.hint("merge").join(shares(scored, "src"), "src"), "dst").withColumnRenamed("dst", "address")
    return nodes.hint("merge").join(sums, "address", "left").select("address", score(dangling_mass).alias("score"))


def reply_chain_depth(mail: DataFrame) -> DataFrame:
    """Per conversation: messages, the longest chain of thread-scan replies, and its time span.

    Reply links always go forward in time, so they form a DAG.  The depth of a
    message (links on the longest chain ending at it) is found by rounds of a
    join and a grouped maximum, one round per link of the longest chain, each
    round checkpointed.  A round follows only the messages that the last one moved.  Conversations are the components of
    `conversation_chains`.
    """
    checkpoint_dir(mail.sparkSession)
    pairs = thread_replies(mail).select(F.col("original_filename").alias("src"), F.col("reply_filename").alias("dst"))
    links = pairs.distinct().checkpoint()
    nodes = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()
    depth = nodes.withColumn("depth", F.lit(0)).checkpoint()
    moved, rounds, most = depth, 0, depth.count()
    while not moved.isEmpty():
        if rounds > most:
            raise ValueError("reply links form a circle")
        rounds += 1
        reach = links.join(moved.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            (F.max("depth") + 1).alias("reached")
        )
        deeper = depth.join(reach, "node", "left").select(
            "node", F.greatest("depth", F.coalesce("reached", F.lit(0))).alias("depth"), F.col("depth").alias("was")
        ).checkpoint()
        moved, depth = deeper.where(F.col("depth") != F.col("was")).drop("was"), deeper.drop("was")
    groups = connected_components(links.select(F.col("src").alias("u"), F.col("dst").alias("v")))
    dates = mail.select(F.col("filename").alias("node"), "date")
    per_node = groups.join(depth, "node").join(dates, "node", "left")
    return per_node.groupBy(F.col("component").alias("conversation")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("depth").cast("long").alias("depth"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def subject_drift(mail: DataFrame) -> DataFrame:
    """Per conversation linked by word-subset replies: messages, distinct thread keys, the most common key.

    Word-subset replies may change the subject ('x' answered as 'Fw: x'), so a
    conversation can span several thread keys.  The most common key is an
    arg-max aggregate (ties to the smallest key); no group is gathered.
    """
    links = word_replies(mail).select(F.col("original_filename").alias("u"), F.col("reply_filename").alias("v"))
    groups = connected_components(links)
    keys = mail.select(F.col("filename").alias("node"), thread_key(F.col("subject")).alias("thread"))
    per_key = groups.hint("merge").join(keys, "node").groupBy("component", "thread").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy(F.col("component").alias("conversation")).agg(
        F.sum("n").alias("messages"),
        F.count(F.lit(1)).alias("thread_keys"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("thread"))).alias("top"),
    ).select("conversation", "messages", "thread_keys", F.col("top.thread").alias("main_thread"))
