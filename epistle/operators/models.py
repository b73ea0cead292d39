"""Learned views of the mail: reply likelihood and sender profiles.

Features are grouped aggregates and column expressions; training and scoring
use Spark ML estimators, which fit on partitioned data with tree-aggregated
gradients (logistic regression) or per-partition cluster statistics (k-means).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.functions.headers import utc_datetime
from epistle.functions.text import subject_words, thread_key
from epistle.operators.replies import scan_thread_pairs, thread_edges, with_context
from epistle.operators.skew import dealt_anew

REPLY_FEATURES = [
    "log_recipients",
    "is_broadcast",
    "is_reply_subject",
    "subject_words",
    "hour",
    "weekend",
    "log_sender_sent",
    "log_sender_replied",
]


def reply_features(mail: DataFrame, known_until: int) -> DataFrame:
    """Per dated message with recipients: numeric features and whether it got a thread-scan reply.

    What a sender usually does is counted from mail before `known_until` (epoch ms) only.
    """
    m = mail.where(F.col("date").isNotNull() & (F.size("recipients") > 0))
    pairs = scan_thread_pairs(with_context(thread_edges(mail)))
    answered = pairs.select(F.col("original_filename").alias("filename")).distinct()
    sender_stats = m.where(F.col("date") < known_until).groupBy("sender").agg(F.count(F.lit(1)).alias("sender_sent"))
    known = pairs.where(F.col("original_date") + F.col("lag_ms") < known_until)
    replied = known.groupBy(F.col("reply_sender").alias("sender")).agg(F.count(F.lit(1)).alias("sender_replied"))
    t = utc_datetime(F.col("date"))
    base = m.select(
        "filename",
        "sender",
        "date",
        F.log1p(F.size("recipients")).alias("log_recipients"),
        (F.size("recipients") > 1).cast("double").alias("is_broadcast"),
        (thread_key(F.col("subject")) != F.col("subject")).cast("double").alias("is_reply_subject"),
        F.size(subject_words(F.col("subject"))).cast("double").alias("subject_words"),
        F.hour(t).cast("double").alias("hour"),
        F.dayofweek(t).isin(1, 7).cast("double").alias("weekend"),
    )
    return (
        base.join(dealt_anew(sender_stats, "sender"), "sender", "left")
        .join(dealt_anew(replied, "sender"), "sender", "left")
        .join(answered.withColumn("label", F.lit(1.0)), "filename", "left")
        .select(
            "filename",
            "date",
            *REPLY_FEATURES[:6],
            F.log1p(F.coalesce("sender_sent", F.lit(0))).alias("log_sender_sent"),
            F.log1p(F.coalesce("sender_replied", F.lit(0))).alias("log_sender_replied"),
            F.coalesce("label", F.lit(0.0)).alias("label"),
        )
    )


def reply_likelihood_model(mail: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """Fit logistic regression on the earlier messages and score all of them.

    Returns filename, label (got a thread reply), score (probability of a
    reply) and held_out (not used for fitting).  The newest `holdout_percent`
    of the messages are held out, so the copies of a message stay on one side
    and no feature knows later mail.  The feature table is persisted (spilling
    to disk) because fitting and scoring both read it.
    """
    share = 1 - holdout_percent / 100
    cutoff = mail.agg(F.percentile_approx("date", share, 10_000)).first()[0]
    data = (
        reply_features(mail, cutoff)
        .withColumn("held_out", F.col("date") >= cutoff)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=REPLY_FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select(
        "filename", "label", vector_to_array("probability")[1].alias("score"), "held_out"
    )


# Shape features: how many people a message reaches, and how often a sender
# broadcasts.  Volume and audience size are left out on purpose: busy people
# have both, and clustering on them groups people with lists.
PROFILE_FEATURES = ["log_mean_reach", "broadcast_share"]


def sender_profiles(mail: DataFrame) -> DataFrame:
    """Traffic shape per sender: volume, reach, broadcast share, audience size, messages per active day."""
    per_msg = mail.select("sender", "recipients", "day", F.size("recipients").alias("reach"))
    shape = per_msg.groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("reach").alias("mean_reach"),
        F.avg((F.col("reach") > 1).cast("double")).alias("broadcast_share"),
        F.countDistinct("day").alias("active_days"),
    )
    audience = (
        per_msg.select("sender", F.explode("recipients").alias("r"))
        .distinct()
        .groupBy("sender")
        .agg(F.count(F.lit(1)).alias("distinct_recipients"))
    )
    return shape.join(audience, "sender", "left").select(
        "sender",
        "messages",
        "mean_reach",
        "broadcast_share",
        F.coalesce("distinct_recipients", F.lit(0)).alias("distinct_recipients"),
        "active_days",
    )


def broadcast_sender_profiles(mail: DataFrame, k: int = 4, seed: int = 7, list_reach: float = 5.0) -> DataFrame:
    """Cluster senders by traffic shape (k-means); the cluster with the widest mean reach is labelled 'list'.

    Mail without lists gives none: the cluster must reach `list_reach` people a message (geometric mean).
    """
    prof = sender_profiles(mail).select("*", F.log1p("mean_reach").alias("log_mean_reach")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    clustered = pipeline.fit(prof).transform(prof)
    reach = clustered.groupBy("cluster").agg(F.avg("log_mean_reach").alias("cluster_reach"))
    widest = reach.orderBy(F.col("cluster_reach").desc()).limit(1)
    top = widest.where(F.expm1("cluster_reach") >= list_reach).select("cluster", F.lit("list").alias("profile"))
    return clustered.join(F.broadcast(top), "cluster", "left").select(
        "sender",
        "messages",
        "mean_reach",
        "broadcast_share",
        "distinct_recipients",
        "active_days",
        "cluster",
        F.coalesce("profile", F.lit("person")).alias("profile"),
    )
