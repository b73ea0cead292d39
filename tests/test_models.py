"""The learned views: held-out quality of the reply model, and list detection on made-up traffic."""

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_dir
from epistle.operators import models
from epistle.plans import jobs
from epistle.schema import MAIL_RECORD_SCHEMA


def test_reply_model_beats_chance_on_held_out_messages(spark):
    scored = jobs.reply_likelihood_model(spark, data_dir("sf0.01"))
    held = scored.where("held_out")
    assert held.count() > 100
    assert held.select("label").distinct().count() == 2
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc > 0.6
    assert scored.where("score < 0 or score > 1").count() == 0
    dates = jobs.stored_messages(spark, data_dir("sf0.01")).select("filename", "date")
    spans = scored.join(dates, "filename").groupBy("held_out").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    spans = {r.held_out: r for r in spans.collect()}
    assert spans[False].last < spans[True].first


def test_list_sender_is_profiled_as_list(spark):
    # Made-up traffic: one mailing list and twenty people writing to each other.
    rnd = random.Random(5)
    people = [f"p{i}@example.com" for i in range(20)]
    rows = []
    day0 = 1_000_000_000_000
    for i in range(300):
        rows.append(("list@example.com", rnd.sample(people, 15), day0 + i * 3_600_000, None, "news", f"l{i}.txt", []))
    for i in range(600):
        s = rnd.choice(people)
        r = rnd.sample([p for p in people if p != s], rnd.choice([1, 1, 1, 2]))
        rows.append((s, r, day0 + rnd.randint(0, 300) * 3_600_000, None, "hi", f"m{i}.txt", []))
    mail = spark.createDataFrame(rows, MAIL_RECORD_SCHEMA)
    got = {r.sender: r.profile for r in models.broadcast_sender_profiles(mail).collect()}
    assert got["list@example.com"] == "list"
    assert sum(1 for p in people if got.get(p) == "person") >= 18
    without_list = mail.where("sender != 'list@example.com'")
    assert {r.profile for r in models.broadcast_sender_profiles(without_list).collect()} == {"person"}
