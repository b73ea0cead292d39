"""The composite reports hold exactly the rows of their component queries."""

from pyspark.sql import functions as F

from conftest import data_dir
from epistle.operators import extract, replies, traffic
from epistle.plans import jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def section(report, name, cols):
    return rows(report.where(F.col("section") == name).select(*cols))


def test_mail_report_script_sections(spark):
    folder = data_dir("sf0.001")
    report = jobs.mail_report_script(spark, folder)
    rec = jobs.extract_mail_records(spark, folder)
    cols = ["rank", "original_filename", "reply_filename", "lag_ms"]
    assert section(report, "word_replies", cols) == rows(replies.fastest(replies.word_replies(rec)))
    assert section(report, "defects", ["filename", "defect"]) == rows(
        extract.header_defects(jobs.archived_messages(spark, folder))
    )
    assert section(report, "daily", ["name", "day", "n"]) == rows(traffic.daily_counts(rec))
    names = {"daily", "top_direct", "top_broadcast", "word_replies"}  # no header block here is broken
    assert {r.section for r in report.select("section").distinct().collect()} == names
