"""Plan shape: no Cartesian products, no row-at-a-time Python, filters pushed into scans."""

import pytest

from conftest import data_dir
from epistle.plans import jobs

BATCH_JOBS = [
    "delivery_edges", "daily_counts", "daily_top_recipient", "person_activity", "correspondent_pairs",
    "thread_summary", "thread_replies", "reply_candidates", "first_replies", "word_replies",
    "reply_definition_comparison", "reply_response_times", "unanswered_messages", "extract_mail_records",
    "header_defects", "duplicate_message_copies", "mail_body_word_counts", "word_counts", "top_words",
    "approx_daily_volume", "distinct_messages",
]


def plan_text(df):
    df.sparkSession.catalog.clearCache()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_or_python_rows(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_record_scan_reads_only_needed_columns(spark):
    df = jobs.direct_counts(spark, data_dir("sf0.001"))
    scan = [line for line in plan_text(df).splitlines() if "FileScan" in line][0]
    assert "subject" not in scan and "defects" not in scan


def test_reply_joins_use_time_buckets(spark):
    text = plan_text(jobs.reply_candidates(spark, data_dir("sf0.001")))
    assert "o_bucket" in text and "r_bucket" in text
