"""Runnable jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds `mail_records.parquet` (stored records), `archive_files.parquet`
(the raw files behind them, as they stand now), `mail_files.parquet` (another
archive's raw files) and `prose_files.parquet` (texts).  Jobs over stored
records first reduce them to one row per message file; jobs over raw files
extract records themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.functions.headers import message_body
from epistle.operators import (
    archive,
    audience,
    circles,
    defects,
    directory,
    extract,
    forwards,
    graph,
    models,
    quotes,
    replies,
    rhythm,
    search,
    sharing,
    sketches,
    spread,
    traffic,
    words,
)
from epistle.plans import maintenance, report
from epistle.sources.files import message_files, read_mail_files, read_prose_files
from epistle.session import work_dir
from epistle.sources.records import load_messages, read_mail_records, write_mail_records


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def stored_messages(spark: SparkSession, folder: str) -> DataFrame:
    return load_messages(spark, _path(folder, "mail_records"))


def stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records as written, repeated rows included, for jobs that are insensitive to repeats."""
    return read_mail_records(spark, _path(folder, "mail_records"))


def archived_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_mail_files(spark, _path(folder, "mail_files"))


def archived_messages(spark: SparkSession, folder: str) -> DataFrame:
    return message_files(archived_files(spark, folder))


def prose(spark: SparkSession, folder: str) -> DataFrame:
    return read_prose_files(spark, _path(folder, "prose_files"))


# --- traffic over stored records -------------------------------------------------


def delivery_edges(spark, folder):
    return traffic.delivery_edges(stored_messages(spark, folder))


def daily_counts(spark, folder):
    return traffic.daily_counts(stored_messages(spark, folder))


def daily_counts_utc(spark, folder, tz: str = "UTC"):
    return traffic.daily_counts(stored_messages(spark, folder), tz=tz)


def daily_sent_counts(spark, folder):
    return traffic.daily_sent_counts(stored_messages(spark, folder))


def daily_top_recipient(spark, folder):
    return traffic.daily_top_recipient(stored_messages(spark, folder))


def direct_messages(spark, folder):
    return traffic.direct_messages(stored_messages(spark, folder))


def broadcast_messages(spark, folder):
    return traffic.broadcast_messages(stored_messages(spark, folder))


def direct_counts(spark, folder):
    return traffic.direct_counts(stored_messages(spark, folder))


def broadcast_counts(spark, folder):
    return traffic.broadcast_counts(stored_messages(spark, folder))


def top_direct_recipient(spark, folder):
    return traffic.top_direct_recipient(stored_messages(spark, folder))


def top_broadcaster(spark, folder):
    return traffic.top_broadcaster(stored_messages(spark, folder))


def message_count(spark, folder):
    return traffic.message_count(stored_messages(spark, folder))


def self_addressed_messages(spark, folder):
    return traffic.self_addressed_messages(stored_messages(spark, folder))


def person_activity(spark, folder):
    return traffic.person_activity(stored_messages(spark, folder))


def correspondent_pairs(spark, folder):
    return traffic.correspondent_pairs(stored_messages(spark, folder))


def thread_summary(spark, folder):
    return traffic.thread_summary(stored_messages(spark, folder))


def distinct_messages(spark, folder):
    return archive.distinct_messages(stored_rows(spark, folder))


# --- defects over stored records -------------------------------------------------


def defect_rows(spark, folder):
    return defects.defect_rows(stored_messages(spark, folder))


def defect_sample(spark, folder, k: int = 100):
    return defects.defect_sample(stored_messages(spark, folder), k)


def defective_files(spark, folder):
    return defects.defective_files(stored_messages(spark, folder))


def defect_summary(spark, folder):
    return defects.defect_summary(stored_messages(spark, folder))


# --- replies over stored records -------------------------------------------------


def thread_replies(spark, folder, max_lag_ms: int = replies.THREAD_LAG_MS):
    return replies.thread_replies(stored_rows(spark, folder), max_lag_ms)


def fastest_thread_replies(spark, folder, k: int = 5):
    return replies.fastest(replies.thread_replies(stored_rows(spark, folder)), k)


def reply_candidates(spark, folder, max_lag_ms: int = replies.CANDIDATE_LAG_MS):
    return replies.reply_candidates(stored_messages(spark, folder), max_lag_ms)


def first_replies(spark, folder):
    return replies.first_replies(replies.reply_candidates(stored_messages(spark, folder)))


def fastest_first_replies(spark, folder, k: int = 5):
    return replies.fastest(replies.first_replies(replies.reply_candidates(stored_messages(spark, folder))), k)


def word_replies(spark, folder, max_lag_ms: int = replies.WORD_LAG_MS):
    return replies.word_replies(stored_rows(spark, folder), max_lag_ms)


def fastest_word_replies(spark, folder, k: int = 5):
    return replies.fastest(replies.word_replies(stored_rows(spark, folder)), k)


def reply_definition_comparison(spark, folder):
    return replies.reply_definition_comparison(stored_messages(spark, folder), stored_rows(spark, folder))


def reply_time_labels(spark, folder):
    return replies.reply_time_labels(stored_rows(spark, folder))


def reply_response_times(spark, folder):
    return replies.reply_response_times(stored_rows(spark, folder))


def unanswered_messages(spark, folder):
    return replies.unanswered_messages(stored_messages(spark, folder))


def subject_word_sets(spark, folder):
    return replies.subject_word_sets(stored_messages(spark, folder))


def thread_first_response(spark, folder):
    return replies.thread_first_response(stored_rows(spark, folder))


def forwarded_messages(spark, folder):
    return forwards.forwarded_messages(stored_messages(spark, folder))


def address_directory(spark, folder):
    return directory.address_directory(stored_messages(spark, folder))


def mail_sittings(spark, folder, gap_ms: int = rhythm.SITTING_GAP_MS):
    return rhythm.mail_sittings(stored_messages(spark, folder), gap_ms)


def period_audience(spark, folder, summaries: str | None = None):
    """Store one audience summary per sender and day, then answer every month, year and the whole from them."""
    target = summaries or work_dir(spark, "daily-audience")
    audience.daily_audience(stored_messages(spark, folder)).write.parquet(target)
    return audience.audience(spark.read.parquet(target), audience.calendar_periods(F.col("day")))


# --- raw archive files -------------------------------------------------------------


def list_message_files(spark, folder):
    return archived_messages(spark, folder)


def extract_mail_records(spark, folder, output: str | None = None):
    """Extract one record per '.txt' file, write them as a Parquet table, and return the table."""
    target = output or work_dir(spark, "mail-records")
    write_mail_records(extract.extract_mail(archived_messages(spark, folder)), target)
    return read_mail_records(spark, target)


def header_values(spark, folder):
    return extract.header_values(archived_messages(spark, folder))


def message_sender(spark, folder):
    return extract.message_sender(archived_messages(spark, folder))


def message_recipients(spark, folder):
    return extract.message_recipients(archived_messages(spark, folder))


def message_sent_time(spark, folder):
    return extract.message_sent_time(archived_messages(spark, folder))


def message_sent_day(spark, folder, tz: str | None = None):
    return extract.message_sent_day(archived_messages(spark, folder), tz)


def message_subject(spark, folder):
    return extract.message_subject(archived_messages(spark, folder))


def field_defects(spark, folder):
    return extract.field_defects(archived_messages(spark, folder))


def header_defects(spark, folder):
    return extract.header_defects(archived_messages(spark, folder))


def folder_message_counts(spark, folder):
    return archive.folder_message_counts(archived_files(spark, folder))


def duplicate_message_copies(spark, folder):
    return archive.duplicate_message_copies(archived_files(spark, folder))


def late_file_arrivals(spark, folder, threshold_ms: int = archive.DAY_MS):
    return archive.late_file_arrivals(archived_files(spark, folder), threshold_ms)


def mail_body_word_counts(spark, folder):
    return words.mail_body_word_counts(archived_messages(spark, folder))


def search_messages(spark, folder, query: str = "budget call tomorrow", index: str | None = None):
    """Write the word index of all messages as a table and answer the query from it."""
    target = index or work_dir(spark, "word-index")
    search.write_word_index(archived_messages(spark, folder), target)
    return search.search_index(spark.read.parquet(target), query)


def phrase_search(spark, folder, phrase: str = "morning report", index: str | None = None):
    """Write the word positions of all messages as a table and find the phrase in it."""
    target = index or work_dir(spark, "position-index")
    search.write_position_index(archived_messages(spark, folder), target)
    return search.find_phrase(spark.read.parquet(target), phrase)


def reply_quote_check(spark, folder):
    """Extract records with the subjects they quote, once, and check every reply definition against them."""
    files = archived_messages(spark, folder).withColumn("quoted", quotes.quoted_subjects(message_body(F.col("content"))))
    target = work_dir(spark, "quoting-records")
    extract.extract_mail(files, keep=["quoted"]).write.parquet(target)
    return quotes.reply_quote_check(spark.read.parquet(target))


def conversation_transcripts(spark, folder):
    return quotes.conversation_transcripts(archived_messages(spark, folder))


def mail_report(spark, folder, archive_to: str | None = None):
    return report.mail_report(spark, _path(folder, "mail_files"), archive_to, stored=True)


def mail_report_script(spark, folder):
    return report.mail_report_script(spark, _path(folder, "mail_files"), stored=True)


# --- prose -------------------------------------------------------------------------


def prose_lines(spark, folder):
    return words.prose_lines(prose(spark, folder))


def tokenize_words(spark, folder):
    return words.tokenize_words(prose(spark, folder))


def word_counts(spark, folder):
    return words.word_counts(prose(spark, folder))


def top_words(spark, folder, k: int = 2):
    return words.top_words(prose(spark, folder), k)


def word_count_report(spark, folder):
    return words.word_count_report(prose(spark, folder))


# --- estimates and graphs over stored records ----------------------------------------


def approx_distinct_correspondents(spark, folder):
    return sketches.approx_distinct_correspondents(stored_rows(spark, folder))


def approx_reply_lag_quantiles(spark, folder):
    return sketches.approx_reply_lag_quantiles(stored_messages(spark, folder), rows=stored_rows(spark, folder))


def approx_top_recipients(spark, folder, k: int = 100):
    return sketches.approx_top_recipients(stored_messages(spark, folder), k)


def approx_daily_volume(spark, folder):
    return sketches.approx_daily_volume(stored_messages(spark, folder))


def conversation_chains(spark, folder):
    return graph.conversation_chains(stored_rows(spark, folder))


def correspondent_components(spark, folder):
    return graph.correspondent_components(stored_rows(spark, folder))


def correspondent_rank(spark, folder):
    return graph.correspondent_rank(stored_messages(spark, folder))


def correspondent_communities(spark, folder):
    return circles.correspondent_communities(stored_messages(spark, folder))


def core_correspondents(spark, folder):
    return circles.core_correspondents(stored_rows(spark, folder))


def reachable_people(spark, folder, source: str | None = None, since: int | None = None):
    return spread.reachable_people(stored_messages(spark, folder), source, since)


# --- keeping the record table right -------------------------------------------------


def archive_mail_records(spark, folder, target: str | None = None):
    return maintenance.archive_mail_records(spark, archived_files(spark, folder), target)


def reload_mail_records(spark, folder):
    return maintenance.reload_mail_records(spark, _path(folder, "mail_records"))


def upsert_mail_records(spark, folder, target: str | None = None):
    stored = read_mail_records(spark, _path(folder, "mail_records"))
    return maintenance.upsert_mail_records(spark, stored, archived_files(spark, folder), target)


def quarantine_bad_mail(
    spark, folder, clean_to: str | None = None, quarantine_to: str | None = None, counts_to: str | None = None
):
    return maintenance.quarantine_bad_mail(spark, archived_files(spark, folder), clean_to, quarantine_to, counts_to)


def record_dump_reconciliation(spark, folder):
    stored = read_mail_records(spark, _path(folder, "mail_records"))
    return maintenance.record_dump_reconciliation(stored, read_mail_files(spark, _path(folder, "archive_files")))


def refresh_report_counts(spark, folder):
    """Store the counts of the record dump, bring them up to date with the archive's files, and list what changed."""
    stored = work_dir(spark, "report-counts")
    maintenance.report_counts(stored_messages(spark, folder)).write.parquet(stored)
    files = message_files(read_mail_files(spark, _path(folder, "archive_files")))
    return maintenance.refresh_report_counts(stored, extract.extract_mail(files))[0]


def shareable_mail_records(spark, folder, key: str = "archive", target: str | None = None):
    """Write the record table with pseudonyms under `key` and return it; the key is not stored."""
    path = target or work_dir(spark, "shareable-records")
    sharing.shareable_mail_records(stored_messages(spark, folder), key).write.parquet(path)
    return spark.read.parquet(path)


# --- learned views over stored records ----------------------------------------------


def reply_likelihood_model(spark, folder):
    return models.reply_likelihood_model(stored_messages(spark, folder))


def broadcast_sender_profiles(spark, folder):
    return models.broadcast_sender_profiles(stored_messages(spark, folder))


def reply_rates(spark, folder):
    return replies.reply_rates(stored_messages(spark, folder))


def mailbox_folder_traffic(spark, folder):
    return archive.mailbox_folder_traffic(stored_messages(spark, folder))


def reply_chain_depth(spark, folder):
    return graph.reply_chain_depth(stored_messages(spark, folder))


def reply_lag_by_hour(spark, folder):
    return replies.reply_lag_by_hour(stored_rows(spark, folder))


def inbox_backlog(spark, folder):
    return replies.inbox_backlog(stored_messages(spark, folder))


def sender_reply_reciprocity(spark, folder):
    return replies.sender_reply_reciprocity(stored_rows(spark, folder))


def subject_drift(spark, folder):
    return graph.subject_drift(stored_messages(spark, folder))


def weekly_broadcast_share(spark, folder):
    return traffic.weekly_broadcast_share(stored_messages(spark, folder))


def late_arrival_by_folder(spark, folder, threshold_ms: int = archive.DAY_MS):
    return archive.late_arrival_by_folder(archived_files(spark, folder), threshold_ms)
