"""Archive, reload, merge, quarantine and reconciliation on the small tables."""

import pytest

from conftest import data_dir
from epistle.operators import extract
from epistle.plans import jobs
from epistle.sources import read_mail_records


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_archive_round_trip_and_refusal(spark, tmp_path):
    folder = data_dir("sf0.001")
    target = str(tmp_path / "records")
    back = jobs.archive_mail_records(spark, folder, target)
    assert rows(back) == rows(jobs.extract_mail_records(spark, folder))
    with pytest.raises(Exception):
        jobs.archive_mail_records(spark, folder, target)
    assert rows(read_mail_records(spark, target)) == rows(back)


def test_quarantine_statuses(spark, tmp_path):
    folder = data_dir("odd")
    routed = jobs.quarantine_bad_mail(spark, folder, str(tmp_path / "clean"), str(tmp_path / "q"), str(tmp_path / "n"))
    got = {r.path: (r.status, r.reasons) for r in routed.collect()}
    files = {r.path: r.content for r in jobs.archived_files(spark, folder).collect()}
    assert set(got) == set(files)
    for path, (status, reasons) in got.items():
        if not path.endswith(".txt") or files[path] == "":
            assert status == "skipped" and reasons == []
        else:
            assert (status == "quarantined") == (len(reasons) > 0)
    clean = read_mail_records(spark, str(tmp_path / "clean"))
    assert clean.count() == sum(1 for s, _ in got.values() if s == "clean")
    counts = {r.status: r.files for r in spark.read.parquet(str(tmp_path / "n")).collect()}
    assert counts == {s: sum(1 for x, _ in got.values() if x == s) for s in {x for x, _ in got.values()}}


def test_reconciliation_of_the_archive_behind_the_dump(spark):
    folder = data_dir("sf0.001")
    stored = {r.filename for r in jobs.stored_messages(spark, folder).collect()}
    files = spark.read.parquet(f"{folder}/archive_files.parquet")
    present = {r.path for r in files.collect() if r.path.endswith(".txt")}
    got = {r.filename: r.status for r in jobs.record_dump_reconciliation(spark, folder).collect()}
    assert {f for f, s in got.items() if s == "extra"} == stored - present
    assert {f for f, s in got.items() if s == "missing"} == present - stored
    changed = sum(s == "changed" for s in got.values())
    assert 0 < changed < 0.1 * len(stored)
