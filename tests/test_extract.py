"""Header extraction on made-up raw messages, checked exactly and against a plain-Python reading."""

import pytest
from pyspark.sql import functions as F

import mail_parser_model as model
from conftest import data_dir
from epistle.functions import headers
from epistle.operators import archive, extract
from epistle.plans import jobs
from epistle.schema import MAIL_FILE_SCHEMA
from epistle.sources import message_files, read_mail_files

# All messages below are made up for the tests; addresses use example domains.
CRLF = "\r\n"


def msg(*headers, body="hello\nTo: quoted@example.com\nSubject: not a header\n", eol=CRLF):
    return eol.join(headers) + eol + eol + body


MESSAGES = {
    "plain.txt": msg(
        "Date: Mon, 5 Mar 2001 19:23:00 -0800 (PST)",
        "From: ana@example.com",
        "To: ben@example.com, cy@example.com,",
        "\tdee@example.com",
        "Subject: RE: Budget",
        "Cc: eli@example.com",
        "Bcc: eli@example.com",
        "X-To: Ben, Cy, Dee",
    ),
    "quoted.txt": msg(
        "date:\t5 Mar 2001 10:00:00 GMT",
        "FROM: \"Last, First\" <first@example.com>, other@example.com",
        "to: \"Doe, Jane\" <jane@example.com>, , Jane@example.com, jane@example.com",
        "SUBJECT:",
    ),
    "nothing.txt": msg("Message-ID: <1@example.com>", "X-From: nobody"),
    "badday.txt": msg("Date: Tue, 30 Feb 2001 10:00:00 +0100", "From:", "To:", "Subject: x"),
    "lfonly.txt": msg("Date: 6 Mar 2001 00:59:00 -0800", "From: b@example.com", "To: c@example.com", "Subject: hi", eol="\n"),
    "encoded.txt": msg(
        "Date: Wed, 7 Mar 2001 01:02:03 +0530",
        "From: d@example.com",
        "To: e@example.com",
        "Subject: Re: =?utf-8?B?Y2Fmw6k=?= and =?ISO-8859-1?Q?caf=E9_ok?= =?utf-8?B?/w==?=",
    ),
    "folded.txt": msg("Subject: part one", " part two", "From: f@example.com", "To: g@example.com"),
    "empty.txt": "",
    "brokenfirst.txt": msg("\tcontinued from nowhere", "From: h@example.com", "To: i@example.com"),
    "envelope.txt": msg("From: j@example.com", "From j@example.com Mon Sep 23 10:00:00 2001", "this has no colon", "To: k@example.com"),
    "colon.txt": msg(":nameless", "From: l@example.com"),
}


@pytest.fixture(scope="module")
def files(spark):
    rows = sorted(MESSAGES.items())
    return spark.createDataFrame(rows, "filename string, content string")


def by_name(df):
    return {r.filename: r.asDict() for r in df.collect()}


def test_records_match_plain_python_reading(files):
    got = by_name(extract.extract_mail(files))
    for name, content in MESSAGES.items():
        assert got[name] == model.extract(name, content), name


def test_record_fields(files):
    got = by_name(extract.extract_mail(files))
    plain = got["plain.txt"]
    assert plain["sender"] == "ana@example.com"
    assert plain["recipients"] == ["ben@example.com", "cy@example.com", "dee@example.com", "eli@example.com"]
    assert plain["date"] == 983848980000 and plain["day"] == "2001-03-05"
    assert plain["subject"] == "RE: Budget" and plain["defects"] == []
    quoted = got["quoted.txt"]
    assert quoted["sender"] == '"Last, First" <first@example.com>'
    assert quoted["recipients"] == ['"Doe, Jane" <jane@example.com>', "Jane@example.com", "jane@example.com"]
    assert quoted["subject"] == "" and quoted["date"] == 983786400000
    nothing = got["nothing.txt"]
    assert nothing["sender"] == "(no from)" and nothing["subject"] == "(no subject)"
    assert nothing["defects"] == ["Missing subject", "No or empty recipients!", "No or empty FROM field!", "Missing date"]
    assert got["badday.txt"]["date"] is None and got["badday.txt"]["day"] is None
    assert got["encoded.txt"]["subject"] == "Re: café and café ok �"
    assert got["encoded.txt"]["day"] == "2001-03-07"
    assert got["folded.txt"]["subject"] == "part one part two"
    assert got["empty.txt"]["defects"] == nothing["defects"]


def test_day_in_fixed_zone(files):
    days = by_name(extract.message_sent_day(files, tz="UTC"))
    assert days["plain.txt"]["day"] == "2001-03-06"
    assert days["badday.txt"]["day"] is None


def test_header_values_skip_body(files):
    hv = [r for r in extract.header_values(files).collect() if r.filename == "plain.txt"]
    assert [r.name for r in hv] == ["date", "from", "to", "subject", "cc", "bcc", "x-to"]
    assert hv[2].value == "ben@example.com, cy@example.com,\tdee@example.com"
    assert [r.position for r in hv] == list(range(1, 8))


def test_header_defects(files):
    got = {(r.filename, r.defect) for r in extract.header_defects(files).collect()}
    assert got == {
        ("brokenfirst.txt", "FirstHeaderLineIsContinuationDefect"),
        ("envelope.txt", "MisplacedEnvelopeHeaderDefect"),
        ("envelope.txt", "MissingHeaderBodySeparatorDefect"),
        ("colon.txt", "MissingHeaderBodySeparatorDefect"),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_tables_match_plain_python_reading(spark, folder):
    files = message_files(read_mail_files(spark, f"{data_dir(folder)}/mail_files.parquet"))
    got = by_name(extract.extract_mail(files))
    for r in files.collect():
        assert got[r.filename] == model.extract(r.filename, r.content), r.filename


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_defects_match_line_by_line_reading(spark, folder):
    files = message_files(read_mail_files(spark, f"{data_dir(folder)}/mail_files.parquet"))
    got = {(r.filename, r.defect) for r in extract.header_defects(files).collect()}
    want = {(r.filename, d) for r in files.collect() for d in model.header_defects(r.content)}
    assert got == want


def test_suffix_filter_is_pushed_to_scan(spark):
    df = jobs.list_message_files(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(path,.txt)" in plan


def test_scan_raw_folder(spark, tmp_path):
    from epistle.sources import scan_message_files

    (tmp_path / "box" / "inbox").mkdir(parents=True)
    (tmp_path / "box" / "inbox" / "1.txt").write_text(MESSAGES["plain.txt"], newline="")
    (tmp_path / "box" / "inbox" / "2.cat").write_text("1,2,3\n")
    (tmp_path / "box" / "inbox" / "3.TXT").write_text(MESSAGES["plain.txt"], newline="")
    rows = scan_message_files(spark, str(tmp_path)).collect()
    assert len(rows) == 1 and rows[0].filename.endswith("/box/inbox/1.txt")
    assert rows[0].content == MESSAGES["plain.txt"]
    rec = extract.extract_mail(scan_message_files(spark, str(tmp_path))).first()
    assert rec.sender == "ana@example.com"


def test_late_arrival_by_folder(spark):
    from collections import defaultdict

    from epistle.plans import jobs as plan_jobs

    folder = data_dir("sf0.01")
    delays = defaultdict(list)
    for r in read_mail_files(spark, f"{folder}/mail_files.parquet").collect():
        if not r.path.endswith(".txt"):
            continue
        ms = model.extract(r.path, r.content)["date"]
        if ms is not None:
            parts = r.path.split("/")
            delays[(parts[1], parts[2])].append(int(r.modified.timestamp() * 1000) - ms)
    got = {(r.mailbox, r.folder): r for r in plan_jobs.late_arrival_by_folder(spark, folder).collect()}
    assert set(got) == set(delays)
    for key, ds in delays.items():
        row = got[key]
        assert row.files == len(ds)
        assert row.late_files == sum(1 for d in ds if d > 86_400_000)
        below = sum(1 for d in ds if d < row.median_delay_ms)
        upto = sum(1 for d in ds if d <= row.median_delay_ms)
        assert below - 0.01 * len(ds) <= 0.5 * len(ds) <= upto + 0.01 * len(ds) + 1


def test_long_address_lists(spark):
    # Made-up headers: one entry of 100,000 characters, and a list joined by semicolons.
    values = ["x" * 100_000, "; ".join(f"p{i}@example.com" for i in range(5_000)), '"Last, First" <a@example.com>, b@example.com']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.e for r in df.select("i", headers.address_entries(F.col("v")).alias("e")).collect()}
    assert got == {0: [values[0]], 1: [values[1]], 2: ['"Last, First" <a@example.com>', "b@example.com"]}


def test_header_value_loses_one_carriage_return_only(spark):
    df = spark.createDataFrame([("A: one\r\r\nB: two\u2028\r",)], "v string")
    got = df.select(headers.header_lines(F.col("v")).alias("h")).first().h
    assert [tuple(h) for h in got] == [("a", "one\r"), ("b", "two\u2028")]


@pytest.mark.parametrize("job", [
    archive.late_file_arrivals,
    archive.late_arrival_by_folder,
    lambda files: extract.extract_mail(message_files(files)).where("date is not null"),
])
def test_conditions_on_the_date_read_each_message_once(spark, job):
    files = spark.createDataFrame([], MAIL_FILE_SCHEMA)
    assert job(files)._jdf.queryExecution().optimizedPlan().toString().count("split(content") == 1
