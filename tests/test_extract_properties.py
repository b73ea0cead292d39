"""Property check: extraction of generated messages equals the plain-Python reading."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import mail_parser_model as model
from epistle.operators import extract

# Made-up addresses, subjects and dates for generated test messages.
ADDRESSES = ["ann@example.com", "Ann@example.com", '"Doe, Jane" <jane@example.com>', "bo@example.org", " ", ""]
SUBJECTS = ["plan", "Re: plan", "", "=?utf-8?B?Y2Fmw6k=?=", "=?iso-8859-1?Q?caf=E9_ok?=", "a=?x", "RE: re:Budget"]
DATES = [
    "Mon, 5 Mar 2001 19:23:00 -0800 (PST)",
    "5 Mar 2001 19:23:00 GMT",
    "Tue,  6 Mar 2001 01:02:03 +0530",
    "31 Feb 2001 10:00:00 +0000",
    "Mon, 5 Mar 2001",
    "03/05/2001 10:00",
    "",
]
NAMES = ["From", "from", "FROM", "To", "to", "Cc", "CC", "Bcc", "Subject", "subject", "Date", "X-To", "Sender"]

address_list = st.lists(st.sampled_from(ADDRESSES), max_size=4).map(", ".join)


@st.composite
def messages(draw):
    lines = []
    for _ in range(draw(st.integers(0, 8))):
        name = draw(st.sampled_from(NAMES))
        lower = name.lower()
        if lower == "date":
            value = draw(st.sampled_from(DATES))
        elif lower == "subject":
            value = draw(st.sampled_from(SUBJECTS))
        else:
            value = draw(address_list)
        sep = draw(st.sampled_from([": ", ":", ":\t", ":  "]))
        line = f"{name}{sep}{value}"
        if draw(st.booleans()) and "," in value:
            head, tail = value.split(",", 1)
            line = f"{name}{sep}{head},\r\n\t{tail}"
        lines.append(line)
    eol = draw(st.sampled_from(["\r\n", "\n"]))
    body = draw(st.sampled_from(["", "hello\n", "To: body@example.com\nSubject: body\n"]))
    return eol.join(lines) + eol + eol + body


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(messages(), min_size=1, max_size=12))
def test_extraction_matches_plain_reading(spark, contents):
    rows = [(f"m{i}.txt", c) for i, c in enumerate(contents)]
    df = spark.createDataFrame(rows, "filename string, content string")
    got = {r.filename: r.asDict() for r in extract.extract_mail(df).collect()}
    for name, content in rows:
        assert got[name] == model.extract(name, content), content
    defects = {(r.filename, r.defect) for r in extract.header_defects(df).collect()}
    assert defects == {(n, d) for n, c in rows for d in model.header_defects(c)}
