"""Column expressions that read message headers inside the JVM.

A message is a header block, one empty line and a body.  Everything here is a
built-in Spark expression (regular expressions, array lambdas, casts), so
extraction is a single narrow projection with whole-stage code generation and
no Python in the data path.

Line rules: the header block ends at the first empty line (LF, optional CR,
LF).  A header line that begins with a space or tab continues the line before
it; unfolding deletes the line break and keeps the white space.  Header names
match in any case and the first occurrence of a name wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epistle.schema import FIRST_LINE_CONTINUATION, MISPLACED_ENVELOPE, MISSING_SEPARATOR

# Boundary between header block and body: an empty line, or an empty first line.
_BLOCK_END = r"(?:^|\n)\r?\n"

# A line break followed by a continuation line.
_FOLD = r"\r?\n(?=[ \t])"

# Month abbreviations in calendar order, three letters each.
_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# 'd Mon yyyy HH:mm:ss zone', optionally after a day name and comma and before
# a comment in parentheses; runs of spaces or tabs separate the fields.
_DATE = (
    r"^(?:[A-Za-z]+,)?[ \t]*(\d{1,2})[ \t]+([A-Za-z]{3})[ \t]+(\d{4})[ \t]+"
    r"(\d{1,2}):(\d{2}):(\d{2})[ \t]+([+-]\d{4}|GMT|UT)(?:[ \t]*\(.*\))?[ \t]*$"
)

# An RFC 2047 encoded word: =?charset?B-or-Q?text?=
_ENCODED_WORD = r"=\?([^?]+)\?([BbQq])\?([^?]*)\?="

# One comma-separated entry, where commas inside double quotes do not split;
# an unclosed quote runs to the end of the value.  The possessive repeat never
# goes back, so an entry of any length is matched without recursion.
_ENTRY = r',((?:[^,"]|"[^"]*(?:"|\z))*+)'

# A header line 'Name:value' whose name is non-empty and has no spaces.
HEADER_LINE = r"^([^: \t\r\n]+):"


def worked_out_once(value: Column) -> Column:
    """The value itself, for use in a `select`; conditions set on it later do not work it out again.

    Spark moves a filter below the projection that makes its columns and so
    repeats their expressions, once for each mention; it does not do so with
    the rows of an exploded array.
    """
    return F.explode(F.array(value))


def split_message(content: Column) -> tuple[Column, Column]:
    """(header block, body) of a message; the body is '' when there is no empty line."""
    parts = F.split(content, _BLOCK_END, 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def header_block(content: Column) -> Column:
    return F.get(F.split(content, _BLOCK_END, 2), 0)


def message_body(content: Column) -> Column:
    return F.coalesce(F.get(F.split(content, _BLOCK_END, 2), 1), F.lit(""))


def unfold(block: Column) -> Column:
    """Join continuation lines to the line before them."""
    return F.regexp_replace(block, _FOLD, "")


def header_value(unfolded: Column, name: str) -> Column:
    """Value of the first header called `name` (any case); null when absent.

    Leading spaces and tabs and a trailing CR are dropped.
    """
    pattern = rf"(?dim)^{name}:[ \t]*([^\n]*?)\r?$"
    return F.get(F.regexp_extract_all(unfolded, F.lit(pattern), 1), 0)


def header_lines(unfolded: Column) -> Column:
    """Array of struct(name, value) for every 'Name:value' line, in order."""
    lines = F.split(unfolded, "\n")
    headers = F.filter(lines, lambda line: line.rlike(HEADER_LINE))
    return F.transform(
        headers,
        lambda line: F.struct(
            F.lower(F.regexp_extract(line, HEADER_LINE, 1)).alias("name"),
            F.regexp_extract(line, r"(?d)^[^:]*:[ \t]*([^\n]*?)\r?$", 1).alias("value"),
        ),
    )


def address_entries(value: Column) -> Column:
    """Comma-separated entries of a header value, trimmed of spaces and tabs.

    Commas inside double quotes do not split.  Empty entries are kept, so the
    first element is the first entry as written; null value gives [].
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(_ENTRY), 1)
    trimmed = F.transform(raw, lambda e: F.btrim(e, F.lit(" \t")))
    return F.coalesce(trimmed, F.array().cast("array<string>"))


def sender_address(from_value: Column) -> Column:
    """First From entry as written, or null when missing or blank."""
    first = F.get(address_entries(from_value), 0)
    return F.when(first != "", first)


def recipient_list(to_value: Column, cc_value: Column, bcc_value: Column) -> Column:
    """Distinct non-empty To, Cc and Bcc entries in order of first appearance."""
    entries = F.concat(address_entries(to_value), address_entries(cc_value), address_entries(bcc_value))
    return F.array_distinct(F.filter(entries, lambda e: e != ""))


def parse_date(value: Column) -> Column:
    """struct(ms, day) from a Date value.

    ms is epoch milliseconds of the instant; day is the calendar day written in
    the header, i.e. in the sender's own offset.  Both are null when the value
    is missing or does not parse to a real instant.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(value, _DATE, i)

    matched = F.coalesce(value.rlike(_DATE), F.lit(False))
    pos = F.instr(F.lit(_MONTHS), F.initcap(part(2)))
    month = F.when((pos > 0) & (pos % 3 == 1), F.floor((pos + 2) / 3).cast("int"))
    zone = F.when(part(7).isin("GMT", "UT"), F.lit("+0000")).otherwise(part(7))
    text = F.format_string(
        "%s-%02d-%02d %02d:%s:%s %s",
        part(3),
        month,
        part(1).cast("int"),
        part(4).cast("int"),
        part(5),
        part(6),
        zone,
    )
    ts = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z"))
    ms = F.when(matched & month.isNotNull(), F.unix_millis(ts))
    day = F.when(ms.isNotNull(), F.substring(text, 1, 10))
    return F.struct(ms.alias("ms"), day.alias("day"))


def utc_datetime(ms: Column) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall clock of epoch milliseconds.

    Pure arithmetic on a zone-less timestamp, so the session time zone never
    enters the result.
    """
    return F.timestamp_add("MILLISECOND", ms, F.expr("timestamp_ntz'1970-01-01 00:00:00'"))


def day_in_zone(ms: Column, tz: str) -> Column:
    """yyyy-MM-dd of epoch milliseconds in time zone `tz`."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_datetime(ms))
    return local.cast("date").cast("string")


def _decode_encoded_word(word: Column) -> Column:
    charset = F.lower(F.regexp_extract(word, _ENCODED_WORD, 1))
    kind = F.upper(F.regexp_extract(word, _ENCODED_WORD, 2))
    text = F.regexp_extract(word, _ENCODED_WORD, 3)
    # Q form: '=XX' is a byte, '_' a space, anything else itself.
    pieces = F.regexp_extract_all(text, F.lit(r"=[0-9A-Fa-f]{2}|[^=]|="), 0)
    hex_digits = F.array_join(
        F.transform(
            pieces,
            lambda p: F.when(F.length(p) == 3, F.substring(p, 2, 2))
            .when(p == "_", F.lit("20"))
            .otherwise(F.hex(F.encode(p, "UTF-8"))),
        ),
        "",
    )
    raw = F.when(kind == "B", F.try_to_binary(text, F.lit("base64"))).otherwise(F.unhex(hex_digits))
    decoded = (
        F.when(charset.isin("utf-8", "utf8"), F.make_valid_utf8(raw.cast("string")))
        .when(charset.isin("iso-8859-1", "latin1", "latin-1"), F.decode(raw, "ISO-8859-1"))
    )
    return F.coalesce(decoded, word)


def decode_encoded_words(value: Column) -> Column:
    """Replace each encoded word (utf-8 or iso-8859-1, B or Q) by its text.

    Bytes invalid in the charset become U+FFFD; text between encoded words,
    white space included, stays as written.
    """
    plain = F.split(value, _ENCODED_WORD, -1)
    words = F.regexp_extract_all(value, F.lit(_ENCODED_WORD), 0)
    joined = F.concat(
        F.get(plain, 0),
        F.array_join(
            F.transform(words, lambda w, i: F.concat(_decode_encoded_word(w), F.get(plain, i + 1))),
            "",
        ),
    )
    return F.when(value.contains("=?"), joined).otherwise(value)


def structure_defects(block: Column) -> Column:
    """Labels of a broken header block (checked before unfolding), in report order.

    A first line starting with space or tab is a continuation of nothing; a
    line after the first starting with 'From ' is a stray envelope line; a line
    that is neither a header, a continuation, an envelope line nor empty means
    the separator between headers and body is missing.  Each test is one
    regular-expression scan of the block.
    """
    first_cont = block.rlike(r"^[ \t]")
    misplaced = block.rlike(r"\nFrom ")
    broken = block.rlike(r"(?dm)^(?![^: \t\r\n]+:)(?![ \t])(?!From )(?!\r?$)")
    return F.array_compact(
        F.array(
            F.when(first_cont, F.lit(FIRST_LINE_CONTINUATION)),
            F.when(misplaced, F.lit(MISPLACED_ENVELOPE)),
            F.when(broken, F.lit(MISSING_SEPARATOR)),
        )
    )
