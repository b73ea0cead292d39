"""Column expressions: header parsing, subject keys, text splitting and time labels."""

from epistle.functions.headers import (
    address_entries,
    day_in_zone,
    decode_encoded_words,
    header_block,
    header_lines,
    header_value,
    message_body,
    parse_date,
    recipient_list,
    sender_address,
    split_message,
    structure_defects,
    unfold,
    utc_datetime,
)
from epistle.functions.text import (
    duration_text,
    instant_text,
    space_words,
    subject_words,
    text_lines,
    thread_key,
    words_contained,
)

__all__ = [
    "address_entries",
    "day_in_zone",
    "decode_encoded_words",
    "duration_text",
    "header_block",
    "header_lines",
    "header_value",
    "instant_text",
    "message_body",
    "parse_date",
    "recipient_list",
    "sender_address",
    "space_words",
    "split_message",
    "structure_defects",
    "subject_words",
    "text_lines",
    "thread_key",
    "unfold",
    "utc_datetime",
    "words_contained",
]
