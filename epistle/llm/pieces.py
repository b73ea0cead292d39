"""Cutting text where no vocabulary piece can reach across.

SentencePiece writes a space as U+2581 and puts one before the text.  Where no
piece holds that marker behind another character, a text can be cut before each
run of spaces and every part encoded by itself.
"""

from __future__ import annotations

import re

MARKER = "▁"
_SPACED_PART = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")


def spaced_parts(text: str) -> list[str]:
    """Parts of ' ' + text, each a run of spaces and what follows it; an empty text has none."""
    return _SPACED_PART.findall(" " + text) if text else []
