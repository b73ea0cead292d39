"""Licence texts and notices inside documents.

Documents are cut into overlapping windows of shingles, in one width for each
length of template, so that every stretch as long as a template lies whole in a
window.  MinHash bands of the windows retrieve templates, and exact shingle
containment verifies them.  Shingles that stand in no template are left out of
the windows first: they can match nothing, and most windows are empty without them.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistle.llm.shingles import shingle_hashes
from epistle.llm.storage import stored

SHINGLE_WORDS = 5
MISSED = 1e-6  # greatest chance that no band of a matching window meets its template

# Short notices and the standard headers of common licences.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-2.0", "GNU General Public License, version 2."),
    ("GPL-3.0", "GNU General Public License, version 3."),
    (
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("AGPL", "under the terms of the GNU Affero General Public License"),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License."),
]

def full_texts() -> list[tuple[str, str]]:
    """(license, text) of the licences that are kept whole beside this module."""
    return [(p.stem, p.read_text()) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def band_count(least: float) -> int:
    """How many one-hash bands leave at most MISSED of the matches without a collision.

    A window is at most one and a half times as long as its template, so with a
    share `least` of the template in it, the two are at least this similar.
    """
    similarity = least / (1.5 + 1 - least)
    return math.ceil(math.log(MISSED) / math.log(1 - similarity))


def _windows(at: Column, size: Column) -> Column:
    """Numbers of the windows over position `at`; each starts size // 2 + 1 after the one before."""
    step, width = F.floor(size / 2) + 1, size + F.floor(size / 2)
    return F.sequence(F.greatest(F.floor((at - width) / step) + 1, F.lit(0)), F.floor(at / step))


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    templates: list[tuple[str, str]] | None = None,
    least: float = 0.8,
) -> DataFrame:
    """(doc_id, license, containment): licences of which a template stands in the document, best match each.

    containment is the share of the template's distinct five-word shingles in a
    stretch of text at most one and a half times its length; shingles scattered
    over a longer text do not add up.  Case and punctuation do not matter.  Null
    and wordless texts hold none, and neither does an empty table.  Rows that
    repeat both key and text count once; other columns are ignored.

    `templates` are (license, text) pairs, by default `NOTICES` and `full_texts()`.
    Only shingles that stand in a template are shuffled.
    """
    rows = docs.sparkSession.createDataFrame(templates or NOTICES + full_texts(), "license string, template string")
    rows = rows.withColumn("shingles", shingle_hashes(F.col("template"), SHINGLE_WORDS))
    rows = rows.select("license", F.size("shingles").alias("size"), F.array_distinct("shingles").alias("shingles"))
    # Written, so that Spark knows the size of the templates when it joins them.
    known = stored(rows.where("size > 0").withColumn("template", F.xxhash64("license", "shingles")), "license-templates")

    bands = range(band_count(least))
    smallest = F.array(*[F.min(F.xxhash64("shingle", F.lit(band))) for band in bands]).alias("signature")

    lengths = known.select("size", F.explode("shingles").alias("shingle")).distinct()
    # Hashed before the shingles become rows, or each row would carry the text and hash it again.
    texts = docs.select(
        F.col(key).alias("doc_id"), F.xxhash64(text).alias("version"), shingle_hashes(F.col(text), SHINGLE_WORDS).alias("shingles")
    )
    places = texts.select("doc_id", "version", F.posexplode("shingles").alias("at", "shingle")).join(lengths, "shingle")
    windows = (
        places.withColumn("window", F.explode(_windows(F.col("at"), F.col("size"))))
        .groupBy("doc_id", "version", "size", "window")
        .agg(F.collect_set("shingle").alias("held"), smallest)
    )

    signed = known.select("template", "size", F.explode("shingles").alias("shingle")).groupBy("template", "size").agg(smallest)
    signed = signed.select("template", "size", F.col("signature").alias("whole"), F.posexplode("signature").alias("band", "value"))
    met = windows.select("*", F.posexplode("signature").alias("band", "value")).join(signed, ["size", "band", "value"])
    # A window and a template may agree on several bands; the first one counts.
    first = F.array_position(F.zip_with("signature", "whole", lambda a, b: a == b), True) - 1
    found = met.where(F.col("band") == first).join(known.select("template", "license", "shingles"), "template")
    share = F.size(F.array_intersect("held", "shingles")) / F.size("shingles")
    matches = found.select("doc_id", "version", "license", share.alias("containment")).where(F.col("containment") >= least)
    return matches.groupBy("doc_id", "version", "license").agg(F.max("containment").alias("containment")).drop("version")
