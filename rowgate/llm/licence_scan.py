"""Recognise known licences by their canonical text.

A line is put in canonical form: small letters, words only, one spelling for
words with several.  Copyright lines and empty lines go.  The remaining lines
of a text, joined, are its canonical form.  Notices of one line are looked up by
digest, among single lines and entire texts.

Full licences and longer notices are found anywhere in a text, however its
lines are broken, by their core: the terms without title, copyright and
appendix.  A text that holds the core and nothing beyond the licence is whole.

A missing text holds no licence.  Known licences are a table, one row a text.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pairs of equivalent spellings, as parts of words.
SPELLINGS = (
    ("licenc", "licens"), ("organis", "organiz"), ("authoris", "authoriz"), ("recognis", "recogniz"),
    ("favour", "favor"), ("behaviour", "behavior"), ("non commercial", "noncommercial"), ("sub license", "sublicense"),
    ("https", "http"), ("merchantibility", "merchantability"),
)

#: Full texts of common licences, one file for each identifier.
TEXTS = Path(__file__).parent / "licence_texts"

#: Common licence notices, by identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any
later version."""),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version."""),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any
later version."""),
)


def core_of(text: str) -> str | None:
    """The terms of a licence or longer notice without title, copyright and appendix; none for a single line."""
    if "\n" not in text.strip():
        return None
    parts = re.split(r"\n\s*\n", re.split(r"END OF TERMS AND CONDITIONS", text)[0].strip())
    while len(parts) > 1 and (len(parts[0].split()) < 12 or parts[0].lstrip().startswith("Copyright (")):
        parts.pop(0)
    return "\n\n".join(parts)


def known_licences(spark: SparkSession) -> DataFrame:
    """The notices above and the full texts as ``(licence, text, core)``."""
    texts = [*NOTICES, *((path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt")))]
    return spark.createDataFrame([(name, text, core_of(text)) for name, text in texts], "licence string, text string, core string")


def canonical_lines(text: Column) -> Column:
    """The canonical lines of a text that say something other than whose copyright it is."""
    plain = F.replace(F.lower(text), F.lit("&"), F.lit(" and "))
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    for other, chosen in SPELLINGS:
        plain = F.replace(plain, F.lit(other), F.lit(chosen))
    lines = F.transform(F.split(plain, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(r"^(copyright( c| \d|$)|c \d{4}|all rights reserved$)"))


def canonical_text(lines: Column) -> Column:
    """Canonical lines as one text with a blank at either end."""
    joined = F.concat(F.lit(" "), F.array_join(lines, " "), F.lit(" "))
    for other, chosen in SPELLINGS:
        if " " in other:  # may have stood on two lines
            joined = F.replace(joined, F.lit(other), F.lit(chosen))
    return joined


def find_licences(docs: DataFrame, known: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, licences, whole)`` for every document: licences found, and those that are the entire text."""
    canonical = lambda column: canonical_text(canonical_lines(F.col(column)))
    notices = known.where("core is null").select("licence", F.md5(canonical("text")).alias("digest")).distinct()
    longer = known.where("core is not null").select("licence", canonical("text").alias("full"), canonical("core").alias("core"))
    lines = docs.select(F.col(key).alias("key"), canonical_lines(F.col(text)).alias("lines"))

    units = F.concat(F.array(F.struct(canonical_text(F.col("lines")).alias("unit"), F.lit(True).alias("whole"))),
                     F.transform("lines", lambda line: F.struct(F.concat(F.lit(" "), line, F.lit(" ")).alias("unit"),
                                                                F.lit(False).alias("whole"))))
    by_line = (lines.select("key", F.inline(units)).select("key", "whole", F.md5("unit").alias("digest"))
               .join(notices, "digest").select("key", "licence", "whole"))
    within = (lines.select("key", canonical_text(F.col("lines")).alias("unit"))
              .join(F.broadcast(longer), F.contains("unit", "core"))
              .select("key", "licence", F.contains("full", "unit").alias("whole")))
    found = by_line.unionByName(within).groupBy("key").agg(
        F.array_sort(F.collect_set("licence")).alias("licences"),
        F.array_sort(F.collect_set(F.when(F.col("whole"), F.col("licence")))).alias("whole"))
    none = F.array().cast("array<string>")
    keys = docs.select(F.col(key).alias("own"))
    return keys.join(found, F.col("own").eqNullSafe(F.col("key")), "left").select(
        F.col("own").alias(key), F.coalesce("licences", none).alias("licences"), F.coalesce("whole", none).alias("whole"))
