"""Licences of files: sparse TF-IDF cosine to notice templates, then inheritance along directories.

Every line of a file is a sparse vector over the words of the templates, and so is the text of all
its notice lines together. Around each word such as "license", as many words as a template has are
compared with it too, for notices inside longer lines or over several lines. Word weights come from
the whole collection. An SPDX line states its licence exactly. A file without a notice of its own takes
the licence of the nearest directory above it that holds a licence file. Everything is a DataFrame expression.
"""

from __future__ import annotations

import re
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual notices, file headers and titles of common licences, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("LicenseRef-all-rights-reserved", "All rights reserved"),
    ("AGPL-3.0-only", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0-only", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.1-only", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *((f"{name}-or-later", f"under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, "
       f"either version {version} of the License, or (at your option) any later version")
      for name, kind, version in (("AGPL-3.0", "Affero ", "3"), ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"),
                                  ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"))),
)
#: Titles that say something only as a line of their own.
TITLES = (("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSL-1.0", "Boost Software License - Version 1.0"),
          ("CC0-1.0", "CC0 1.0 Universal"), ("EPL-2.0", "Eclipse Public License - v 2.0"), ("ISC", "ISC License"), ("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"),
          ("MPL-2.0", "Mozilla Public License Version 2.0"))
#: A line that names its licence, or an expression of several.
SPDX = r"SPDX-License-Identifier:\s*([\w.+()-]+(?: +(?:AND|OR|WITH) +[\w.+()-]+)*)"
#: Says least: it often stands beside the licence that a file is under.
RESERVED = "LicenseRef-all-rights-reserved"
#: Words that a line needs at least one of to be a notice.
MARKERS = r"(?i)\b(licen[sc]ed?|rights reserved|permission|redistribution|unencumbered|cc0)\b"
#: The words among these around which notices are looked for.
_ANCHOR = "^(licen[sc]ed?|rights|permission|redistribution|unencumbered)$"
#: The two BSD licences begin alike. The shorter one has conditions, or a title, but not the third condition.
_TWO_CLAUSES = r"(?is)^(?!.*\bendorse\s+(?:\W*\s)?or\s+(?:\W*\s)?promote\b).*(?:\bredistributions\s+(?:\W*\s)?in\s+(?:\W*\s)?binary\b|\bBSD[ -]2-clause\b)"
#: Names, without an ending, of files that speak for their directory and all below it.
LICENCE_FILES = r"(?i)^(licen[sc]e|copying|notice)([-_.][^/]*)?$"


def _words(text: Column) -> Column:
    """Lower-case words and version numbers, empty strings left out."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda w: w != "")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _doubles(values: list[float]) -> str:
    return f"array({', '.join(f'{v!r}D' for v in values)})"


def scan_notices(files: DataFrame, least: float = 0.75, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """Licence that each file states itself: path, licence, cosine; only files with one are returned.

    files: path and text. The word weights log(1 + files / files with the word) count all files.
    Null and empty texts state nothing. An SPDX line counts before other notices, and "all rights
    reserved" after them. Of several notices the closest counts, of equally close ones the last by
    name. A BSD notice that stops before its conditions counts as BSD-3-Clause. Files that share a path give one row.
    """
    parsed = [(name, re.findall(r"\w+(?:\.\w+)*", text.lower())) for name, text in (*templates, *TITLES)]
    terms = sorted({w for _, words in parsed for w in words})
    vocabulary = F.array(*map(F.lit, terms))
    # One pass counts all files, and for each template word the files that hold it.
    held = F.coalesce(F.array_intersect(_words(F.col("text")), vocabulary), F.array().cast("array<string>"))
    counted = dict(files.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("word"))
                   .groupBy("word").count().collect())
    total = counted.get("", 0)
    weights = [log(1 + total / max(1, counted.get(t, 0))) for t in terms]

    # Code 0 is a word of no template; it weighs as one that a single file holds.
    strange = log(1 + total)
    squares = F.expr(_doubles([strange ** 2, *(w * w for w in weights)]))
    described = []
    for i, (name, words) in enumerate(parsed):
        own = [words.count(t) * w for t, w in zip(terms, weights)]
        size = sum(v * v for v in own) ** 0.5 or 1.0
        anchor = next((at for at, word in enumerate(words) if re.match(_ANCHOR, word)), 0)
        described.append(f"named_struct('licence', '{name}', 'before', {anchor}, 'words', {len(words)}, 'inside', {i < len(templates)}, "
                         f"'values', {_doubles([0.0, *(v * w / size for v, w in zip(own, weights))])})")
    known = F.expr(f"array({', '.join(described)})")

    def codes(words: Column) -> Column:
        return F.transform(words, lambda w: F.array_position(vocabulary, w).cast("int"))

    def length(line: Column) -> Column:
        known_words = F.filter(F.array_distinct(line), lambda c: c > 0)
        return F.sqrt(_sum(F.transform(known_words, lambda c: F.get(squares, c) * F.pow(F.size(F.filter(line, lambda d: d == c)), F.lit(2))))
                      + F.size(F.filter(line, lambda c: c == 0)) * strange ** 2)

    def compared(line: Column, template: Column) -> Column:
        """Cosine and licence. The costly exact length is only worked out where a lower bound of it lets the cosine reach ``least``."""
        product = _sum(F.transform(line, lambda c: F.get(template["values"], c)))
        shortest = F.sqrt(_sum(F.transform(line, lambda c: F.get(squares, c))))
        near = (product > 0) & (product >= (least - 1e-9) * shortest)
        return F.struct(F.when(near, product / length(line)).alias("cosine"), template["licence"].alias("licence"))

    def inside(template: Column) -> Column:
        """The template's cosine to as many words, laid so that the word at ``at`` is in the same place."""
        first = F.col("at") - template["before"]
        part = F.slice("line", F.greatest(first, F.lit(1)), F.greatest(template["words"] + F.least(first - 1, F.lit(0)), F.lit(0)))
        return compared(part, template)

    concerned = files.filter(F.col("text").rlike(MARKERS)).select("path", "text")
    lines = F.filter(F.split("text", r"\R"), lambda line: line.rlike(MARKERS))
    whole = (concerned.select("path", lines.alias("lines"))
             .select("path", F.explode(F.array_distinct(F.concat("lines", F.array(F.array_join("lines", " "))))).alias("line"))
             .select("path", codes(_words(F.col("line"))).alias("line"))
             .select("path", F.array_max(F.transform(known, lambda t: compared(F.col("line"), t))).alias("best")))
    # Only the words that a template can reach from an anchor are kept with it.
    reach = max(len(words) for _, words in parsed)
    anchors = F.filter(F.transform("words", lambda w, i: F.when(w.rlike(_ANCHOR), i + 1)), lambda i: i.isNotNull())
    around = (concerned.select("path", _words(F.col("text")).alias("words")).select("path", "words", anchors.alias("anchors"))
              .select("path", F.explode(F.array_distinct(F.transform("anchors", lambda i: F.struct(
                  F.least(i, F.lit(reach + 1)).alias("at"),
                  F.slice("words", F.greatest(i - reach, F.lit(1)), F.lit(2 * reach)).alias("words"))))).alias("near"))
              .select("path", "near.at", codes(F.col("near.words")).alias("line"))
              .select("path", F.array_max(F.transform(F.filter(known, lambda t: t["inside"]), inside)).alias("best")))
    stated = F.regexp_extract("text", SPDX, 1)
    exact = concerned.filter(stated != "").select("path", F.struct(F.lit(1.0).alias("cosine"), stated.alias("licence")).alias("best"), F.lit(2).alias("rank"))
    two_clauses = concerned.filter(F.col("text").rlike("(?i)redistribution|2-clause") & F.col("text").rlike(_TWO_CLAUSES)).select(
        "path", F.lit(None).alias("best"), F.lit(-1).alias("rank"), F.lit(True).alias("two"))
    rank = F.when(F.col("best.licence") == RESERVED, 0).otherwise(1)
    found = (whole.union(around).filter(F.col("best.cosine") >= least).withColumn("rank", rank).union(exact)
             .withColumn("two", F.lit(False)).union(two_clauses)
             .groupBy("path").agg(F.max(F.struct("rank", "best")).alias("found"), F.max("two").alias("two")).filter("found.best is not null"))
    short = F.col("two") & (F.col("found.rank") == 1) & (F.col("found.best.licence") == "BSD-3-Clause")
    return found.select("path", F.when(short, "BSD-2-Clause").otherwise(F.col("found.best.licence")).alias("licence"), "found.best.cosine")


def _directory(path: Column) -> Column:
    """Everything before the last slash; the top directory is the empty string."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licences(files: DataFrame, least: float = 0.75, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """Licence of every file: path, licence, cosine, origin ("notice", "inherited" or "none") and licence_path.

    A licence file (LICENSE, COPYING or NOTICE, with any ending) speaks for its directory and all
    below, up to the next one. Of several in one directory the closest to its template counts, of
    equally close ones the last by name. Each input row gives one row. A file without a path can
    have a notice, but inherits nothing.
    """
    stated = scan_notices(files.select("path", "text"), least, templates)
    own = stated.select("path", F.struct("cosine", "licence").alias("own"))
    holders = (stated.filter(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILES))
               .groupBy(_directory(F.col("path")).alias("above"))
               .agg(F.max(F.struct("cosine", "licence", "path")).alias("holder")))
    # Directories are far fewer than files, and their depth bounds the steps of each.
    parts = F.split("directory", "/")
    steps = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (files.select(_directory(F.col("path")).alias("directory")).distinct().filter("directory is not null")
                 .select("directory", F.explode(F.array_distinct(F.concat(steps, F.array("directory")))).alias("above"))
                 .join(holders, "above").groupBy("directory")
                 .agg(F.max_by("holder", F.length("above")).alias("holder")))
    found = (files.select("path").withColumn("directory", _directory(F.col("path")))
             .join(own, "path", "left").join(inherited, "directory", "left"))
    return found.select(
        "path", F.coalesce("own.licence", "holder.licence").alias("licence"),
        F.coalesce("own.cosine", "holder.cosine").alias("cosine"),
        F.when(F.col("own").isNotNull(), "notice").when(F.col("holder").isNotNull(), "inherited")
        .otherwise("none").alias("origin"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("holder.path")).alias("licence_path"))
