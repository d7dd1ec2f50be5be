"""Licence of each file of a code base: from its own notice, or from the folder it lies in.

The comment at the head of a file, the whole text of a licence file, and single lines that speak of
a licence are compared with licence texts, standard headers and usual notices by TF-IDF cosine. A
licence file sets the licence of its folder; a file without a notice of its own takes that of the nearest
folder above it that has one."""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm import tables

#: Usual wordings of licence notices, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-2-Clause", "Use of this source code is governed by a BSD 2-Clause license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: What a single line holds that may be a notice.
NOTICE = r"(?i)licen[cs]|spdx|permission is hereby|public domain"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"

#: What begins a comment of one line, and what begins and ends a longer one.
COMMENT_LINE = ("#", "//", "--", ";", "%", "!", "'", "..", "dnl ", "rem ", "REM ", "<?")
COMMENT_BLOCK = {"/*": "*/", "<!--": "-->", '"""': '"""', "'''": "'''", "{-": "-}", "(*": "*)"}


def known_texts() -> list[tuple[str, str]]:
    """Licence and text of all templates: usual notices, licence texts and standard headers."""
    stored = [(f.name.removesuffix(".txt").removesuffix(".header"), f.read_text("utf-8")) for f in resources("geosift.llm").joinpath("licence_texts").iterdir()]
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in [*TEMPLATES, *stored]})]
    return sorted({*TEMPLATES, *stored, *tags})


def head_comments(text: str | None) -> list[str]:
    """The comments before the first line of code: all together, and each that an empty line ends."""
    parts: list[list[str]] = [[]]
    end = None
    for line in (text or "").split("\n"):
        line = rest = line.strip()
        if end is None:
            start = next((s for s in COMMENT_BLOCK if line.startswith(s)), None)
            if start:
                end, rest = COMMENT_BLOCK[start], line[len(start) :]
            elif not line:
                parts.append([])
            elif not line.startswith(COMMENT_LINE):
                break
        parts[-1].append(line)
        if end and end in rest:
            end = None
    found = ["\n".join(p) for p in parts if any(p)]
    return list(dict.fromkeys(["\n".join(found), *found])) if found else []


def terms(text: str) -> Column:
    """Lower-case words and version numbers of a column."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|\d+(?:\.\d+)*"), F.lit(0))


def matched(lines: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """The most similar template of each line or longer text: `line` (its MD5), `licence`, `score`
    (at least `least`).

    `lines` has each different text once, with its number `n` in the corpus; `templates` has
    licence and notice. Document frequencies count all texts and templates. Repeated terms count
    by the logarithm, or common words would make all long texts similar. Ties go to the licence
    that comes first by name."""
    every = lines.select("line", "n", F.lit("").alias("licence")).unionAll(
        templates.select(F.col("notice").alias("line"), F.lit(1).cast("long").alias("n"), "licence")
    )
    words = every.select(F.md5("line").alias("line"), "n", "licence", F.explode(terms("line")).alias("term"))
    words = words.groupBy("line", "n", "licence", "term").agg((1 + F.log(F.count(F.lit(1)))).alias("tf"))
    total = every.agg(F.sum("n")).first()[0]
    idf = words.groupBy("term").agg((1 + F.log((total + 1) / (F.sum("n") + 1))).alias("idf"))
    weighed = words.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weighed.groupBy("line", "licence").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    unit = weighed.join(norms, ["line", "licence"]).select("line", "licence", "term", (F.col("weight") / F.col("norm")).alias("weight"))
    known = unit.where("licence <> ''").select(F.col("line").alias("notice"), "licence", "term", F.col("weight").alias("other"))
    cosine = unit.where("licence = ''").drop("licence").join(F.broadcast(known), "term").groupBy("line", "licence", "notice").agg(F.sum(F.col("weight") * F.col("other")).alias("score"))
    best = cosine.where(F.col("score") >= least).groupBy("line").agg(F.min(F.struct((-F.round("score", 9)).alias("rank"), "licence")).alias("best"))
    return best.select("line", F.col("best.licence").alias("licence"), (-F.col("best.rank")).alias("score"))


def scan(files: DataFrame, keep: list[str], path: str = "path", text: str = "text", templates: DataFrame | None = None, least: float = 0.6) -> DataFrame:
    """`row` (the columns `keep`), `licence`, `score` and `folder` for each file.

    `score` is null for an inherited licence, `folder` is where that comes from. All are null if
    neither the file nor a folder above it has one. A whole comment or licence file counts before
    its single lines, and of several notices the most similar; of several licence files in a folder the first by name of the licence. Null paths inherit
    nothing, null texts have no notice, repeated rows each have their result."""
    spark = files.sparkSession
    if templates is None:
        templates = spark.createDataFrame(known_texts(), "licence string, notice string")
    place = F.regexp_extract(path, r"^(.*?)/?[^/]*$", 1)
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(NOTICE))
    lines = F.array_distinct(F.transform(lines, F.trim))
    is_licence = F.regexp_extract(path, r"([^/]*)$", 1).rlike(LICENCE_FILE)
    wholes = F.when(is_licence & F.col(text).isNotNull(), F.array(F.col(text))).otherwise(F.udf(head_comments, "array<string>")(F.col(text)))
    marked = lambda texts, single: F.transform(texts, lambda t: F.struct(F.lit(single).alias("single"), t.alias("line")))
    rows = tables.stored(
        files.select(
            F.monotonically_increasing_id().alias("number"),
            F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
            place.alias("own_folder"),
            is_licence.alias("is_licence"),
            F.concat(marked(wholes, False), marked(lines, True)).alias("lines"),
        ),
        "notices",
    )
    each = rows.select("number", F.inline("lines"))
    notices = matched(each.groupBy("line").agg(F.count(F.lit(1)).alias("n")), templates, least)
    best = F.min(F.struct("single", (-F.col("score")).alias("rank"), "licence")).alias("own")
    own = each.withColumn("line", F.md5("line")).join(notices, "line").groupBy("number").agg(best)
    rows = tables.stored(rows.drop("lines").join(own, "number", "left"), "notices")

    by_folder = rows.where("is_licence AND own IS NOT NULL").groupBy("own_folder").agg(F.min("own.licence").alias("inherited"))
    folders = rows.where("own IS NULL AND own_folder IS NOT NULL").select("own_folder").distinct()
    parts = F.split("own_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    ancestors = folders.select("own_folder", F.explode(F.array_distinct(above)).alias("folder"))
    found = ancestors.join(by_folder.withColumnRenamed("own_folder", "folder"), "folder")
    nearest = found.groupBy("own_folder").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "inherited")).alias("from"))
    joined = rows.join(nearest, "own_folder", "left")
    inherits = F.col("own").isNull()
    return joined.select(
        "row",
        F.coalesce("own.licence", "from.inherited").alias("licence"),
        (-F.col("own.rank")).alias("score"),
        F.when(inherits, F.col("from.folder")).alias("folder"),
    )
