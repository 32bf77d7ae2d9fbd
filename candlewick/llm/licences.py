"""Licences of files: notices compared with templates, then inherited down the tree.

A notice is the whole of a licence file, the comment that a file begins with, a
paragraph, or a line, if it speaks of a licence or of rights. Notices and templates
become sparse TF-IDF vectors, and a notice takes the licence of the template with
the highest cosine. Licences share sentences, so the widest matching notice of a
file decides. A file without a notice of its own takes the licence of the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Licence identifiers and short wording that grants them.
SHORT_NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
]

#: The GNU licences: identifier, name and version.
GNU_LICENCES = [
    ("AGPL-3.0", "Affero General Public License", "3"),
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
]

#: Licences whose full text is in ``licence_texts``.
FULL_TEXTS = [
    "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0",
    "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0",
]


def _gnu_notices(licence: str, name: str, version: str) -> list[tuple[str, str]]:
    """The standard file header, its first paragraph alone, and short notices."""
    grant = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )
    rest = (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. "
        f"You should have received a copy of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
    )
    work = f"This work is licensed under the GNU {name}, version {version}."
    return [(licence, text) for text in (grant, f"{grant} {rest}", work, f"SPDX-License-Identifier: {licence}-or-later")]


def standard_templates() -> list[tuple[str, str]]:
    """Licence identifiers with short notices, standard file headers and full texts."""
    folder = package_files("candlewick.llm") / "licence_texts"
    full = {licence: (folder / f"{licence}.txt").read_text("utf-8") for licence in FULL_TEXTS}
    # The Affero licence has the text of GPL-3.0 but for its name and a few paragraphs.
    full["AGPL-3.0"] = full["GPL-3.0"].replace("GNU G", "GNU Affero G").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return SHORT_NOTICES + [notice for gnu in GNU_LICENCES for notice in _gnu_notices(*gnu)] + sorted(full.items())


_NOTICE = r"(?i)licen[cs]e|copying permission|permission is hereby|redistribution and use"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
_LEADING_COMMENT = (
    r"(?s)\A\uFEFF?(?:\s*+(?:(?:#|//|--|;|%|!|<\?|dnl\b|(?i:rem\b))[^\r\n]*+"
    r"|/\*.*?\*/|<!--.*?-->|\(\*.*?\*\)|\{-.*?-\}|\"{3}.*?\"{3}|'{3}.*?'{3}))++"
)
_WORDLESS_LINES = r"\R[^\p{L}\p{N}]*\R"
_RANKED = "array<struct<width:int,passage:string>>"
_SPREAD = 16


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _folder(path: str) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _term_counts(passages: DataFrame, key: str) -> DataFrame:
    words = passages.select(key, F.explode(_terms(F.col("passage"))).alias("term"))
    return words.groupBy(key, "term").agg(F.count("*").alias("n"))


def _digest(passage: str) -> Column:
    return F.sha2(passage, 256)


def match_notices(spark: SparkSession, passages: DataFrame, least: float, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licence of every distinct ``passage`` whose cosine to a template is at least ``least``.

    Returns ``digest`` (the passage's SHA-256), ``licence`` and ``similarity``. Rare
    terms are those that few templates use; a term in no template counts as the
    rarest. Equal cosines go to the first licence by name.
    """
    rows = [(k, licence, text) for k, (licence, text) in enumerate(templates or standard_templates())]
    given = spark.createDataFrame(rows, "template int, licence string, passage string")
    counts = _term_counts(given, "template")

    def weight(uses: Column) -> Column:
        return F.log(F.lit(1.0 + len(rows)) / (1 + uses)) + 1

    rarity = counts.groupBy("term").agg(weight(F.count("*")).alias("rarity"))
    of_templates = counts.join(rarity, "term").select("template", "term", (F.col("n") * F.col("rarity")).alias("weight"))
    length = Window.partitionBy("template")
    of_templates = of_templates.withColumn("weight", F.col("weight") / F.sqrt(F.sum(F.col("weight") ** 2).over(length)))
    shares = of_templates.join(given.select("template", "licence"), "template").groupBy("term").agg(
        F.collect_list(F.struct("template", "licence", "weight")).alias("uses")
    )
    known = shares.join(rarity, "term")

    # Dealt out by key once, so that neither the terms nor the products move again.
    distinct = passages.groupBy(_digest("passage").alias("key")).agg(F.first("passage").alias("passage"))
    own = _term_counts(distinct, "key").join(F.broadcast(known), "term", "left")
    own = own.withColumn("weight_", F.col("n") * F.coalesce("rarity", weight(F.lit(0))))
    norms = own.groupBy("key").agg(F.sqrt(F.sum(F.col("weight_") ** 2)).alias("norm"))
    dots = own.select("key", "weight_", F.explode("uses").alias("use")).groupBy("key", "use.template", "use.licence").agg(
        F.sum(F.col("weight_") * F.col("use.weight")).alias("dot")
    )
    cosines = dots.join(norms, "key").withColumn("similarity", F.col("dot") / F.col("norm")).where(F.col("similarity") >= least)
    best = cosines.groupBy("key").agg(F.min(F.struct((-F.col("similarity")).alias("far"), "licence")).alias("best"))
    return best.select(F.col("key").alias("digest"), "best.licence", (-F.col("best.far")).alias("similarity"))


def _ranked(passages: Column, width: int) -> Column:
    return F.transform(passages, lambda passage: F.struct(F.lit(width).alias("width"), passage.alias("passage")))


def _notices(passages: Column, width: int) -> Column:
    return _ranked(F.filter(passages, lambda passage: passage.rlike(_NOTICE)), width)


def scan_licences(files: DataFrame, least: float = 0.7) -> DataFrame:
    """One row per row of ``files`` (``path``, ``text``): its licence and where it comes from.

    Returns ``path``, ``licence``, ``similarity`` of the notice, and ``found_in``:
    the path itself for a notice of its own, the directory for an inherited one.
    All but the path are null where no licence applies. A file with several
    notices has the licence of the widest one (licence file, leading comment,
    paragraph, line), and of the clearest among equally wide ones. Null texts hold
    no notice, and a file without a path inherits nothing.
    """
    spark = files.sparkSession
    whole = F.when(F.col("path").rlike(_LICENCE_FILE), F.array("text"))
    comment = F.array(F.regexp_extract("text", _LEADING_COMMENT, 0))
    widths = [_notices(F.split("text", r"\R"), 0), _notices(F.split("text", _WORDLESS_LINES), 1), _notices(comment, 2)]
    found = F.array_distinct(F.concat(*widths, F.coalesce(_ranked(whole, 3), F.array().cast(_RANKED))))
    row = F.struct("path", F.xxhash64("path", "text").alias("text_hash"))
    noticed = files.select(row.alias("file"), F.explode(found).alias("notice")).select("file", "notice.*")
    matches = match_notices(spark, noticed, least).withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    noticed = noticed.select("file", "width", _digest("passage").alias("digest"), F.pmod(F.xxhash64("file"), F.lit(_SPREAD)).cast("int").alias("spread"))
    best = F.max_by(F.struct("licence", "similarity"), F.struct("width", "similarity", "licence"))
    own = noticed.join(matches, ["digest", "spread"]).groupBy("file").agg(best.alias("own")).checkpoint()

    granted = own.where(F.col("file.path").rlike(_LICENCE_FILE)).groupBy(_folder("file.path").alias("above")).agg(
        F.max_by("own", F.struct("own.similarity", "own.licence")).alias("given")
    )
    folders = files.select(_folder("path").alias("folder")).distinct().dropna()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))
    tree = folders.select("folder", F.explode(above).alias("at")).select("folder", "at.*").distinct()
    inherited = tree.join(granted, "above").groupBy("folder").agg(F.max_by(F.struct("given", "above"), "depth").alias("from"))

    found = files.select(row.alias("file"), _folder("path").alias("folder")).join(own, "file", "left").join(inherited, "folder", "left")
    return found.select(
        "file.path",
        F.coalesce("own.licence", "from.given.licence").alias("licence"),
        F.coalesce("own.similarity", "from.given.similarity").alias("similarity"),
        F.when(F.col("own").isNotNull(), F.col("file.path")).otherwise(F.col("from.above")).alias("found_in"),
    )
