"""Which licence each file of a collection is under.

Whole licence files and the comments at the start of files are compared with licence texts and
standard headers by the cosine of their TF-IDF vectors, single lines with licence statements. So a
reworded or partly quoted one still matches. A whole text says more than a line of it: "All rights
reserved." also stands in free licences. A file without a licence of its own takes that of the
nearest directory above it that has a licence file.

Few texts share any telling term with a template. By the Cauchy-Schwarz inequality a text can only
reach the wanted cosine if it has one of the template's telling terms: those without which the
template's remaining weights are too short a vector. Texts without any are left out early, none of
which could match. Rare terms are taken first, so that few others stay.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.tables import sampled, stored

MIN_COSINE = 0.8
SPREAD_TEXTS = 2_000  # texts, about, that show which terms of the licences are rare; this changes no result
TERM = r"[a-z0-9.+-]*[a-z0-9+]"
# Words of the templates that ordinary text is full of; they are the last to pick lines by.
COMMON_WORDS = {"all", "by", "form", "general", "is", "of", "subject", "terms", "the", "this", "to", "under", "work"}
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
NOTICE_FILE = r"(?i)(^|/)notice[^/]*$"

# The statements by which texts and files usually name their licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("proprietary", "All rights reserved."),
]
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(n for n, _ in TEMPLATES if n != "proprietary")]

_GNU = """This {work} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU
{kind}General Public License as published by the Free Software Foundation{comma} either version {version} of the
License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details. You should have
received a copy of the GNU {kind}General Public License along with this {work}. If not, see
<https://www.gnu.org/licenses/>."""


def _gnu(version: str, kind: str = "", work: str = "program") -> str:
    """The header of a GNU licence; the older versions have other punctuation."""
    colon, comma = (":", ",") if version.startswith("3") else (";", ";")
    return _GNU.format(version=version, kind=kind, work=work, colon=colon, comma=comma)


_TEXTS = {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
# Two licences that differ from others mainly in their name, or by a clause less.
_TEXTS["AGPL-3.0"] = re.sub("(?i)(?<=gnu )(?=general)", "Affero ", _TEXTS["GPL-3.0"])
_TEXTS["BSD-2-Clause"] = re.sub(r"(?s)3\. Neither.*?permission\.\n", "", _TEXTS["BSD-3-Clause"])
# Standard headers of files, then the whole licence texts.
BLOCKS = [
    ("GPL-3.0", _gnu("3")),
    ("GPL-2.0", _gnu("2")),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("LGPL-3.0", _gnu("3", "Lesser ", "library")),
    ("LGPL-2.1", _gnu("2.1", "Lesser ", "library")),
    ("AGPL-3.0", _gnu("3", "Affero ")),
    *_TEXTS.items(),
]


def _weights(templates: list[tuple[str, str]]) -> tuple[dict[str, float], list[dict[str, float]]]:
    """Each term's inverse document frequency among the templates, and each template's vector of
    length 1. A term that no template has weighs like one that a single template has. A term that comes n
    times counts 1 + ln n, so that "the" doesn't outweigh the words that tell long licences apart."""
    counts = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
    spread = Counter(term for c in counts for term in c)
    idf = {term: math.log((1 + len(templates)) / (1 + n)) + 1 for term, n in spread.items()}
    vectors = []
    for c in counts:
        vector = {t: (1 + math.log(n)) * idf[t] for t, n in c.items()}
        length = math.sqrt(sum(w**2 for w in vector.values()))
        vectors.append({t: w / length for t, w in vector.items()})
    return idf, vectors


def _telling_terms(templates: list[tuple[str, str]], min_cosine: float, commonness: Callable[[str], float]) -> list[str]:
    """Of each template as many terms as it takes for the rest to be shorter than `min_cosine`: the least
    common first, then the heaviest."""
    telling = set()
    for vector in _weights(templates)[1]:
        rest = 1.0
        for term, weight in sorted(vector.items(), key=lambda t: (commonness(t[0]), -t[1], t[0])):
            if rest < min_cosine**2 - 1e-9:
                break
            telling.add(term)
            rest -= weight**2
    return sorted(telling)


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _matches(lines: DataFrame, templates: list[tuple[str, str]], min_cosine: float) -> DataFrame:
    """(path, licence, score) of each of `lines` (path, place, text) that matches a template."""
    idf, vectors = _weights(templates)
    weights = lines.sparkSession.createDataFrame(
        [(term, idf[term], i, licence, weight) for i, ((licence, _), v) in enumerate(zip(templates, vectors, strict=True)) for term, weight in v.items()],
        "term string, idf double, template int, licence string, weight double",
    )
    rare = math.log((1 + len(templates)) / 2) + 1
    # A line goes by its place and hash, so that its terms don't each carry its text. Repeated rows are one.
    line = F.struct("place", F.xxhash64("text").alias("hash")).alias("line")
    once = lines.withColumn("line", line).dropDuplicates(["path", "line"])
    terms = once.select("path", "line", F.explode(_terms(F.col("text"))).alias("term"))
    counted = terms.groupBy("path", "line", "term").agg((1 + F.log(F.count(F.lit(1)))).alias("n"))
    known = weights.select("term", "idf").distinct()
    length = (
        counted.join(F.broadcast(known), "term", "left").groupBy("path", "line")
        .agg(F.sqrt(F.sum(F.pow(F.col("n") * F.coalesce("idf", F.lit(rare)), F.lit(2)))).alias("length"))
    )
    products = (
        counted.join(F.broadcast(weights), "term").groupBy("path", "line", "template", "licence")
        .agg(F.sum(F.col("n") * F.col("idf") * F.col("weight")).alias("product"))
    )
    score = F.round(F.col("product") / F.col("length"), 9)
    return (
        products.join(length, ["path", "line"]).withColumn("score", score).where(F.col("score") >= min_cosine)
        .groupBy("path", "line").agg(F.max(F.struct("score", (-F.col("template")).alias("first"), "licence")).alias("best"))
        .select("path", "best.licence", "best.score")
    )


def statements(files: DataFrame, templates: list[tuple[str, str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(path, licence, score) of every line in `files` (path, text) that matches a template: the
    best one for the line, the first named among equals."""
    templates = TEMPLATES if templates is None else templates
    telling = _telling_terms(templates, min_cosine, COMMON_WORDS.__contains__)
    pattern = rf"(?i)(?<![a-z0-9+])(?:{'|'.join(map(re.escape, telling))})(?![a-z0-9+])"
    lines = (
        files.where(F.col("text").rlike(pattern)).select("path", F.posexplode(F.split("text", r"\r\n|\r|\n")).alias("place", "text"))
        .where(F.col("text").rlike(pattern))
    )
    return _matches(lines, templates, min_cosine)


def _opening_comment(text: Column) -> Column:
    """The comment that a text begins with, or null. Blank lines don't end a run of comment lines."""
    lines = F.split(text, r"\r\n|\r|\n")
    end = F.array_position(F.transform(lines, lambda x: x.rlike(r"^\s*(#|//|--|;|%|$)")), False)
    run = F.array_join(F.when(end > 0, F.slice(lines, 1, (end - 1).cast("int"))).otherwise(lines), "\n")
    closed = F.regexp_extract(text, r'(?s)^\s*(?:/\*.*?\*/|<!--.*?-->|""".*?""")', 0)
    return F.when(text.rlike(r'^\s*(/\*|<!--|""")'), closed).when(text.rlike(r"^\s*(#|//|--|;|%)"), run)


def whole_texts(files: DataFrame, blocks: list[tuple[str, str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(path, licence, score) of every licence file and opening comment in `files` (path, text) that
    matches a licence text or standard header as a whole."""
    blocks = BLOCKS if blocks is None else blocks
    text = F.when(F.col("path").rlike(LICENCE_FILE), F.col("text")).otherwise(_opening_comment(F.col("text")))
    texts = files.select("path", F.lit(0).alias("place"), text.alias("text")).where(F.col("text").isNotNull())
    # A row for each term of the licences at most reaches the driver.
    known = files.sparkSession.createDataFrame([(t,) for t in _weights(blocks)[0]], "term string")
    seen = sampled(texts, "path", SPREAD_TEXTS).select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    spread = {r["term"]: r["count"] for r in seen.join(F.broadcast(known), "term").groupBy("term").count().collect()}
    telling = _telling_terms(blocks, min_cosine, lambda term: spread.get(term, 0))
    return _matches(texts.where(F.arrays_overlap(_terms(F.col("text")), F.lit(telling))), blocks, min_cosine)


def _directories(path: Column) -> Column:
    """All directories above a path, nearest first; the top directory is the empty text."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.size(parts) - 1, F.lit(0), F.lit(-1)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The licence of every file in `files` (path, text; other columns are ignored).

    One row per distinct path: path, licence, score (the cosine of the statement), origin and
    licence_path. Origin is `header` for a statement in the file itself, `directory` if the
    licence comes from the licence file at licence_path, and null, with a null licence, if there
    is neither. A licence file whose licence isn't recognised gives the files below it a null licence,
    not that of a directory further up; a notice does not. A whole text counts before single
    statements; of several the best counts, then the first by name. Rows that repeat a
    path count as one file; a null path is a file at the top. An empty table gives no rows."""
    files = files.select(F.coalesce("path", F.lit("")).alias("path"), "text")
    found = whole_texts(files, None, min_cosine).withColumn("part", F.lit(0)).unionByName(statements(files, templates, min_cosine).withColumn("part", F.lit(1)))
    own = stored(found.groupBy("path").agg(F.min(F.struct("part", (-F.col("score")).alias("low"), "licence")).alias("own")), "licences")
    paths = files.select("path").distinct().join(own, "path", "left")
    parents = (
        paths.where(F.col("path").rlike(LICENCE_FILE) & (F.col("own").isNotNull() | ~F.col("path").rlike(NOTICE_FILE)))
        .select(F.element_at(_directories(F.col("path")), 1).alias("directory"), "path", "own")
        .groupBy("directory").agg(F.min(F.struct(F.col("own").isNull().alias("unknown"), "own.part", "own.low", "own.licence", "path")).alias("above"))
    )
    up = paths.where(F.col("own").isNull()).select("path", F.posexplode(_directories(F.col("path"))).alias("distance", "directory"))
    nearest = up.join(parents, "directory").groupBy("path").agg(F.min(F.struct("distance", "above")).alias("nearest"))
    above = F.col("nearest.above")
    return paths.join(nearest, "path", "left").select(
        "path", F.coalesce("own.licence", above["licence"]).alias("licence"), (-F.coalesce("own.low", above["low"])).alias("score"),
        F.when(F.col("own").isNotNull(), "header").when(F.col("nearest").isNotNull(), "directory").alias("origin"),
        F.when(F.col("own").isNull(), above["path"]).alias("licence_path"),
    )
