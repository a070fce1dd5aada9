"""Which licence each file of a source tree is under.

Whole licence files, the comments that files begin with, and the paragraphs and
sentences that speak of rights are compared with the texts, headers and notices
of known licences by the cosine of their TF-IDF vectors. A file without any of
them has the licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import math
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.llm.shared import stored

#: Notices of one sentence, by licence. Whole texts are in ``licence_texts``.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-2-Clause": [],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License CC BY 4.0",
                  "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC0-1.0": ["To the extent possible under law the author has waived all copyright and dedicated this work to the public domain under CC0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "ISC": ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3"],
    "MIT": ["Released under the MIT License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Proprietary": ["Copyright All rights reserved"],
}
_GNU = """This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by
the Free Software Foundation; either version {version} of the License, or (at your option) any later version.

This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.

You should have received a copy of the GNU {name} along with this {what}. If not, see https://www.gnu.org/licenses/."""
#: What the licences' own texts tell authors to put at the beginning of their files.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
    "GPL-2.0": _GNU.format(what="program", name="General Public License", version="2"),
    "GPL-3.0": _GNU.format(what="program", name="General Public License", version="3"),
    "LGPL-2.1": _GNU.format(what="library", name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": _GNU.format(what="library", name="Lesser General Public License", version="3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
ALIKE = 0.7
_SPEAKS = r"(?i)licen[cs]e|copyright|rights reserved|public domain|hereby granted|redistribution"
#: A text with one of these gives rights, so it doesn't reserve all of them.
_GRANTS = r"(?i)permission|permitted|redistribution|hereby grant|licen[cs]ed under"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
#: Who holds the rights says nothing about the licence.
_HOLDER = r"(?im)^[^a-z0-9\n]*copyright\s*(\(c\)|©|[0-9]{4}|by\b|:)[^\n]*|\ball rights reserved\b"
_COMMENT = r"""^\s*(//|/\*|\*|#|;|--|%|<!--|\"""|'''|$)"""
_BLOCK = r"""^\s*(?:#![^\n]*\s+)?(/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\"""[\s\S]*?\"""|'''[\s\S]*?''')"""
_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*(?=\n)"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda x: x != "")


def _plain_words(text: str) -> Counter:
    return Counter("".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split())


def _templates() -> list[tuple[str, bool, Counter]]:
    """Licence, whether it is more than a notice, and the words, of every known text."""
    out = [(name, False, _plain_words(x)) for name, notices in NOTICES.items() for x in notices]
    for name, text in HEADERS.items():
        out += [(name, True, _plain_words(x)) for x in (text, text.split("\n\n")[0])]
    folder = resources.files("comove.llm") / "licence_texts"
    return out + [(x.name.removesuffix(".txt"), True, _plain_words(x.read_text("utf-8"))) for x in sorted(folder.iterdir(), key=lambda x: x.name)]


def _template_weights() -> tuple[list[tuple], float]:
    """``word, rarity, licence, full, template, weight in its vector of length 1`` of all words, and the rarity of others."""
    templates = _templates()
    among = Counter(w for _, _, own in templates for w in own)
    rarity = {w: math.log((1 + len(templates)) / (0.5 + n)) for w, n in among.items()}
    out = []
    for i, (name, full, own) in enumerate(templates):
        length = math.sqrt(sum((n * rarity[w]) ** 2 for w, n in own.items()))
        out += [(w, rarity[w], name, full, i, n * rarity[w] / length) for w, n in own.items()]
    return out, math.log((1 + len(templates)) / 0.5)


def _judged(passages: DataFrame) -> DataFrame:
    """``key, licence, full, likeness`` for the passages that are like a known text, with the most alike one."""
    rows, unknown = _template_weights()
    weights = passages.sparkSession.createDataFrame(rows, "word string, rarity double, licence string, full boolean, template int, weight double")
    of = F.collect_list(F.struct("licence", "full", "template", "weight")).alias("of")
    # A few thousand words, whatever the input.
    known = weights.groupBy("word").agg(F.first("rarity").alias("rarity"), of)
    words = passages.select("key", F.explode(_words(F.col("passage"))).alias("word")).groupBy("key", "word").agg(F.count("*").alias("n"))
    valued = stored(words.join(F.broadcast(known), "word", "left").select(
        "key", "of", (F.col("n") * F.coalesce("rarity", F.lit(unknown))).alias("value")), "passage-words")
    lengths = valued.groupBy("key").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    shared = valued.select("key", "value", F.explode("of").alias("of")).groupBy("key", "of.template").agg(
        F.first("of.licence").alias("licence"), F.first("of.full").alias("full"), F.sum(F.col("value") * F.col("of.weight")).alias("product"))
    scored = shared.join(lengths, "key").withColumn("likeness", F.col("product") / F.col("length")).where(F.col("likeness") >= ALIKE)
    best = F.max_by(F.struct("licence", "full", "likeness"), F.struct("likeness", "full", "licence"))
    return scored.groupBy("key").agg(best.alias("best")).select("key", "best.*")


def _passages(files: DataFrame) -> DataFrame:
    """``path, part, passage, grants``: what may be a licence or name one; the smaller ``part``, the more of the file it is."""
    text, lines = F.col("text"), F.split("text", "\n")
    code = F.array_position(F.transform(lines, lambda x: ~x.rlike(_COMMENT)), True).cast("int")
    leading = F.when(code == 0, text).otherwise(F.array_join(F.slice(lines, 1, F.greatest(code - 1, F.lit(0))), "\n"))
    block = F.regexp_extract(text, _BLOCK, 1)
    spoken = files.where(text.rlike(_SPEAKS)).select("path", "text", F.when(F.length(block) > F.length(leading), block).otherwise(leading).alias("header"))

    def part(number: int, passages: Column) -> Column:
        return F.transform(F.filter(passages, lambda x: x.rlike(_SPEAKS)), lambda x: F.struct(F.lit(number).alias("part"), x.alias("passage")))

    def without_holder(passages: Column) -> Column:
        return F.transform(passages, lambda x: F.regexp_replace(x, _HOLDER, ""))

    whole = F.when(F.col("path").rlike(_LICENCE_FILE), F.array("text", "header")).otherwise(F.array("header"))
    paragraphs = F.concat(F.split("text", _BLANK_LINE), F.split("header", _BLANK_LINE))
    parts = F.concat(part(0, without_holder(whole)), part(1, without_holder(paragraphs)), part(2, F.split("text", r"\n|(?<=[a-z][.!?]) +")))
    return spoken.select("path", text.rlike(_GRANTS).alias("grants"), F.explode(F.array_distinct(parts)).alias("p")).select("path", "grants", "p.*")


def _above(directory: Column) -> Column:
    """A directory and all those above it; the root is the empty path."""
    parts = F.split(directory, "/")
    whole = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return F.array_distinct(F.concat(F.array(F.lit("")), whole))


def scan(files: DataFrame) -> DataFrame:
    """The licence of every file: ``path, licence, likeness, source, from_path``.

    Takes ``path, text``. ``source`` is ``notice`` if the file has one itself
    and ``inherited`` if ``from_path``, a licence file in the nearest directory
    above that has one, covers it; without either, all are null. A licence's text
    or header counts before notices of one sentence, and a whole file or header
    before its paragraphs; then the most alike counts, then the first licence by
    name. That all rights are reserved counts only where none are given. Of several
    licence files in a directory likewise, then the first path. Null texts have
    no notice. Rows with a null path, and those that repeat one, are kept, and
    a repeated path has one answer. Other columns are not used.
    """
    found = stored(_passages(files).withColumn("key", F.md5("passage")), "passages")
    judged = stored(_judged(found.select("key", "passage").dropDuplicates(["key"])), "judged-passages")
    order = F.struct(~F.col("full"), F.when(F.col("full"), F.col("part")), -F.col("likeness"), F.col("licence"))
    own = found.drop("passage").join(judged, "key").where("not (grants and licence = 'Proprietary')").groupBy("path").agg(
        F.min_by(F.struct("licence", "likeness"), order).alias("best")).select("path", "best.*")
    own = stored(own.where("path is not null"), "file-licences")

    directory = F.regexp_replace("path", "/?[^/]*$", "")
    rules = own.where(F.col("path").rlike(_LICENCE_FILE)).groupBy(directory.alias("above")).agg(
        F.min(F.struct((-F.col("likeness")).alias("unlike"), "licence", "path")).alias("rule"))
    rules = stored(rules, "directory-licences")
    # Each directory asks once, whatever the number of its files.
    asked = files.select(directory.alias("directory")).where("directory is not null").distinct()
    nearest = asked.select("directory", F.explode(_above(F.col("directory"))).alias("above")).join(rules, "above").groupBy("directory").agg(
        F.max_by("rule", F.length("above")).alias("rule"))
    nearest = stored(nearest, "inherited-licences")
    rows = files.select("path", directory.alias("directory")).join(own, "path", "left").join(nearest, "directory", "left")
    has_own, has_rule = F.col("licence").isNotNull(), F.col("rule").isNotNull()
    return rows.select(
        "path", F.coalesce("licence", "rule.licence").alias("licence"), F.coalesce("likeness", -F.col("rule.unlike")).alias("likeness"),
        F.when(has_own, "notice").when(has_rule, "inherited").alias("source"),
        F.when(has_own, F.col("path")).otherwise(F.col("rule.path")).alias("from_path"))
