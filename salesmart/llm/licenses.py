"""Licences of files: from their text, or inherited from their directory.

An SPDX line names the licence itself.  Otherwise a licence file or the comment at the
top of a file is compared as a whole with full licence texts and standard headers, and then
every line that speaks of licensing with short statements, both by the cosine of sparse
TF-IDF vectors.  Files without a licence of their own take that of the nearest directory
above them that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Usual licence statements by SPDX identifier.  A GPL without a version allows any of them.
STATEMENTS = {
    "MIT": ["released under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "Apache-2.0": ["licensed under the apache license version 2 0"],
    "GPL-2.0": ["this work is licensed under the gnu general public license version 2"],
    "GPL-3.0": ["this work is licensed under the gnu general public license version 3"],
    "GPL-1.0-or-later": ["gnu general public license"],
    "LGPL-3.0": ["licensed under the gnu lesser general public license version 3"],
    "AGPL-3.0": ["licensed under the gnu affero general public license version 3"],
    "MPL-2.0": ["subject to the terms of the mozilla public license version 2 0"],
    "BSD-3-Clause": ["released under the bsd 3 clause license", "redistribution and use in source and binary forms with or without modification are permitted"],
    "ISC": ["released under the isc license"],
    "CC-BY-4.0": ["licensed under cc by 4 0", "licensed under a creative commons attribution 4 0 international license"],
    "CC-BY-NC-4.0": ["licensed under cc by nc 4 0", "licensed under a creative commons attribution noncommercial 4 0 international license"],
    "CC0-1.0": ["dedicated to the public domain under cc0 1 0"],
}
SPEAKS_OF_LICENSE = "(?i)licen[sc]e|permission is hereby|redistribution and use|public domain"
LICENSE_FILE = "(?i)^(licen[sc]e|copying)([.-].*)?$"
SPDX_LINE = r"SPDX-License-Identifier:[ \t]*(\(*{0}\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*{0}\)*)*)".format("[A-Za-z0-9.:-]*[A-Za-z0-9+]")
# Comments and blank lines at the start of a file.
HEADER = r"^(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:#|//|--|;|%)[^\n]*+))++"

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
GNU_WARRANTY = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.
You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

AGPL_CLAUSE = """Remote Network Interaction. Notwithstanding any other provision of this License, if you modify the
Program, your modified version must prominently offer all users interacting with it remotely through a computer network
(if your version supports such interaction) an opportunity to receive the Corresponding Source of your version by
providing access to the Corresponding Source from a network server at no charge."""


def templates() -> list[tuple[str, str]]:
    """(license, text) of full licence texts and standard headers.

    The texts of AGPL-3.0 and CC-BY-NC-4.0 are made from their sister licences, whose wording
    they share but for the name and a few clauses.
    """
    full = {p.stem: p.read_text() for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    full["AGPL-3.0"] = re.sub("(?i)gnu general public", "GNU Affero General Public", full["GPL-3.0"]) + AGPL_CLAUSE
    full["CC-BY-NC-4.0"] = full["CC-BY-4.0"].replace("Attribution 4.0", "Attribution-NonCommercial 4.0").replace(
        "in whole or in part", "in whole or in part, for NonCommercial purposes only"
    )
    found = [*full.items(), ("Apache-2.0", APACHE_HEADER), ("MPL-2.0", MPL_HEADER)]
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
        kind = {"L": "Lesser ", "A": "Affero ", "G": ""}[name[0]] + "General Public License"
        header = GNU_HEADER.format(kind, name.split("-")[1].removesuffix(".0"))
        found += [(name, header), (name, header + "\n" + GNU_WARRANTY.format(kind))]
    return found


def whole_licenses(texts: DataFrame, least_cosine: float) -> DataFrame:
    """(key, whole) of the template nearest to each text of (key, text); whole is (score, license)."""
    known = [(name, Counter(re.findall("[a-z0-9]+", text.lower()))) for name, text in templates()]
    seen = Counter(word for _, words in known for word in words)
    other = math.log(len(known) + 1) + 1
    weight = {word: math.log((len(known) + 1) / (n + 1)) + 1 for word, n in seen.items()}
    sizes = [math.sqrt(sum(((1 + math.log(n)) * weight[w]) ** 2 for w, n in words.items())) for _, words in known]
    values = [
        [(1 + math.log(words[w])) * weight[w] / size if w in words else 0.0 for (_, words), size in zip(known, sizes)]
        for w in weight
    ]
    table = texts.sparkSession.createDataFrame(
        pa.table({"word": list(weight), "weight": list(weight.values()), "values": values})
    )
    counts = (
        texts.select("key", F.explode(F.split(F.lower("text"), "[^a-z0-9]+")).alias("word"))
        .where(F.col("word") != "")
        .groupBy("key", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    mine = (1 + F.log("n")) * F.coalesce("weight", F.lit(other))
    sums = (
        counts.join(F.broadcast(table), "word", "left")
        .groupBy("key")
        .agg(
            F.sqrt(F.sum(mine * mine)).alias("size"),
            *[F.sum(mine * F.col("values")[i]).alias(f"t{i}") for i in range(len(known))],
        )
    )
    # rounded, since sums of doubles depend on their order
    options = [
        F.struct(F.round(F.coalesce(f"t{i}", F.lit(0.0)) / F.col("size"), 9).alias("score"), F.lit(name).alias("license"))
        for i, (name, _) in enumerate(known)
    ]
    return sums.select("key", F.array_max(F.array(*options)).alias("whole")).where(F.col("whole.score") >= least_cosine)


def vectors() -> tuple[dict[str, float], float, list[tuple[str, dict[str, float]]]]:
    """Weight of each statement word, weight of any other word, and the unit vector of each statement."""
    texts = [(name, Counter(re.findall("[a-z0-9]+", text))) for name, all_ in STATEMENTS.items() for text in all_]
    seen = Counter(word for _, words in texts for word in words)
    weight = {word: math.log((len(texts) + 1) / (n + 1)) + 1 for word, n in seen.items()}
    found = []
    for name, words in texts:
        size = math.sqrt(sum((n * weight[w]) ** 2 for w, n in words.items()))
        found.append((name, {w: n * weight[w] / size for w, n in words.items()}))
    return weight, math.log(len(texts) + 1) + 1, found


def best_statement(line: Column, least_cosine: float) -> Column:
    """(score, license) of the statement nearest to a line, or null below ``least_cosine``."""
    weight, other, statements = vectors()
    as_map = lambda values: F.create_map(*[F.lit(x) for item in sorted(values.items()) for x in item])
    words = F.filter(F.split(F.lower(line), "[^a-z0-9]+"), lambda w: w != "")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda so_far, x: so_far + x)
    known = as_map(weight)

    def shared(bound: Column, vector: Column) -> Column:
        return total(F.transform(bound, lambda w: F.coalesce(vector[w] * known[w], F.lit(0.0))))

    def score(bound: Column) -> Column:
        # a word that occurs k times adds k times its squared weight k, as in a count vector
        times = lambda w: F.size(F.filter(bound, lambda other_word: other_word == w))
        size = F.sqrt(total(F.transform(bound, lambda w: times(w) * F.pow(F.coalesce(known[w], F.lit(other)), F.lit(2)))))
        options = [
            F.struct(
                (shared(bound, as_map(v)) / F.greatest(size, F.lit(1e-9))).alias("score"),
                F.lit(name).alias("license"),
            )
            for name, v in statements
        ]
        return F.array_max(F.array(*options))

    best = F.transform(F.array(words), score)[0]
    return F.when(best["score"] >= least_cosine, best)


def own_license(text: Column, least_cosine: float = 0.6) -> Column:
    """(score, license) of a text's clearest licence line; null if it has none or is null or empty.

    Sentences are judged on their own, so a statement counts wherever it stands.
    """
    lines = F.filter(F.split(text, r"\n|(?<=[a-zA-Z)])\.\s"), lambda line: line.rlike(SPEAKS_OF_LICENSE))
    found = F.array_max(F.transform(lines, lambda line: best_statement(line, least_cosine)))
    return F.when(text.rlike(SPEAKS_OF_LICENSE), found)


def ancestors(directory: Column) -> Column:
    """The directory itself and all above it, as (depth, directory); the top one is the empty string."""
    parts = F.filter(F.split(directory, "/"), lambda p: p != "")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts)),
        lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, 1, depth), "/").alias("above")),
    )


def file_licenses(files: DataFrame, least_cosine: float = 0.6, least_whole_cosine: float = 0.8) -> DataFrame:
    """Licence of every file: all columns but ``text``, with license, score and inherited_from.

    ``files`` has ``path`` (parts joined by /) and ``text``.  Directories inherit as a
    set of their own, so a directory with very many files is looked up once.  Of several
    licence files in one directory the clearest counts, then the last name in order.
    An SPDX expression is given as it stands in the file, with a score of 1.
    ``license`` is null where neither the file nor a directory above it has one; a file
    with a null path inherits nothing.
    """
    parts = F.filter(F.split("path", "/"), lambda p: p != "")
    text, is_license = F.col("text"), F.coalesce(F.element_at(parts, -1).rlike(LICENSE_FILE), F.lit(False))
    stated = F.regexp_extract(text, SPDX_LINE, 1)
    whole = F.when(is_license, text).otherwise(F.regexp_extract(text, HEADER, 0))
    compared = F.when((stated == "") & whole.rlike(SPEAKS_OF_LICENSE), whole)
    near = whole_licenses(
        files.select(F.sha2(compared, 256).alias("key"), compared.alias("text")).where("key is not null").dropDuplicates(["key"]),
        least_whole_cosine,
    ).withColumnRenamed("key", "_key")
    read = files.select(
        *[F.col(c) for c in files.columns if c != "text"],
        F.when(stated != "", F.struct(F.lit(1.0).alias("score"), stated.alias("license"))).alias("_stated"),
        own_license(text, least_cosine).alias("_line"),
        # files without a text to compare are spread over the tasks of the join
        F.coalesce(F.sha2(compared, 256), F.xxhash64("path").cast("string")).alias("_key"),
        F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/").alias("_directory"),
        is_license.alias("_is_license"),
    )
    scanned = (
        read.join(near, "_key", "left")
        .withColumn("_own", F.coalesce("_stated", "whole", "_line"))
        .drop("_key", "_stated", "whole", "_line")
    )
    licensed = (
        scanned.where(F.col("_is_license") & F.col("_own").isNotNull())
        .groupBy(F.col("_directory").alias("above"))
        .agg(F.max("_own").alias("given"))
    )
    inherited = (
        scanned.select("_directory")
        .distinct()
        .select("_directory", F.explode(ancestors(F.col("_directory"))).alias("a"))
        .select("_directory", "a.depth", "a.above")
        .join(licensed, "above")
        .groupBy("_directory")
        .agg(F.max_by(F.struct("above", "given"), "depth").alias("_from"))
    )
    met = scanned.join(inherited.hint("rebalance"), "_directory", "left")
    chosen = F.coalesce("_own", "_from.given")
    return met.select(
        *[F.col(c) for c in files.columns if c != "text"],
        chosen["license"].alias("license"),
        chosen["score"].alias("score"),
        F.when(F.col("_own").isNull(), F.col("_from.above")).alias("inherited_from"),
    )
