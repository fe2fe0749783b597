"""Licence texts by the digest of their canonical form.

Two copies of a licence rarely have equal bytes: line breaks, quotes, case, the holder's name and some
spellings differ. The canonical form drops what the law doesn't mind, so that a whole text can be looked
up by its digest. The whole document is looked up, each of its paragraphs and lines, and, from each line
that opens like a known text of several paragraphs, as much text as that has. Full texts are in the
folder licence_texts, each named by its SPDX identifier.
"""

from __future__ import annotations

import itertools
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Licence texts and the usual one-line notices, by SPDX identifier.
KNOWN_TEXTS = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC),
    ("ISC", "ISC License\n\n" + _ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License").'),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]

#: What follows this line in a licence is advice on its use, which many copies leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def known_texts() -> list[tuple[str, str]]:
    """KNOWN_TEXTS and the full texts, with the usual headings, and with and without what follows the terms."""
    texts = list(KNOWN_TEXTS)
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        texts += [(path.stem, x) for x in {text, terms + end, terms}]
        if path.stem.startswith("BSD"):
            title = path.stem.replace("BSD-", "BSD ") + " License\n\n"
            bulleted = text.replace("1.", "*").replace("2.", "*").replace("3.", "*")
            texts += [(path.stem, "".join(x)) for x in itertools.product(("", title), ("", "All rights reserved.\n\n"), (text, bulleted))]
    return texts


#: Spellings that mean the same, as pattern and replacement, in lower-case text.
EQUIVALENT = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-infringement", "noninfringement"),
    ("copyright owner", "copyright holder"),
    ("http://", "https://"),
    ("&", " and "),
]


def canonical(text: Column) -> Column:
    """``text`` in lower case without copyright lines and punctuation, in one spelling. Blanks are
    single spaces, paragraphs and lines stay apart."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[ \t#*/;-]*(copyright|\(c\)|©)[^\n]*([0-9]{4}|\(c\)|©)[^\n]*$", "")
    for spelling, usual in EQUIVALENT:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    text = F.regexp_replace(text, r"neither\s+the\s+names?\s[^\n]{1,80}(\n[^\n]{0,80})?\snor\s+the\s+names\s+of\s+(its|any|other)\s+", "neither the name of the copyright holder nor the names of its ")
    return F.regexp_replace(text, r" *\n *", "\n")


def digest(text: Column) -> Column:
    """The digest of canonical text, whatever its line breaks; NULL if nothing is left."""
    joined = F.trim(F.regexp_replace(text, r"\s+", " "))
    return F.when(joined != "", F.sha2(joined, 256))


def known_digests(texts: DataFrame) -> DataFrame:
    """(digest, licence) of ``texts`` (licence, text), one row for each digest."""
    return texts.select(digest(canonical(F.col("text"))).alias("digest"), "licence").where("digest is not null").groupBy("digest").agg(F.min("licence").alias("licence"))


def _runs(text: Column, openings: list[tuple[str, int]]) -> Column:
    """From each line of canonical text that starts with one of ``openings`` (two words, length): as
    much text as the length says, in whole words and with single spaces."""
    known = F.array(*(F.struct(F.lit(words).alias("words"), F.lit(n).alias("n")) for words, n in openings))
    first = lambda line: F.substring_index(line, " ", 2)

    def of_lines(lines: Column) -> Column:
        def from_line(line: Column, i: Column) -> Column:
            cut = lambda rest: F.transform(F.filter(known, lambda k: k["words"] == first(line)), lambda k: F.rtrim(F.substring(rest, F.lit(1), k["n"] + 1)))
            rest = F.array(F.concat_ws(" ", F.slice(lines, i + 1, F.size(lines))))
            return F.when(first(line).isin(sorted({words for words, _ in openings})), F.flatten(F.transform(rest, cut))).otherwise(F.array().cast("array<string>"))

        return F.flatten(F.transform(lines, from_line))

    lines = F.filter(F.transform(F.split(text, "\n"), lambda x: F.trim(x)), lambda x: x != "")
    return F.flatten(F.transform(F.array(lines), of_lines))


def find_licences(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """For each distinct doc_id of ``documents``: the licence that the whole text is, if any, and
    the sorted licences of which a paragraph, a line or a longer part is a known text.

    Null and empty texts have none. Rows that share an id are taken together; a null id is one id.
    """
    bare = documents.select("doc_id", canonical(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    long = texts.select(canonical(F.col("text")).alias("text")).where(F.col("text").rlike(r"\S\n\n+\S")).select(F.trim(F.regexp_replace("text", r"\s+", " ")).alias("text"))
    openings = [tuple(row) for row in long.select(F.substring_index("text", " ", 2), F.length("text")).distinct().collect()]
    pieces = [F.array("text"), F.split("text", "\n\n+"), F.split("text", "\n"), *([_runs(F.col("text"), openings)] if openings else [])]
    parts = bare.select("doc_id", F.explode(F.array_distinct(F.concat(*pieces))).alias("part"), (F.col("part") == F.col("text")).alias("whole"))
    found = parts.select("doc_id", "whole", digest(F.col("part")).alias("digest")).join(known_digests(texts), "digest", "left")
    return found.groupBy("doc_id").agg(F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"), F.array_sort(F.collect_set("licence")).alias("notices"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document of ``documents``, by the texts known here."""
    known = spark.createDataFrame(known_texts(), "licence string, text string")
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"), known)
