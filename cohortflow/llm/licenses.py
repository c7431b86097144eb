"""Finds known licence texts by the digest of their canonical form.

Canonical text is lower case without copyright lines, punctuation and
differences of spelling, so one digest stands for all ways to print a licence.
Whole documents and each of their lines are looked up with a hash join. Only
texts that hold a word which some licence can't do without are normalised.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.tables import corpus_table

# Spellings that count as equal: pattern and what stands for it.
SPELLINGS = (
    (r"\blicen[cs](e|es|ed|ing)\b", "licens$1"), (r"\bv(?:ersion|er)?\s*(?=[0-9])", "version "),
    (r"\b([0-9]+) 0\b", "$1"), (r"\bcreative commons\b", "cc"), (r"\bgnu general public license\b", "gnu gpl"),
    (r"\b(?:this|the) (?:work|software|project|document|text) is\b", ""), (r"\bthe\b", ""),
    (r"\b(?:released|distributed|available|published) under\b", "licensed under"), (r"\bhttps\b", "http"),
    (r" +", " "), (r"\b[1-3] (?=redistributions of|neither name of)", ""),
    (r"\bneither name of (?:[^ ]+ ){1,15}?nor names of\b", "neither name of holder nor names of"),
    (r"\b(?:copyright (?:holder|owner)s?|regents) (and|or) contributors\b", "holders $1 contributors"),
)

# Words after "copyright" at the start of a wrapped line of a licence, which is no copyright notice then.
_IN_TERMS = ("also|and|are|disclaimer|doctrines|holders?|if|including|interest|laws?|licen[cs]e|like|line|more|notices?|on|or|"
             "owner|ownership|patent|permission|resulting|statement|the software|then|those|treaty")

# Whole licences in the folder ``licence_texts``: first words of the terms, first words of an appendix
# that may be left out, and other titles than the one in the file.
WHOLE = (
    ("Apache-2.0", "TERMS AND CONDITIONS FOR USE", "APPENDIX: How to apply", ()),
    ("MIT", "Permission is hereby", None, ("The MIT License", "The MIT License (MIT)", "MIT License (MIT)")),
    ("GPL-2.0", "Everyone is permitted", "How to Apply These Terms", ("GNU General Public License, version 2",)),
    ("GPL-3.0", "Everyone is permitted", "How to Apply These Terms", ("GNU General Public License, version 3",)),
    ("BSD-3-Clause", "Redistribution and use", None,
     tuple(f"{title}{rights}" for title in ("", "BSD 3-Clause License\n", "The BSD 3-Clause License\n",
                                            "BSD 3-Clause \"New\" or \"Revised\" License\n")
           for rights in ("", "All rights reserved."))),
    ("MPL-2.0", "1. Definitions", "Exhibit A - Source", ()),
    ("CC-BY-SA-4.0", "By exercising the Licensed Rights", "Creative Commons is not a party", (
        "Creative Commons Attribution-ShareAlike 4.0 International Public License",)),
    ("CC0-1.0", "Statement of Purpose", None, ("CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal")),
)

# Licence identifiers with notices and short full texts by which they are known.
KNOWN = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions: The above copyright notice and this permission notice shall be "
            "included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", "
            "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
            "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
            "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
            "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
            "OTHER DEALINGS IN THE SOFTWARE."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
)


def whole_licences() -> list[tuple[str, str]]:
    """Names and texts of whole licences, with and without title and appendix."""
    out = []
    for name, terms, appendix, titles in WHOLE:
        text = (Path(__file__).parent / "licence_texts" / f"{name}.txt").read_text(encoding="utf-8")
        start, end = text.index(terms), text.rindex(appendix) if appendix else len(text)
        out += [(name, f"{title}\n{text[start:stop]}") for title in ("", text[:start], *titles)
                for stop in sorted({end, len(text)})]
    return out


def canonical_text(text: Column) -> Column:
    notice = rf"copyright\b(?!\W*(?:{_IN_TERMS})\b)|\(c\)(?=[^\n]*[0-9]{{4}})|©"
    text = F.regexp_replace(F.lower(text), rf"(?m)^[^\p{{L}}\p{{N}}\n]*(?:{notice})[^\n]*$", " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for pattern, to in SPELLINGS:
        text = F.regexp_replace(text, pattern, to)
    return F.trim(F.regexp_replace(text, " +", " "))


def _needed_words(known: Sequence[tuple[str, str]]) -> list[str]:
    """For each licence a word that every text equal to it holds, as no spelling rule makes or removes it."""
    made = re.compile("licen|^(?:the|this|is|version|cc|gnu|gpl|general|public|creative|commons)$")
    out = set()
    for name, text in known:
        words = [w for w in re.findall(r"[^\W_]+", text.lower()) if not made.search(w)]
        words = [w for w in words if w not in ("released", "distributed", "available", "published", "work", "software",
                                               "project", "document", "text", "v", "ver", "0")]
        if not words:
            raise ValueError(f"no word of its own in the text of {name}")
        out.add(max(words, key=len))
    return sorted(out)


def find_licenses(docs: DataFrame, known: Sequence[tuple[str, str]] | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``(doc_id, license, line)`` for every known licence in ``docs``.

    ``line`` is the line that is the licence, counted from 0, or null where
    the whole text is. ``known`` lists licence names and texts; by default
    ``KNOWN`` and all whole licences. Null and empty texts hold none; repeated
    rows are each reported.
    """
    known = [*KNOWN, *whole_licences()] if known is None else known
    spark = docs.sparkSession
    table = (spark.createDataFrame(list(known), "license string, text string")
             .select("license", F.sha2(canonical_text(F.col("text")), 256).alias("digest")).distinct())
    needed = _needed_words(known)

    def may_be_one(text: Column) -> Column:
        lower, out = F.lower(text), F.lit(False)
        for word in needed:
            out = out | F.contains(lower, F.lit(word))
        return out

    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .where(may_be_one(F.col("text"))))
    parts = rows.select("id", F.posexplode(F.concat(F.array("text"), F.split("text", "\n"))).alias("part", "text"))
    return (parts.where(may_be_one(F.col("text")))
            .select("id", "part", F.sha2(canonical_text(F.col("text")), 256).alias("digest")).join(table, "digest")
            .select(F.col("id").alias(id_column), "license", F.when(F.col("part") > 0, F.col("part") - 1).alias("line")))


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known licences of every document that has one."""
    return find_licenses(corpus_table(spark, base_dir, "documents"))
