"""Licence texts and notices found by the digest of their canonical form.

Spelling, case, punctuation and copyright lines differ between copies of one licence. Both sides are
brought to a canonical form without them; then whole texts are joined to the known licences by digest.
A document's own lines are looked up the same way, each as an entire text, for one-line notices.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlake.llm.frames import saved, sized

# Spellings that licence matching guidelines treat as the same word.
EQUIVALENT = {"licence": "license", "licenced": "licensed", "acknowledgement": "acknowledgment", "favour": "favor",
              "merchantibility": "merchantability", "non infringement": "noninfringement", "sub license": "sublicense",
              "per cent": "percent", "and or": "andor", "copyright holder": "copyright owner", "whilst": "while"}
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
}

# Title lines that usually stand above texts kept here without one.
TITLES = {
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "Zlib": ["zlib License", "The zlib License"],
}
TERMS_END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """Lower-case words only, single spaces, no copyright lines, one spelling."""
    text = F.regexp_replace(F.lower(text), r"(?m)^\W*(?:copyright|\(c\)|©|all rights reserved)(?![^\n]*(?:notice|holder|owner|law)).*$", " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for other, word in EQUIVALENT.items():
        text = F.replace(text, F.lit(f" {other} "), F.lit(f" {word} "))
    return F.trim(text)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def _forms(license: str, text: str) -> list[str]:
    """The text with and without its title, and with and without the advice that follows its terms."""
    terms, end, _ = text.partition(TERMS_END)
    texts = [text, terms + end, terms] if end else [text]
    if license in TITLES:
        return [f"{title}\n\n{t}" for title in TITLES[license] for t in texts] + texts
    return [t.strip().split("\n\n", 1)[1] for t in texts] + texts


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license, text``: the full texts kept beside this module in their usual forms, and common one-line notices.

    A file is named by its licence; what follows a ``+`` tells apart two wordings of one.
    """
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    texts = [(name, t) for p in files for name in [p.stem.split("+")[0]] for t in _forms(name, p.read_text())]
    return spark.createDataFrame([*texts, *NOTICES.items()], "license string, text string")


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, license, notices`` for every row of ``docs`` (``doc_id, text``).

    ``license`` is the known licence that the entire text is, else null; ``notices`` holds the sorted
    licences that single lines of the text are. Null, empty and wordless texts match nothing. Findings
    belong to a text, so rows that share an id, or have none, get their own. Of several names for one text the first in
    order is given.
    """
    texts = known.where(canonical(F.col("text")) != "").groupBy(digest(F.col("text")).alias("digest")).agg(F.min("license").alias("found"))
    texts = sized(saved(texts))
    # A line needs a letter or digit to be looked up; most texts are not one line, so the whole comes first.
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    units = docs.select("key", F.posexplode(F.concat(F.array("text"), F.split("text", "\n"))).alias("at", "unit"))
    hits = (units.where(F.col("unit").rlike(r"[\p{L}\p{N}]")).withColumn("digest", digest(F.col("unit"))).join(texts, "digest")
            .groupBy("key")
            .agg(F.min(F.when(F.col("at") == 0, F.col("found"))).alias("license"),
                 F.array_sort(F.collect_set(F.when(F.col("at") > 0, F.col("found")))).alias("notices")))
    hits = sized(saved(hits))
    return docs.select("doc_id", "key").join(hits, "key", "left").select(
        "doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
