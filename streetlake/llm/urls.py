"""URL rules: host-suffix and path-prefix expressions looked up by short hash prefixes.

A rule names a host and a path, such as ``example.net`` and ``/en/``. It fits that host and its
subdomains where the url's path starts with the rule's path. Every url is expanded into the
expressions a rule could have been filed under, joined to the rules on a 32-bit hash prefix, and a hit
counts only if the full digest of host and path agrees. The longest fitting rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    """The path up to its last slash: where a rule is filed."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def _prefix(host: Column, folder: Column) -> Column:
    return F.conv(F.substring(F.sha2(F.concat(host, folder), 256), 1, 8), 16, 10).cast("long")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``rules`` has ``host, path, verdict``. ``rule`` is host and path of the longest fitting rule; of
    rules equally long the one with the longer host wins, then ``block``. Without a rule it is null and
    the verdict is ``default``. Null and odd urls have an empty host and path, which no rule fits.
    Repeated rows are judged each; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    filed = rules.select(
        _prefix(F.col("host"), _folder(F.col("path"))).alias("prefix"), _digest(F.col("host"), F.col("path")).alias("digest"),
        F.concat("host", "path").alias("rule"), F.length("host").alias("rule_host"), F.length("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict")).distinct()

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.split("path", "/")
    folders = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                          lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))
    asked = (pages.select("host", "path").where(F.col("host") != "").distinct()
             .withColumn("suffix", F.explode(suffixes)).withColumn("folder", F.explode(folders))
             .withColumn("prefix", _prefix(F.col("suffix"), F.col("folder"))))
    # Every expression shares its host suffix and folder with the rule; the digest settles the rest of the path.
    fits = _digest(F.col("suffix"), F.expr("substring(path, 1, rule_path)")) == F.col("digest")
    best = F.max(F.struct(F.length("rule").alias("length"), "rule_host", (F.col("rule_verdict") == "block").alias("blocks"),
                          "rule", "rule_verdict"))
    found = (asked.join(filed, "prefix").where(fits).groupBy("host", "path").agg(best.alias("best")))
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))
