"""Allowing and blocking pages by rules on host and path.

A rule names a host and the beginning of a path.  It fits that host and its
subdomains.  Instead of comparing every page with every rule, each URL is
expanded into all the rules that could fit it: its host and the host's parent
domains, each with the beginnings of its path.  These expressions meet the rules
in a join on a short prefix of their hash; the full hash then confirms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import as_rows

#: Hex digits of the hash that the join compares.
PREFIX = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty if it is null or has no ``://``.

    Only A-Z are lower-cased, and only in the host.
    """
    after = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def _digest(host: Column, path: Column) -> Column:
    # A line break can't be confused with a part of either.
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Each page as ``doc`` with its ``host``, ``path``, the ``rule`` that decides and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The rule with the longest
    host wins, among those the one with the longest path; of rules for the same
    host and path the last verdict in alphabetical order, so ``block`` beats
    ``allow``.  Where no rule fits, ``rule`` is null and the verdict is
    ``default``; that holds for null URLs too.  Rules with nulls never fit.
    """
    host, path = host_and_path(F.col("_url"))
    rows = as_rows(pages).withColumn("_url", F.col("doc")[url]).withColumns({"host": host, "path": path})
    rules = (rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull())
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    known = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict",
                         _digest(F.col("host"), F.col("path")).alias("rule_digest"))
    known = known.withColumn("prefix", F.substring("rule_digest", 1, PREFIX))
    # Path lengths that occur among the rules: no more than the longest rule has characters.
    lengths = F.array(*[F.lit(r[0]) for r in rules.select(F.length("path")).distinct().collect()]).cast("array<int>")

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    asked = (rows.select("host", "path").distinct()
             .select("host", "path", F.explode(suffixes).alias("part"))
             .select("host", "path", "part", F.explode(starts).alias("start"))
             .select("host", "path", _digest(F.col("part"), F.col("start")).alias("digest")))
    asked = asked.withColumn("prefix", F.substring("digest", 1, PREFIX))
    rank = F.struct(F.length("rule_host").alias("h"), F.length("rule_path").alias("p"))
    decided = (asked.join(known, "prefix").filter(F.col("digest") == F.col("rule_digest"))
               .groupBy("host", "path")
               .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), rank).alias("by")))
    return (rows.join(decided, ["host", "path"], "left")
            .select("doc", "host", "path", F.col("by.rule").alias("rule"),
                    F.coalesce("by.verdict", F.lit(default)).alias("verdict")))
