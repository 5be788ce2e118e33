"""Allow and block URLs by rules on host suffixes and path prefixes.

Each URL is expanded into the expressions a rule could have: every suffix of its host with every prefix of its path
that is as long as some rule's path. Expressions meet rules in an equi-join on a short prefix of their SHA-256 digest,
and the full digest confirms a match. So a list of millions of rules costs one join, not one test per rule and URL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hex digits of the digest that the join compares.
PREFIX_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules ``(host, path, verdict)`` as a DataFrame."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    A rule ``host, path, verdict`` fits its host and all subdomains when the URL's path starts with the rule's; the
    longest fitting rule wins, the longer host on a tie, then "block". ``rule`` is that rule's host and path, or null
    where none fits and ``default`` is the verdict. Null or malformed URLs have an empty host, which no rule fits.
    Repeated rows are judged alike; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = rules.dropna(subset=["host", "path", "verdict"]).filter("host <> ''").select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    known = known.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path"))).select(
        "*", F.substring("digest", 1, PREFIX_DIGITS).alias("short"))
    # The distinct lengths of rule paths, no more than the longest path has characters.
    lengths = sorted(r[0] for r in known.select(F.length("rule_path")).distinct().collect())
    if not lengths:
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    size = F.explode(F.array(*map(F.lit, lengths)))
    urls = judged.select("host", "path").distinct()  # repeated URLs are expanded and matched once
    expanded = (urls.filter("host <> ''").select("host", "path", size.alias("size")).filter("size <= length(path)")
                .select("host", "path", "size", F.explode(suffixes).alias("suffix")))
    expanded = expanded.withColumn("own", _digest(F.col("suffix"), F.expr("substring(path, 1, size)")))
    expanded = expanded.withColumn("short", F.substring("own", 1, PREFIX_DIGITS))
    fits = expanded.join(known, "short").filter("own = digest")
    length = F.length("rule_host")
    best = fits.groupBy("host", "path").agg(F.max(F.struct(
        (length + F.length("rule_path")).alias("length"), length.alias("host_length"), F.col("verdict"),
        F.concat("rule_host", "rule_path").alias("rule"))).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
