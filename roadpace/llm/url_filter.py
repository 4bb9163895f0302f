"""Block and allow rules for URLs, found by hash.

A rule names a host and the start of a path.  It fits its host and every
subdomain, where the URL's path starts with the rule's path.  Each URL is
expanded into the (host suffix, path prefix) pairs that some rule could have,
these meet the rules in an equi-join on the first 32 bits of their SHA-256, and
the full digest confirms each meeting.  The longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each row's URL.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  Of the rules
    that fit, the longest in characters wins, then the one with the longer host,
    then ``block``.  ``rule`` is null and ``verdict`` is ``default`` where none
    fits; a null URL or one without ``://`` has an empty host and path, which no
    rule fits.  Repeated rows each keep their verdict.  Columns of ``pages``
    named like the four results are replaced.
    """
    given = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    located = pages.select(*given, host_of(F.col(f"`{url}`")).alias("host"), path_of(F.col(f"`{url}`")).alias("path"))
    rules = rules.filter("host <> '' and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("prefix"))
    # How many labels and path characters rules have: a few combinations even for long rule lists.
    shapes = sorted((r.labels, r.prefix) for r in rules.select("labels", "prefix").distinct().collect())
    if not shapes:
        return located.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    keys = [
        F.when((F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= prefix),
               _digest(F.substring_index("host", ".", -labels), F.substring("path", 1, prefix)))
        for labels, prefix in shapes
    ]
    rank = F.struct(F.length("rule").alias("length"), "host_length", F.when(F.col("verdict") == "block", 1).otherwise(0).alias("block"), "rule", "verdict")
    decided = (
        located.select("host", "path").distinct()
        .select("host", "path", F.explode(F.array_compact(F.array(*keys))).alias("digest"))
        .withColumn("short", F.substring("digest", 1, 8))
        .join(rules.withColumn("short", F.substring("rule_digest", 1, 8)), "short")
        .filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path").agg(F.max(rank).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return located.join(decided, ["host", "path"], "left").select(
        *given, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every crawled page's URL."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
