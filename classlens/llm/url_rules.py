"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

Every URL is expanded into the expressions a rule could have for it (each
suffix of its host with each prefix of its path), which are joined with the
rules on the first digits of a digest; the full digest and the rule's length
then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Hexadecimal digits of the digest that the join compares.
KEY_DIGITS = 8


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and every domain above it, as an array."""
    labels = F.split(host, r"\.", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains when the URL's path starts with the rule's path. The rule with
    the longest host and path wins (then the longer host, then the text that
    sorts last); without a rule, ``rule`` is null and the verdict is
    ``default``. Null URLs and text without ``://`` have an empty host and path.
    Columns of ``pages`` with the names of the new columns are replaced.

    Each distinct host and path is judged once, so many pages with one URL
    cost no more than one. Only the distinct lengths of rule paths come to the
    driver: a few integers, bounded by the longest path.
    """
    pages = pages.drop("rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    named = rules.select(
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("rule_verdict"),
    ).where("rule is not null")
    digest = F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256)
    named = named.withColumn("digest", digest).withColumn("key", F.substring("digest", 1, KEY_DIGITS))
    lengths = sorted(r[0] for r in named.select(F.length("rule_path")).distinct().collect())
    prefixes = F.array(*[F.lit(n) for n in lengths]).cast("array<int>")

    targets = pages.select("host", "path").where("host <> ''").distinct()
    expressions = (
        targets.select("host", "path", F.explode(host_suffixes(F.col("host"))).alias("rule_host"))
        .select("*", F.explode(prefixes).alias("n"))
        .where(F.length("path") >= F.col("n"))
        .withColumn("found", F.sha2(F.concat_ws("\n", "rule_host", F.expr("substring(path, 1, n)")), 256))
        .select("host", "path", "found", F.substring("found", 1, KEY_DIGITS).alias("key"))
    )
    best = F.max(F.struct(F.length("rule").alias("size"), F.length("rule_host").alias("host_size"), "rule", "rule_verdict"))
    judged = (
        expressions.join(named, "key")
        .where("found = digest")
        .groupBy("host", "path")
        .agg(best.alias("best"))
        .select("host", "path", "best.rule", F.col("best.rule_verdict").alias("verdict"))
    )
    return pages.join(judged, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
