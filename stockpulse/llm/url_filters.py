"""URL filtering against host and path rules, after the scheme of browser blocklists.

Every URL is expanded into expressions: each suffix of its host with each
prefix of its path that ends in a slash.  A rule is filed under one such
expression.  The two sides meet in an equi-join on the first 32 bits of the
expression's SHA-256, then the full digests and the rest of the rule's path are
compared, and the longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import ascii_lower, text_of

ALLOW, BLOCK = "allow", "block"
HASH_PREFIX_DIGITS = 8  # hexadecimal digits of the join key: 32 bits


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(text_of(url), r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(text_of(url), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    """The path up to and including its last slash."""
    return F.regexp_extract(path, r"^(?s:.*)/", 0)


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char)))


def _leading(text: Column, char: str, count: Column) -> Column:
    """The text before the ``count``-th ``char``, or, for a negative count, after it from the end."""
    return F.call_function("substring_index", text, F.lit(char), count)


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """All host suffixes of at most ``labels`` labels with all path prefixes of at most ``folders`` slashes."""
    hosts = F.transform(F.sequence(F.lit(1), F.least(_count(host, ".") + 1, F.lit(labels))),
                        lambda i: _leading(host, ".", -i))
    paths = F.transform(F.sequence(F.lit(0), F.least(_count(path, "/"), F.lit(folders))),
                        lambda i: F.when(i == 0, "").otherwise(F.concat(_leading(path, "/", i), F.lit("/"))))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path.  The longest rule (host and path together) wins, then the one
    with the longer host, then ``block``.  A URL that no rule fits gets a null
    ``rule`` and the ``default`` verdict; so does a null URL or one without
    ``://``, whose host and path are empty.  Rules without a host fit nothing.
    Repeated pages stay repeated; columns of ``pages`` that bear the name of a
    result are replaced.

    Each distinct URL is expanded and judged once, so many pages of one URL
    cost one join row.  Expansion stops at the deepest rule, which loses nothing.
    """
    filed = rules.where(F.col("host") != "").select(
        ascii_lower(F.col("host")).alias("rule_host"), text_of("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"))
    labels, folders = filed.agg(F.max(_count(F.col("rule_host"), ".") + 1),
                                F.max(_count(F.col("rule_path"), "/"))).first()
    filed = filed.withColumn("rule_digest", F.sha2(F.concat("rule_host", _folder(F.col("rule_path"))), 256)) \
        .withColumn("prefix", F.substring("rule_digest", 1, HASH_PREFIX_DIGITS))

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged_url = F.col(url_col).alias("judged_url")
    urls = pages.select(judged_url).distinct().select(
        "judged_url", url_host(F.col("judged_url")).alias("host"), url_path(F.col("judged_url")).alias("path")) \
        .where(F.col("host") != "")
    expressions = urls.select(
        "judged_url", "path",
        F.explode(_expressions(F.col("host"), F.col("path"), labels or 1, folders or 0)).alias("expression"))
    expressions = expressions.withColumn("digest", F.sha2("expression", 256)) \
        .withColumn("prefix", F.substring("digest", 1, HASH_PREFIX_DIGITS)).drop("expression")
    fits = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    rank = F.struct((F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host"),
                    (F.col("rule_verdict") == BLOCK).alias("block"),
                    F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))
    best = expressions.join(filed, "prefix").where(fits).groupBy("judged_url").agg(F.max(rank).alias("best"))

    return pages.select(*kept, judged_url).join(best, "judged_url", "left").select(
        *kept, url_host(F.col("judged_url")).alias("host"), url_path(F.col("judged_url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rule table from ``(verdict, host, path)`` triples."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")
