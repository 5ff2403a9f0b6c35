"""Allow and block rules for URLs, applied by a sorted sweep over their keys.

A rule names a host and the beginning of a path and covers the host's subdomains. With the
host's labels reversed, everything a rule covers on its own host is one interval of keys.
Intervals are nested or apart, so a sweep in key order needs a stack only: a rule's start
pushes it, its end pops it, and a page takes what lies on top. A page is looked up once for
its host and once for each parent domain; of the rules found the longest wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.frames import stored, table

AFTER_ALL = "\U0010ffff"  # sorts after any character of a URL
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def nested_rules(rules: DataFrame) -> DataFrame:
    """``(key, rule, parent)``: each rule, and the next shorter one whose interval holds it.

    Of rules for the same host and path, a blocking one is kept.
    """
    keyed = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat(reversed_host(F.translate("host", UPPER, LOWER)), "path").alias("key"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("rule"),
    )
    keyed = keyed.groupBy("key").agg(F.max("rule").alias("rule"))
    beginnings = F.transform(
        F.sequence(F.lit(1), F.length("key") - 1), lambda n: F.left(F.col("key"), n)
    )
    outer = keyed.select(F.col("key").alias("beginning"), F.col("rule").alias("outer_rule"))
    parents = (
        keyed.select("key", F.explode(beginnings).alias("beginning"))
        .join(outer, "beginning")
        .groupBy("key").agg(F.max_by("outer_rule", F.length("beginning")).alias("parent"))
    )
    return keyed.join(parents, "key", "left")


def sweep(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """The innermost rule whose interval holds each ``key``; keys without one are left out.

    Keys, starts and ends of rules are dealt out by ranges and swept in order. A range takes
    over the stack's top from the last start or end before it.
    """
    nested = nested_rules(rules)
    no_top = F.lit(None).cast(nested.schema["rule"].dataType)
    starts = nested.select("key", F.lit(0).alias("kind"), F.struct(F.col("rule").alias("rule")).alias("top"))
    ends = nested.select(
        F.concat("key", F.lit(AFTER_ALL)), F.lit(0), F.struct(F.col("parent").alias("rule"))
    )
    asked = keys.select("key", F.lit(1), F.lit(None).cast(starts.schema["top"].dataType))
    ranges = stored(
        starts.union(ends).union(asked).repartitionByRange("key")
        .withColumn("range", F.spark_partition_id()),
        "url-sweep",
    )
    last_of_range = ranges.where("kind = 0").groupBy("range").agg(F.max_by("top", "key").alias("top"))
    every_range = ranges.select("range").distinct().join(last_of_range, "range", "left")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = every_range.select(  # one row a range
        "range", F.last("top", ignorenulls=True).over(before).alias("carried")
    )
    order = Window.partitionBy("range").orderBy("key", "kind")
    return (
        ranges.withColumn("top", F.last("top", ignorenulls=True).over(order))
        .where("kind = 1")
        .join(F.broadcast(carried), "range")
        .select("key", F.coalesce(F.coalesce("top", "carried")["rule"], no_top).alias("rule"))
        .where("rule is not null")
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url_col: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest wins, and of equally
    long ones that with the longer host. Without a rule the verdict is ``otherwise``. Null
    URLs and such without ``://`` have an empty host and path and fit no rule. Rules with a
    null part are ignored. Repeated rows stay; columns of ``pages`` with the names of the
    results are replaced.
    """
    pages = pages.drop("rule", "verdict").withColumns(
        {"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}
    )
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."),
    )
    places = pages.select("host", "path").where("host <> ''").distinct()
    asked = places.select("host", "path", F.explode(domains).alias("domain")).select(
        "host", "path", F.concat(reversed_host(F.col("domain")), "path").alias("key")
    )
    decided = (
        asked.join(sweep(asked.select("key").distinct(), rules), "key")
        .groupBy("host", "path").agg(F.max("rule").alias("__decision"))
    )
    return pages.join(decided, ["host", "path"], "left").select(
        *[c for c in pages.columns],
        F.col("__decision.rule").alias("rule"),
        F.coalesce("__decision.verdict", F.lit(otherwise)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every crawled page's host, path, deciding rule and verdict under the crawl's rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, root, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )
