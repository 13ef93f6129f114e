"""URL filtering by rules and, where no rule fits, by trust along links.

A rule is a host and the start of a path. It fits the host and its subdomains;
the longest fitting rule decides. Hosts of allowed pages are seeds of trust,
hosts of blocked pages seeds of distrust. Trust flows from a host to the hosts
it links to. Distrust flows the other way, since linking to a blocked host
speaks against the linking one. Both are personalised PageRanks: of what a host
receives, a share ``DAMPING`` is passed on, divided by number of links. A page
without a rule is blocked if its host's distrust is more than ``DISTRUST_RATIO``
times its trust.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.runtime import count_if_small, cut_lineage, maybe_broadcast
from kegline.sources import tables

DAMPING = 0.85
# Flow below this share of the seeds no longer changes a verdict.
TOLERANCE = 0.01
DISTRUST_RATIO = 2.0

RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]

LINKED_HOST = r"""(?i)href\s*+=\s*+["']?+(?:https?:)?+//([^/?#"'\s<>]++)"""
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for null and for URLs without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*+", 0)
    return F.translate(host, CAPITALS, SMALL), F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, _rules): the rules for each host or a domain above it, longest first."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct(F.length(F.concat("rule_host", "rule_path")).alias("length"), "rule_host", "rule_path", "rule_verdict")
    few = count_if_small(rules) is not None
    fitting = hosts.select("host", F.explode(above).alias("rule_host")).join(maybe_broadcast(rules, few), "rule_host")
    return fitting.groupBy("host").agg(F.sort_array(F.collect_set(rule), asc=False).alias("_rules"))


def propagate(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """(host, score): what flows from ``seeds`` (host, score) over ``edges`` (source, target, share).

    Shares leaving one host add up to 1. After n steps at most ``DAMPING`` to
    the power n is still on its way, which gives the number of steps.
    """
    total = moving = cut_lineage(seeds)
    for _ in range(math.ceil(math.log(TOLERANCE) / math.log(DAMPING))):
        moving = cut_lineage(
            edges.join(moving.withColumnRenamed("host", "source"), "source").groupBy(F.col("target").alias("host"))
            .agg((F.sum(F.col("share") * F.col("score")) * DAMPING).alias("score"))
        )
        if not moving.limit(1).count():
            break
        total = cut_lineage(total.unionByName(moving).groupBy("host").agg(F.sum("score").alias("score")))
    return total


def _edges(links: DataFrame, source: str, target: str) -> DataFrame:
    """Links with the share that each target gets from its source."""
    all_links = links.groupBy(F.col(source).alias("source")).agg(F.sum("n").alias("_all"))
    return cut_lineage(links.select(F.col(source).alias("source"), F.col(target).alias("target"), "n").join(all_links, "source").select(
        "source", "target", (F.col("n") / F.col("_all")).alias("share")))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``pages`` has page_id, url and html; ``rules`` are (allow or block, host, start
    of the path). ``rule`` is null where none fits. Repeated rows give repeated
    results, null html has no links, and an empty table gives no rows.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    table = spark.createDataFrame(rules, "rule_verdict STRING, rule_host STRING, rule_path STRING")
    rows = cut_lineage(pages.select("page_id", host.alias("host"), path.alias("path")))
    fitting = cut_lineage(rules_by_host(rows.select("host").distinct(), table))
    few = count_if_small(fitting) is not None
    first = F.filter("_rules", lambda r: F.startswith(F.col("path"), r["rule_path"]))
    ruled = rows.join(maybe_broadcast(fitting, few), "host", "left").withColumn("_rule", F.get(first, F.lit(0))).drop("_rules")
    ruled = cut_lineage(ruled)

    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)), lambda h: F.translate(h, CAPITALS, SMALL)))
    links = cut_lineage(
        pages.select(host.alias("source"), F.explode(targets).alias("target")).where("source != target and source != ''")
        .groupBy("source", "target").agg(F.count("*").alias("n"))
    )
    seeds = lambda verdict: ruled.where(F.col("_rule.rule_verdict") == verdict).groupBy("host").agg(F.count("*").cast("double").alias("score"))
    trust = propagate(seeds("allow"), _edges(links, "source", "target")).withColumnRenamed("score", "_trust")
    distrust = propagate(seeds("block"), _edges(links, "target", "source")).withColumnRenamed("score", "_distrust")
    blocked = cut_lineage(distrust.join(trust, "host", "left").where(
        F.col("_distrust") > DISTRUST_RATIO * F.coalesce("_trust", F.lit(0.0))).select("host", F.lit(True).alias("_blocked")))
    judged = ruled.join(maybe_broadcast(blocked, count_if_small(blocked) is not None), "host", "left")
    by_links = F.when(F.col("_blocked"), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.concat("_rule.rule_host", "_rule.rule_path").alias("rule"),
        F.coalesce("_rule.rule_verdict", by_links).alias("verdict"),
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages of the crawl to use."""
    return judge(tables.load(spark, data_dir, "pages"), RULES)
