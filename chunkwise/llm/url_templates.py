"""Judge URLs by host rules and, where none fits, by a tree of path templates.

Per host the segments of a path form a tree.  Segments that vary (they hold
digits, or nearly every URL has its own) become the wildcard ``*``; sibling
branches whose labelled URLs are blocked at about the same rate are merged.
The tree has a few levels everywhere, and more where a template still holds both
allowed and blocked URLs.
A template's share of blocked URLs is smoothed towards that of its parent, and
at the top towards that of equal first segments on all hosts, so templates
without labels of their own still get a verdict.  Labels are the verdicts of
the rules themselves.

All steps are DataFrame operations.  URLs are first counted by host and masked
path; the tree is built from these counts, so a host with a third of all URLs
is no larger than its distinct templates.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm.tables import read
from chunkwise.plans.store import RunStore

#: (verdict, rule); a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (verdict, rule) of the longest rule that fits, or null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _masked(path: Column) -> Column:
    """Path segments, those with digits as ``*``."""
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""),
                       lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))


def template_purity(paths: DataFrame, depth: int, store: RunStore, strength: float = 4.0,
                    many: int = 20, varied: float = 0.5, alike: float = 2.0) -> DataFrame:
    """The smoothed share of blocked URLs of every host and masked path.

    ``paths`` has host, parts (array), n, labelled and blocked.  A segment
    becomes a wildcard where its parent has at least ``many`` different values
    and these are more than ``varied`` of its URLs.  Branches within ``alike``
    standard errors of their siblings' common rate are merged.  ``strength`` is
    how many labelled URLs the parent's rate counts for.  After ``depth`` levels,
    only templates with both labels and longer paths go on.  Each level is written to
    ``store``, or the plan would grow fivefold with every one.
    """
    rate = lambda n, blocked, prior: (F.col(blocked) + F.lit(strength) * prior) / (F.col(n) + F.lit(strength))
    first = F.coalesce(F.get("parts", F.lit(0)), F.lit(""))
    total = paths.agg(F.sum("labelled").alias("_n"), F.sum("blocked").alias("_b"))
    anywhere = (paths.groupBy(first.alias("first"))
                .agg(F.sum("labelled").alias("_l"), F.sum("blocked").alias("_k"))
                .join(total, F.lit(True))
                .select("first", rate("_l", "_k", (F.col("_b") + 1) / (F.col("_n") + 2)).alias("purity")))
    tree = paths.withColumn("first", first).join(anywhere, "first").withColumn("node", F.lit(""))
    done = []
    for level in itertools.count():
        segment = F.coalesce(F.get("parts", F.lit(level)), F.lit(""))
        tree = tree.withColumn("segment", segment)
        children = (tree.groupBy("host", "node", "segment")
                    .agg(F.sum("n").alias("n"), F.max(F.size("parts")).alias("longest"), F.sum("labelled").alias("labelled"),
                         F.sum("blocked").alias("blocked")))
        parents = (children.groupBy("host", "node")
                   .agg(F.count("*").alias("values"), F.sum("n").alias("urls"),
                        F.sum("labelled").alias("_l"), F.sum("blocked").alias("_b")))
        pooled = (F.col("_b") + 1) / (F.col("_l") + 2)
        error = F.sqrt(F.col("labelled") * pooled * (1 - pooled))
        branch = (F.when((F.col("values") >= many) & (F.col("values") > F.col("urls") * varied), F.lit("*"))
                  .when(F.abs(F.col("blocked") - F.col("labelled") * pooled) <= alike * error, F.lit("~"))
                  .otherwise(F.col("segment")))
        branches = children.join(parents, ["host", "node"]).withColumn("branch", branch)
        sums = (branches.groupBy("host", "node", "branch")
                .agg(F.sum("labelled").alias("_l"), F.sum("blocked").alias("_b"),
                     ((F.sum("blocked") > 0) & (F.sum("blocked") < F.sum("labelled"))
                      & (F.max("longest") > level + 1)).alias("mixed")))
        named = (branches.select("host", "node", "segment", "branch").join(sums, ["host", "node", "branch"])
                 .select("host", "node", "segment", "branch", "_l", "_b", "mixed"))
        tree = (tree.join(named, ["host", "node", "segment"])
                .withColumn("purity", rate("_l", "_b", F.col("purity")))
                .withColumn("node", F.concat_ws("/", "node", "branch"))
                .drop("branch", "_l", "_b", "segment"))
        tree = store.write(tree, f"level-{level}")  # or the plan would grow fivefold with each level
        if level + 1 >= depth:
            done.append(tree.filter("not mixed").select("host", "parts", "purity", F.col("node").alias("template")))
            tree = tree.filter("mixed")
            if tree.isEmpty():
                return functools.reduce(DataFrame.union, done)
        tree = tree.drop("mixed")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, depth: int = 3,
               reject_at: float = 0.5) -> DataFrame:
    """Every page with host, path, the rule that fits, and a verdict ``allow`` or ``block``.

    Null URLs and URLs without a host are judged like any other template: they
    share the empty host.  Equal rows get equal verdicts.
    """
    store = RunStore(pages.sparkSession, "urls")
    host, path = split_url(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("parts", _masked(F.col("path"))))
    judged = store.write(judged.select("page_id", "host", "path", "parts", F.col("found.rule").alias("rule"),
                                       F.col("found.verdict").alias("ruled")), "judged")
    paths = store.write(judged.groupBy("host", "parts").agg(
        F.count("*").alias("n"), F.count("ruled").alias("labelled"),
        F.count(F.when(F.col("ruled") == "block", 1)).alias("blocked")), "paths")
    purity = template_purity(paths, depth, store)
    return (judged.join(purity, ["host", "parts"])
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("purity") >= reject_at, "block").otherwise("allow"))
                    .alias("verdict"), "template", "purity"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every URL of ``pages``."""
    return judge_urls(read(spark, folder, "pages"))
