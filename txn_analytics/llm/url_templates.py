"""Judging URLs by rules and, where no rule fits, by learned path templates.

A rule such as ``example.com/de/`` fits its host and all subdomains if the path starts with
the rule's path; the longest rule that fits decides. The URLs that rules decide are labelled
examples for the rest; pages may bring further labels, say from a review of their content.

Each host's paths form a tree of segments. Level by level, segments that hold too small a
share of their parent's pages become the wildcard ``*``, unless their labels differ from those of
the other small ones; such a segment is a branch of its own. Large branches whose labels
and share of end points are statistically alike are merged into one. A template is blocked
if its purity is high enough: the share of blocked among its labelled pages, smoothed towards
one half by a few pages more and by its pages without a label. A template without labelled
pages is never blocked.

The tree is built by grouped aggregations over distinct paths; a parent keeps at most
``1 / min_share`` large branches. Segments beyond ``max_depth`` count as one.

A null URL or one without ``://`` has an empty host and path, which fit no rule.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txn_analytics.llm.storage import stored

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host followed by a path that starts with a slash."""

    verdict: str  # "allow" or "block"
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def url_host(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def first_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; null if none does."""
    kind = "struct<rule:string,verdict:string>"
    chosen = F.lit(None).cast(kind)
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        found = F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(rule.fits(host, path), found).otherwise(chosen)
    return chosen


def _alike(share: Column, pooled: Column, n: Column) -> Column:
    """Whether a share among ``n`` lies within two standard errors of the pooled share."""
    return F.abs(share - pooled) <= 2 * F.sqrt(pooled * (1 - pooled) / n) + 1e-9


def path_templates(paths: DataFrame, max_depth: int = 8, min_share: float = 0.05, min_pages: int = 3) -> DataFrame:
    """Adds ``template`` to ``paths (host, path, n, allowed, blocked)``, one row per distinct path."""
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    tail = F.array_join(F.slice("parts", max_depth, 1_000_000), "/")
    tree = paths.withColumn("parts", parts).withColumn(
        "parts",
        F.when(F.size("parts") <= max_depth, F.col("parts")).otherwise(
            F.concat(F.slice("parts", 1, max_depth - 1), F.array(tail))
        ),
    )
    tree = stored(tree.withColumn("template", F.lit("")), "templates")
    depth = tree.agg(F.max(F.size("parts"))).first()[0] or 0
    for level in range(depth):
        at = tree.withColumn("segment", F.get("parts", F.lit(level)))
        nodes = at.where("segment is not null").groupBy("host", "template", "segment").agg(
            F.sum("n").alias("n"),
            F.sum("allowed").alias("allowed"),
            F.sum("blocked").alias("blocked"),
            F.sum(F.when(F.size("parts") == level + 1, F.col("n")).otherwise(0)).alias("ends"),
        )
        parents = nodes.groupBy("host", "template").agg(F.sum("n").alias("parent_n"))
        judged = (
            nodes.join(parents, ["host", "template"])
            .withColumn("literal", F.col("n") >= F.greatest(F.lit(min_pages), min_share * F.col("parent_n")))
            .withColumn("labelled", F.col("allowed") + F.col("blocked"))
        )
        small = judged.where(~F.col("literal"))
        rest = small.groupBy("host", "template").agg(
            *[(F.sum(of) / F.sum("n")).alias(f"rest_{of}") for of in ("allowed", "blocked")]
        )
        own = small.where("labelled > 0").join(rest, ["host", "template"]).where(
            ~_alike(F.col("allowed") / F.col("n"), F.col("rest_allowed"), F.col("n"))
            | ~_alike(F.col("blocked") / F.col("n"), F.col("rest_blocked"), F.col("n"))
        )
        # Branches with and without labels are never merged: nothing says that they are alike.
        family = ["host", "template", "has_labels"]
        literals = judged.where("literal").withColumn("has_labels", F.col("labelled") > 0)
        pools = literals.groupBy(*family).agg(
            (F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).alias("pool_blocked"),
            (F.sum("ends") / F.sum("n")).alias("pool_ends"),
        )
        alike = literals.join(pools, family).withColumn(
            "merges",
            _alike(F.col("blocked") / F.greatest("labelled", F.lit(1)), F.col("pool_blocked"), F.greatest("labelled", F.lit(1)))
            & _alike(F.col("ends") / F.col("n"), F.col("pool_ends"), F.col("n")),
        )
        merged = alike.where("merges").groupBy(*family).agg(F.array_join(F.array_sort(F.collect_set("segment")), "|").alias("name"))
        names = alike.join(merged, family, "left").select(
            "host", "template", "segment", F.when(F.col("merges"), F.col("name")).otherwise(F.col("segment")).alias("name")
        ).unionByName(own.select("host", "template", "segment", F.col("segment").alias("name")))
        tree = stored(
            at.join(names, ["host", "template", "segment"], "left").select(
                "host",
                "path",
                "n",
                "allowed",
                "blocked",
                "parts",
                F.when(F.col("segment").isNull(), F.col("template"))
                .otherwise(F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*"))))
                .alias("template"),
            ),
            "templates",
        )
    return tree.drop("parts")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    id_col: str = "page_id",
    prior_pages: float = 4.0,
    min_purity: float = 0.8,
    label_col: str | None = None,
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and
    ``purity`` (of the page's template).

    ``label_col`` holds ``allow`` or ``block`` for pages with a known label and NULL for others.
    Labels teach templates; a page without a rule is judged by its template, labelled or not.
    """
    known = F.lit(None).cast("string") if label_col is None else F.col(label_col)
    rows = (
        pages.select(
            F.col(id_col).alias("page_id"),
            url_host(F.col(url_col)).alias("host"),
            url_path(F.col(url_col)).alias("path"),
            known.alias("known"),
        )
        .withColumn("ruled", first_rule(rules, F.col("host"), F.col("path")))
        .withColumn("label", F.coalesce("ruled.verdict", "known"))
    )
    paths = rows.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == "allow").alias("allowed"),
        F.count_if(F.col("label") == "block").alias("blocked"),
    )
    templates = path_templates(paths)
    purity = templates.groupBy("host", "template").agg(
        (
            (F.sum("blocked") + (F.sum(F.col("n") - F.col("allowed") - F.col("blocked")) + prior_pages) / 2)
            / (F.sum("n") + prior_pages)
        ).alias("purity")
    )
    learned = templates.join(purity, ["host", "template"]).select("host", "path", "template", "purity")
    by_template = F.when(F.col("purity") >= min_purity, F.lit("block")).otherwise(F.lit("allow"))
    return rows.join(learned, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", by_template).alias("verdict"),
        "template",
        "purity",
    )
