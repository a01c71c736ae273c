"""URL filters: explicit rules first, then a tree of path templates for each host.

A host's paths form a tree of segments, as deep as the paths are. Segments that vary
(ids, dates, names without end) become the wildcard ``*``; so do branches whose labelled
pages do not differ from those of the branches beside them. A template that is left is rejected if the smoothed
share of blocked pages under it is high. Pages decided by a rule are the labels, so a
host's verdicts extend to the paths that behave alike.

Everything is DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.session import materialize

#: (verdict, host and path prefix); a rule also fits the host's subdomains.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Beside more different segments than this, a segment with fewer pages than that is one that varies.
MANY_BRANCHES, FEW_PAGES = 20, 3
#: Standard errors between a branch's blocked share and its siblings' for them to differ.
DIFFERENT = 2.0
#: Weight, in pages, of the share in all labelled pages; the smoothed share from which a template is rejected.
PRIOR_PAGES, REJECT_FROM = 2.0, 0.8


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url column; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """(``verdict``, ``rule``) of the longest rule that fits columns ``host`` and ``path``, or null."""
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fitting.append(F.when(fits & F.col("path").startswith(slash + path), found))
    return F.coalesce(*fitting)


def path_templates(pages: DataFrame) -> DataFrame:
    """(``host``, ``segments``, ``template``) for the paths of ``pages`` (``host``, ``segments``, ``blocked``).

    ``blocked`` is 1 or 0 for labelled pages and null for others.
    """
    tree = materialize(
        pages.groupBy("host", "segments")
        .agg(F.count("*").alias("pages"), F.count("blocked").alias("labelled"), F.sum("blocked").alias("blocked"))
        .fillna(0, ["blocked"]).withColumn("template", F.col("segments")),
        "path-tree",
    )
    settled, tree = tree.where(F.size("template") == 0), tree.where(F.size("template") > 0)
    level = 0
    while not tree.isEmpty():
        level += 1
        at = ["host", "above", "branch"]
        tree = tree.withColumns({"above": F.slice("template", 1, level - 1), "branch": F.get("template", F.lit(level - 1))})
        sums = ("pages", "labelled", "blocked")
        branches = materialize(tree.groupBy(at).agg(F.count("*").alias("paths"), *[F.sum(c).alias(c) for c in sums]), "branches")
        siblings = branches.groupBy("host", "above").agg(
            F.count("*").alias("branches"), *[F.sum(c).alias(f"all_{c}") for c in ("paths", "labelled", "blocked")]
        )
        varies = (F.col("branches") > MANY_BRANCHES) & (F.col("pages") < FEW_PAGES)
        share = (F.col("all_blocked") + 1) / (F.col("all_labelled") + 2)
        error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
        alike = (F.col("labelled") == 0) | (F.abs(F.col("blocked") / F.col("labelled") - share) < DIFFERENT * error)
        judged = branches.join(materialize(siblings, "siblings"), ["host", "above"]).select(
            *at, ((F.col("branches") > 1) & (varies | alike)).alias("merged"), (F.col("all_paths") == 1).alias("alone")
        )
        wild = F.transform("template", lambda s, i: F.when(i == level - 1, "*").otherwise(s))
        # a path without others beside it has nothing to merge with further down
        ended = F.col("alone") | (F.size("template") == level)
        tree = materialize(
            tree.join(judged, at)
            .withColumns({"template": F.when(F.col("merged"), wild).otherwise(F.col("template")), "ended": ended})
            .drop("above", "branch", "merged", "alone"),
            "path-tree",
        )
        settled = settled.unionByName(tree.where("ended").drop("ended"))
        tree = tree.where("not ended").drop("ended")
    return settled


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``pages`` (``page_id``, ``url``) with ``host``, ``path``, ``rule``, ``verdict`` and ``template``.

    The longest fitting rule decides; ``rule`` is null where none fits, and the path
    template's blocked share decides. A null url, or one without ``://``, has an empty host
    and path and is judged with its like. Repeated rows each keep a row; input columns
    with the added names are replaced.
    """
    host, path = host_and_path("url")
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    judged = pages.drop("host", "path", "rule", "verdict", "template").withColumns({"host": host, "path": path}).withColumns({"_rule": longest_rule(rules), "_segments": segments})
    blocked = (F.col("_rule.verdict") == "block").cast("long").alias("blocked")
    tree = path_templates(judged.select("host", F.col("_segments").alias("segments"), blocked))
    templates = tree.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
    labelled, all_blocked = tree.agg(F.sum("labelled"), F.sum("blocked")).first()
    prior = PRIOR_PAGES * (all_blocked / labelled if labelled else 0.0)
    share = (F.col("b") + prior) / (F.col("n") + PRIOR_PAGES)
    rejected = materialize(templates.select("host", "template", (share >= REJECT_FROM).alias("_rejected")), "templates")
    by_path = tree.select("host", F.col("segments").alias("_segments"), "template").join(rejected, ["host", "template"])
    verdict = F.coalesce("_rule.verdict", F.when(F.col("_rejected"), "block").otherwise("allow"))
    return (
        judged.join(by_path, ["host", "_segments"])
        .withColumns({"rule": F.col("_rule.rule"), "verdict": verdict, "template": F.concat(F.lit("/"), F.array_join("template", "/"))})
        .drop("_rule", "_segments", "_rejected")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block for the url of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template")
