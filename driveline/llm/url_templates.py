"""URL filters: fixed rules and a tree of path templates.

Rules name hosts and paths to allow or block. Pages that a rule judges are also
labels for the rest: per host, paths become templates whose variable segments
are wildcards, branches that behave alike are merged, and templates whose
labelled pages are mostly blocked are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.llm.store import written
from driveline.sources.tables import load

#: (rule, verdict): a host and a path start. A rule holds for the host and all its subdomains.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Segments of a template; what lies deeper is one wildcard.
DEPTH = 4
#: A segment is variable if it has a digit, is very long, or holds an escaped character.
VARIABLE = r"[0-9]|%|.{40}"
#: Standard errors within which a branch counts as like its siblings.
LIKE = 2.0
#: Pages as if seen besides the labelled ones, half of them blocked.
SMOOTHING = 2.0
#: Share of blocked pages from which a template is rejected.
REJECT = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path after the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits, or null."""

    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)

    longest_first = sorted(rules, key=lambda r: -len(r[0]))
    found = [F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) for rule, verdict in longest_first]
    return F.coalesce(*found)


def template(path: Column) -> Column:
    """The path's first segments, variable ones as ``*``; always DEPTH + 1 entries, empty where the path ends."""
    segments = F.split(F.regexp_replace(path, "^/", ""), "/", -1)
    general = F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), F.lit("*")).otherwise(s))
    rest = F.when(F.size(segments) > DEPTH, F.lit("**")).otherwise(F.lit(""))
    padded = F.concat(general, F.array_repeat(F.lit(""), DEPTH))
    return F.concat(F.slice(padded, 1, DEPTH), F.array(rest))


def merge_branches(tree: DataFrame, level: int) -> DataFrame:
    """Turn segment ``level`` into a wildcard for branches whose pages are blocked and allowed about as often as their siblings'.

    Branches with few pages differ from their siblings only by chance and so are
    merged; a large branch that is blocked more, or less, stays apart.
    """
    parent = ["host", *[f"to{i}" for i in range(level)]]
    sums = [F.sum(c).alias(c) for c in ("pages", "blocked", "allowed")]
    branches = tree.groupBy(*parent, f"s{level}").agg(*sums)
    siblings = branches.groupBy(*parent).agg(*[F.sum(c).alias(f"all_{c}") for c in ("pages", "blocked", "allowed")], F.count(F.lit(1)).alias("branches"))

    def alike(part: str) -> Column:
        share = F.col(f"all_{part}") / F.col("all_pages")
        return F.abs(F.col(part) / F.col("pages") - share) <= LIKE * F.sqrt(share * (1 - share) / F.col("pages"))

    same = (F.col("branches") > 1) & (F.col(f"s{level}") != "") & alike("blocked") & alike("allowed")
    named = F.when(same, F.lit("*")).otherwise(F.col(f"s{level}")).alias(f"to{level}")
    merged = branches.join(siblings, parent).select(*parent, f"s{level}", named)
    return written(tree.join(merged, [*parent, f"s{level}"]), "url_tree")


def judge_templates(pages: DataFrame) -> DataFrame:
    """(host, template, general, purity, rejected) for each template of ``pages`` (host, template, verdict).

    The tree works on one row for each host and template with its counts, so
    its size follows the sites' structure, not their number of pages.
    """
    count = lambda verdict: F.count_if(F.col("verdict") == verdict)
    tree = pages.groupBy("host", "template").agg(F.count(F.lit(1)).alias("pages"), count("block").alias("blocked"), count("allow").alias("allowed"))
    tree = written(tree.select("*", *[F.col("template")[i].alias(f"s{i}") for i in range(DEPTH)]), "url_tree")
    tree = reduce(merge_branches, range(DEPTH), tree)
    general = [f"to{i}" for i in range(DEPTH)]
    totals = tree.groupBy("host", *general).agg(F.sum("blocked").alias("b"), F.sum("allowed").alias("a"))
    purity = (F.col("b") + SMOOTHING / 2) / (F.col("a") + F.col("b") + SMOOTHING)
    judged = tree.join(totals, ["host", *general])
    path = F.concat(F.lit("/"), F.array_join(F.filter(F.array(*general), lambda s: s != ""), "/"))
    return judged.select("host", "template", path.alias("general"), purity.alias("purity"), (purity >= REJECT).alias("rejected"))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) per row of ``pages`` (page_id, url).

    A rule's verdict is final. Other pages are blocked if their template is
    rejected. A url that is null or has no ``://`` has an empty host and path
    and forms a template of its own. Repeated rows are judged alike; extra
    columns are ignored; an empty table gives an empty one.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parsed.select("*", rule_for(F.col("host"), F.col("path"), rules).alias("found"), template(F.col("path")).alias("template"))
    ruled = written(ruled.select("page_id", "host", "path", "found.*", "template"), "urls")
    judged = written(judge_templates(ruled), "url_templates")
    verdict = F.coalesce("verdict", F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow")))
    return ruled.join(judged, ["host", "template"]).select("page_id", "host", "path", "rule", verdict.alias("verdict"), F.col("general").alias("template"), "purity")


def filter_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return filter_urls(load(spark, tables_dir, "pages"))
