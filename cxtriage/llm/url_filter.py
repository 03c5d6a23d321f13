"""Judging URLs by rules and by a tree of path templates.

Listed rules decide the URLs they fit, and those decisions are the labels the
tree learns from.  Which path segments vary is counted: a segment is a name of
its host if enough of the host's URLs have it at the same place, and a wildcard
otherwise, so all ``/user/<name>/posts`` are one template.

Every host has a tree of templates with the labelled URLs below each branch.
Branches of one parent whose shares of blocked URLs are alike are merged and
count together.  Where merged branches don't differ significantly from their
parent, they take its share; the others' shares are smoothed by it.  A URL that
no rule fits is blocked when its template's share is high enough.

Defined cases: a null URL, or one without ``://``, has an empty host and path,
which no rule fits.  Without any labelled URL everything is allowed.  Repeated
rows count as often as they occur and get the same verdict.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cxtriage.llm.common import free_name, persisted, read_table
from cxtriage.operators.joins import materialize

# (verdict, host and start of the path); a rule also fits the host's subdomains.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Labelled URLs the parent's share counts for; deviations, in standard errors, that keep a branch apart.
SMOOTHING = 10.0
SEPARATION = 2.0
BLOCKED_SHARE = 0.8

# A name is shared by this part of its host's URLs, and by more than the square root of their number.
NAME_SHARE = 0.01
# Steps between no and all URLs blocked, of equal width in standard errors; branches on one step are alike.
SHARE_STEPS = 8


def url_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """struct(verdict, rule) of the longest rule that fits, or null."""
    fitting = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + start)
        fitting = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fitting)
    return fitting


def path_segments(path: Column) -> Column:
    return F.filter(F.split(path, "/"), lambda s: s != "")


def _at_place(segment: Column, place: Column) -> Column:
    return F.concat_ws("/", place, segment)


def host_names(urls: DataFrame) -> DataFrame:
    """(host, names): the segments, with their places, that are names; ``urls`` has the columns host and segments.

    By the least share of a name, a host has at most a hundred for each segment of its average path.
    """
    totals = urls.groupBy("host").agg(F.count("*").alias("urls"))
    placed = urls.select("host", F.posexplode("segments").alias("place", "segment"))
    counts = placed.groupBy("host", _at_place(F.col("segment"), F.col("place")).alias("name")).agg(F.count("*").alias("n"))
    # A name occurs twice at least, which most varying segments don't.
    named = counts.filter("n > 1").join(totals, "host").filter((F.col("n") > F.sqrt("urls")) & (F.col("n") >= NAME_SHARE * F.col("urls")))
    return named.groupBy("host").agg(F.collect_list("name").alias("names"))


def path_template(segments: Column, names: Column) -> Column:
    """All segments, with wildcards for those that aren't names."""
    return F.transform(segments, lambda s, i: F.when(F.array_contains(names, _at_place(s, i)), s).otherwise("*"))


def _branches(template: Column) -> Column:
    """Short names of the host's root and of every branch on the way to a template."""
    return F.aggregate(template, F.array(F.lit("")), lambda line, s: F.array_append(line, F.md5(F.concat_ws("/", F.element_at(line, -1), s))))


def _share_step(n: Column, blocked: Column, prior: float) -> Column:
    """The step of a smoothed share.  The standard error of its arc sine depends on ``n`` only, not on the share."""
    share = (blocked + SMOOTHING * prior) / (n + SMOOTHING)
    return F.floor(F.asin(F.sqrt(share)) * (2 * SHARE_STEPS / math.pi))


def template_shares(labelled: DataFrame, prior: float) -> DataFrame:
    """(host, template, share): the merged and smoothed share of blocked URLs of every template that occurs.

    ``labelled`` has the columns host, template and blocked (null: not labelled).
    """
    leaves = labelled.groupBy("host", "template").agg(F.count("blocked").alias("n"), F.sum(F.col("blocked").cast("long")).alias("blocked"))
    leaves = persisted(leaves.withColumns({"blocked": F.coalesce("blocked", F.lit(0)), "line": _branches(F.col("template"))}))
    on_branch = leaves.select("host", F.element_at("line", -1).alias("leaf"), "n", "blocked", "line", F.posexplode("line").alias("depth", "branch"))
    on_branch = on_branch.withColumn("parent", F.coalesce(F.get("line", F.col("depth") - 1), F.lit("none"))).drop("line")
    nodes = on_branch.groupBy("host", "parent", "branch").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).filter("n > 0")
    nodes = nodes.withColumn("step", _share_step(F.col("n"), F.col("blocked"), prior))
    merged = nodes.groupBy("host", "parent", "step").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    nodes = nodes.select("host", "parent", "branch", "step").join(merged, ["host", "parent", "step"]).select("host", "branch", "n", "blocked")
    # From the host down: branches that are much like their parent take the parent's share.
    ancestry = on_branch.select("host", "leaf", "depth", "branch").join(nodes, ["host", "branch"]).groupBy("host", "leaf").agg(
        F.sort_array(F.collect_list(F.struct("depth", "n", "blocked"))).alias("line")
    )

    def descend(share: Column, node: Column) -> Column:
        # Half a URL of each kind keeps the standard error above zero.
        spread = F.sqrt((share * node["n"] + 0.5) * ((1 - share) * node["n"] + 0.5)) / node["n"]
        apart = F.abs(node["blocked"] / node["n"] - share) > SEPARATION * spread / F.sqrt(node["n"])
        return F.when(apart, (node["blocked"] + SMOOTHING * share) / (node["n"] + SMOOTHING)).otherwise(share)

    shares = ancestry.select("host", "leaf", F.aggregate("line", F.lit(prior), descend).alias("share"))
    return leaves.select("host", F.element_at("line", -1).alias("leaf"), "template").join(shares, ["host", "leaf"]).select("host", "template", "share")


def judge_urls(pages: DataFrame, url_col: str = "url", rules: Sequence[tuple[str, str]] = RULES, blocked_share: float = BLOCKED_SHARE) -> DataFrame:
    """``pages`` with host, path, rule, blocked_share and verdict, which replace columns of the same name."""
    own = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "blocked_share", "verdict")]
    listed, template, names = (free_name(pages, c) for c in ("listed", "template", "names"))
    url = F.col(url_col).cast("string")
    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)}).withColumns(
        {listed: longest_rule(F.col("host"), F.col("path"), rules), template: path_segments(F.col("path"))}
    )
    # Written as tables, both are broadcast if their size allows; else a frequent host's join can be split.
    known = materialize(host_names(parsed.select("host", F.col(template).alias("segments"))), max_files=None).toDF("host", names)
    parsed = parsed.join(known, "host", "left").withColumn(template, path_template(F.col(template), F.col(names)))
    labelled = parsed.select("host", F.col(template).alias("template"), (F.col(listed)["verdict"] == "block").alias("blocked"))
    prior = labelled.agg(F.avg(F.col("blocked").cast("int"))).first()[0] or 0.0
    shares = materialize(template_shares(labelled, prior), max_files=None).toDF("host", template, "blocked_share")
    learnt = F.when(F.col("blocked_share") >= blocked_share, "block").otherwise("allow")
    return (
        parsed.select(*own, "host", "path", listed, template)
        .join(shares, ["host", template], "left")
        .select(*own, "host", "path", F.col(listed)["rule"].alias("rule"), "blocked_share", F.coalesce(F.col(listed)["verdict"], learnt).alias("verdict"))
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"])).select("page_id", "host", "path", "rule", "verdict", "blocked_share")
