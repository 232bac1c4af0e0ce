"""URL filters: allow and block rules, extended to unlisted hosts over the link graph."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.llm.tables import store

DAMPING = 0.85
#: Steps between two written tables of scores.
STORED_EVERY = 8
LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Covers a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that covers a page, as a struct of its text and verdict; else null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links between hosts, ``src, dst, weight``, from ``pages(host, html)``.

    A host links to the hosts that its pages' anchors name, once per anchor, and a subdomain and the
    known host right above it link to each other.
    """
    named = pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1))
                         .alias("dst")).select("src", F.translate("dst", UPPER, LOWER).alias("dst"))
    named = named.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    hosts = pages.select("host").distinct()
    above = hosts.select(F.col("host").alias("src"), F.regexp_extract("host", r"^[^.]*\.(.+)$", 1).alias("dst"))
    above = above.join(hosts.select(F.col("host").alias("dst")), "dst", "left_semi").select("src", "dst", F.lit(1))
    return (reduce(DataFrame.union, [named, above, above.select("dst", "src", F.lit(1))])
            .where("src <> '' and dst <> '' and src <> dst").groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Trust and distrust of each host: ``host, trust, distrust``.

    Personalised PageRank from ``seeds(host, trusted, blocked)``. Trust starts at the trusted seeds
    and follows the links; distrust starts at the blocked ones and runs against them, to the hosts
    that link there. Each seed gives out its own weight, so a host's score doesn't depend on how many
    seeds there are elsewhere. The steps end when one changes all scores together by ``tolerance`` at most.
    """
    steps = reduce(DataFrame.union, [
        links.select(F.lit(kind).alias("kind"), F.col(a).alias("src"), F.col(b).alias("dst"), "weight")
        for kind, a, b in (("trust", "src", "dst"), ("distrust", "dst", "src"))])
    total = steps.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    steps = store(steps.join(total, ["kind", "src"]).select(
        "kind", "src", "dst", (F.lit(DAMPING) * F.col("weight") / F.col("total")).alias("share")), "host-steps")
    start = store(reduce(DataFrame.union, [
        seeds.where(F.col(column) > 0).select(F.lit(kind).alias("kind"), "host",
                                              ((1 - DAMPING) * F.col(column)).alias("score"))
        for kind, column in (("trust", "trusted"), ("distrust", "blocked"))]), "host-seeds")
    again = start.withColumn("change", F.lit(0.0))
    scores, change = start.withColumn("change", F.col("score")), float("inf")
    while change > tolerance:
        for _ in range(STORED_EVERY):
            moved = scores.withColumnRenamed("host", "src").join(steps, ["kind", "src"]).select(
                "kind", F.col("dst").alias("host"), *((F.col(c) * F.col("share")).alias(c) for c in ("score", "change")))
            scores = moved.union(again).groupBy("kind", "host").agg(*(F.sum(c).alias(c) for c in ("score", "change")))
        scores = store(scores, "host-scores")
        change = scores.agg(F.sum("change")).first()[0] or 0.0
    return scores.groupBy("host").agg(*(
        F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
        for kind in ("trust", "distrust")))


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", least_distrust: float = 1e-9) -> DataFrame:
    """A verdict for each page: id, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    The longest rule that covers a page decides. Pages without one are judged by their host: it is
    blocked if its distrust is at least ``least_distrust`` and exceeds its trust. The seeds are the
    hosts of whose pages the rules allow, or block, more than half. Both scores count in seeds, so hosts
    that no link leads to or from don't change the verdict.

    A null url, or one without ``://``, has an empty host and path and is allowed, as is a host that
    neither kind of score reaches. Null html has no links. Repeated rows each come back. An empty
    table gives an empty result.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"),
                          F.col(html_col).alias("html"), match_rule(host, path, rules).alias("match"))
    seeds = judged.where("host <> ''").groupBy("host").agg(
        *((F.count_if(F.col("match.verdict") == verdict) * 2 > F.count("*")).cast("int").alias(name)
          for name, verdict in (("trusted", "allow"), ("blocked", "block"))))
    scores = propagate(store(host_links(judged), "host-links"), seeds, max(least_distrust / 10, 1e-12))
    trust, distrust = (F.round(F.coalesce(c, F.lit(0.0)), 12) for c in ("trust", "distrust"))
    by_host = F.when((distrust >= least_distrust) & (distrust > trust), "block").otherwise("allow")
    return (judged.drop("html").join(scores, "host", "left")
            .select(F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", by_host).alias("verdict"), trust.alias("trust"),
                    distrust.alias("distrust")))
