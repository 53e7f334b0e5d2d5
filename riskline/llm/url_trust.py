"""URL filtering by rules and, where no rule fits, by what a host's links say about it.

Trust flows along links: a host that trusted hosts link to is likely fine.
Distrust flows against them: a host that links to blocked ones is suspect.  Both
are personalised PageRanks over edges between hosts, one from the hosts of
allowed pages, one from those of blocked pages.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.plans.storage import run_dir, write_and_read

#: (verdict, host and path); a rule holds for the host's subdomains too, and the longest that fits decides.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Each round changes ranks by at most ``DAMPING`` of the last change, so about 100 rounds meet the tolerance.
DAMPING, ROUNDS, TOLERANCE = 0.85, 200, 1e-6
#: Share of a host's trust and distrust together above which it is blocked.
LEAST_DISTRUST = 0.5

_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url.cast("string"), r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def fitting_rule(host: F.Column, path: F.Column, rules: tuple[tuple[str, str], ...]) -> tuple[F.Column, F.Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for what, text in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, own_path = text.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def spread(edges: DataFrame, seeds: DataFrame, folder: str, damping: float = DAMPING, rounds: int = ROUNDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank ``(kind, host, rank)`` for each ``kind`` of seeds.

    ``edges`` has ``(kind, src, dst, weight)``, weights summing to one by source;
    ``seeds`` has ``(kind, host, share)``, shares summing to one by kind.  Rounds
    go on until all ranks together change by less than ``tolerance``; if ``rounds``
    are not enough for that, an error is raised.
    """
    ranks, moved = seeds.withColumnRenamed("share", "rank"), float("inf")
    for k in range(rounds):
        sent = ranks.withColumnRenamed("host", "src").join(edges, ["kind", "src"]).select("kind", F.col("dst").alias("host"), (damping * F.col("rank") * F.col("weight")).alias("rank"), F.lit(0.0).alias("was"))
        own = seeds.select("kind", "host", ((1 - damping) * F.col("share")).alias("rank"), F.lit(0.0).alias("was"))
        old = ranks.select("kind", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("was"))
        new = write_and_read(sent.union(own).union(old).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("was").alias("was")), os.path.join(folder, f"round-{k}"))
        moved = new.agg(F.sum(F.abs(F.col("rank") - F.col("was")))).first()[0] or 0.0
        ranks = new.select("kind", "host", "rank")
        if moved < tolerance:
            return ranks
    raise RuntimeError(f"Ranks still change by {moved:g} after {rounds} rounds; the tolerance is {tolerance:g}.")


def host_distrust(pages: DataFrame, folder: str) -> DataFrame:
    """``(host, distrust)``: the part of a host's trust and distrust that is distrust, for hosts that have either.

    ``pages`` has ``(host, verdict, html)``.
    """
    # Counted by pair of hosts within each task first, so a host with most of the pages sends few rows.
    links = pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("dst"))
    links = links.select("src", F.translate("dst", _UPPER, _LOWER).alias("dst")).where("src <> dst and src <> ''").groupBy("src", "dst").count()
    links = write_and_read(links, os.path.join(folder, "links"))
    ways = links.select(F.lit("allow").alias("kind"), "src", "dst", "count").union(links.select(F.lit("block"), "dst", "src", "count"))
    total = ways.groupBy("kind", "src").agg(F.sum("count").alias("total"))
    edges = write_and_read(ways.join(total, ["kind", "src"]).select("kind", "src", "dst", (F.col("count") / F.col("total")).alias("weight")), os.path.join(folder, "edges"))
    seeds = write_and_read(pages.where("verdict is not null").groupBy(F.col("verdict").alias("kind"), "host").count(), os.path.join(folder, "seeds"))
    total = seeds.groupBy("kind").agg(F.sum("count").alias("total"))  # two rows
    seeds = seeds.join(F.broadcast(total), "kind").select("kind", "host", (F.col("count") / F.col("total")).alias("share"))
    ranks = spread(edges, seeds, folder).groupBy("host").agg(F.sum(F.when(F.col("kind") == "block", F.col("rank")).otherwise(0.0)).alias("bad"), F.sum("rank").alias("all"))
    return ranks.where("all > 0").select("host", (F.col("bad") / F.col("all")).alias("distrust"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, least_distrust: float = LEAST_DISTRUST) -> DataFrame:
    """``(page_id, host, path, rule, verdict, distrust)``, a row for each page.

    The longest fitting rule decides; without one, a host is blocked if its
    ``distrust`` exceeds ``least_distrust``, and allowed if nothing is known about
    it.  A URL that is null or has no ``://`` has an empty host and is allowed.
    Null html has no links.  Other columns are ignored.
    """
    folder = run_dir(spark, "url_trust")
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("html").cast("string").alias("html"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "verdict": verdict})
    found = write_and_read(host_distrust(judged, folder), os.path.join(folder, "distrust"))
    own = F.when(F.col("distrust") > least_distrust, "block").otherwise("allow")
    return judged.drop("html").join(found, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "distrust")
