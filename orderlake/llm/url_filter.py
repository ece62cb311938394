"""URL filtering by rules, and by trust that spreads over the links between hosts.

Rules judge the urls they fit. For all others, personalised PageRank carries
trust from hosts with allowed pages along links, and distrust from hosts with
blocked pages against them: who links to blocked hosts is suspect. A host whose
distrust outweighs its trust is blocked. That includes the hosts of blocked pages
themselves, whether or not any host links to another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
# Ranks are settled when a round moves less than this share of them.
SETTLED = 1e-4


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting(rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (host, then path) that fits ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight): links of ``pages`` (host, html) to other hosts; each host's weights add up to one."""
    links = (pages.select(F.col("host").alias("source"), F.explode(
                F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), 1)).alias("url"))
             .withColumn("target", url_host(F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))))
             .filter("source != target AND source != '' AND target != ''")
             .groupBy("source", "target").agg(F.count("*").alias("links")))
    totals = links.groupBy("source").agg(F.sum("links").alias("total"))
    return links.join(totals, "source").select("source", "target", (F.col("links") / F.col("total")).alias("weight"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, rank): PageRank over ``links`` that restarts at ``seeds`` (host, share)."""
    ranks = stored(seeds.withColumnRenamed("share", "rank"), "ranks")
    while True:
        arrived = (links.join(ranks.withColumnRenamed("host", "source"), "source")
                   .groupBy(F.col("target").alias("host")).agg((DAMPING * F.sum(F.col("weight") * F.col("rank"))).alias("rank")))
        started = seeds.select("host", ((1 - DAMPING) * F.col("share")).alias("rank"))
        after = arrived.unionByName(started).groupBy("host").agg(F.sum("rank").alias("rank"))
        both = stored(after.join(ranks.withColumnRenamed("rank", "before"), "host", "full")
                      .select("host", F.coalesce("rank", F.lit(0.0)).alias("rank"), F.coalesce("before", F.lit(0.0)).alias("before")), "ranks")
        ranks = both.select("host", "rank")
        moved, total = both.agg(F.sum(F.abs(F.col("rank") - F.col("before"))), F.sum("rank")).first()
        if not total or moved <= SETTLED * total:
            return ranks


def _seeds(judged: DataFrame, verdict: str) -> DataFrame:
    """Hosts by their share of the pages that rules gave ``verdict``."""
    counts = judged.filter(F.col("ruled") == verdict).groupBy("host").agg(F.count("*").alias("n"))
    return counts.crossJoin(F.broadcast(counts.agg(F.sum("n").alias("total")))).select("host", (F.col("n") / F.col("total")).alias("share"))


def judge_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    A rule such as ``example.net/en/`` fits the host, its subdomains, and paths
    that start like its own; the longest fitting rule decides. Pages that no rule
    fits are blocked if their host has more distrust than trust, which a host also
    gets from its own ruled pages. A url without a host is allowed, and so is a
    host that neither trust nor distrust reaches.
    """
    judged = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
              .withColumn("rule", _fitting([*block, *allow]))
              .withColumn("ruled", F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")))
    links = stored(host_links(pages.select(url_host(F.col("url")).alias("host"), "html")), "host-links")
    into = links.groupBy("target").agg(F.sum("weight").alias("total"))
    reverse = stored(links.join(into, "target").select(
        F.col("target").alias("source"), F.col("source").alias("target"), (F.col("weight") / F.col("total")).alias("weight")), "host-links")
    trust = spread(links, stored(_seeds(judged, "allow"), "seeds")).withColumnRenamed("rank", "trust")
    distrust = spread(reverse, stored(_seeds(judged, "block"), "seeds")).withColumnRenamed("rank", "distrust")
    suspects = stored(distrust.join(trust, "host", "left")
                      .filter(F.col("distrust") > F.coalesce("trust", F.lit(0.0))).select("host", F.lit("block").alias("spread")), "suspects")
    return (judged.join(suspects, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", "spread", F.lit("allow")).alias("verdict")))
