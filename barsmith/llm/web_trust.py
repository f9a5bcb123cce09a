"""Allowing and blocking web pages by rules, and by the links between hosts where no rule fits.

Trust flows from trusted hosts along their links. Distrust flows from blocked
hosts against the links, to the hosts that point at them, in proportion to how many of their links do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import materialise, remove_tables, written_tables

HOST = r"^.*?://([^/?#]*)"
PATH = r"^.*?://[^/?#]*([^?#]*)"
RESTART = 0.15  # the chance that a walk ends at each step
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, and from there to the query.

    Both are empty for NULL and for text without ``://``.
    """
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, "(?s)" + HOST, 1)), F.regexp_extract(url, "(?s)" + PATH, 1)


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)``: the longest rule for each of the distinct ``places(host, path)`` that one fits.

    A rule is a ``host/path`` text; it fits its host and all subdomains where the path starts with the rule's. Of equally long
    rules the one with the longer host counts, and of contradicting rows for one rule the block. Each place is looked up by the
    few texts that a fitting rule can have, so the number of rules hardly matters.
    """
    rules = rules.groupBy("rule").agg(F.max("verdict").alias("verdict")).withColumn("rule_host", F.substring_index("rule", "/", 1))
    labels = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    sizes = rules.groupBy("rule_host").agg(F.collect_set(F.length("rule") - F.length("rule_host")).alias("sizes"))
    domains = F.expr(f"transform(sequence(1, least({labels}, size(split(host, '[.]')))), k -> substring_index(host, '.', -k))")
    ruled_hosts = places.select("host").distinct().select("host", F.explode(domains).alias("rule_host")).join(sizes, "rule_host")
    looked_up = (places.join(ruled_hosts, "host")
                 .select("host", "path", "rule_host", F.explode(F.filter("sizes", lambda n: n <= F.length("path"))).alias("size"))
                 .select("host", "path", F.concat("rule_host", F.substring("path", F.lit(1), F.col("size"))).alias("rule")))
    order = F.struct(F.length("rule"), F.length("rule_host"))
    return (looked_up.join(rules, "rule").groupBy("host", "path")
            .agg(F.max_by(F.struct("rule", "verdict"), order).alias("best")).select("host", "path", "best.*"))


def host_links(pages: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: how many pages of one host link to another. Links within a host say nothing."""
    linked = pages.where("host <> ''").select("host", F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)), lower_ascii))).alias("dst"))
    return linked.where("host <> dst").groupBy(F.col("host").alias("src"), "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def personalised_pagerank(edges: DataFrame, seeds: DataFrame, shared_by: str = "src", tolerance: float = 1e-4) -> DataFrame:
    """``(host, score)``: how often walks along ``edges(src, dst, weight)``, one from each of ``seeds(host)``, end at a host.

    A step moves on by an edge's share in the weight of all edges of its ``src``, or of its ``dst`` if ``shared_by`` says so.
    Every seed counts the same however many there are, so seeds elsewhere do not change a host's score.
    The walks end once a step reaches no new host and changes no score by more than the share
    ``tolerance`` of it; from then on no later step does. Hosts they cannot reach are left out.
    """
    restart = seeds.select("host", F.lit(RESTART).alias("score"), F.lit(0.0).alias("before"))
    whole = edges.groupBy(shared_by).agg(F.sum("weight").alias("all"))
    steps = materialise(edges.join(whole, shared_by).select(F.col("src").alias("host"), "dst", (F.col("weight") / F.col("all")).alias("share")), "links")
    scores, behind = restart, []
    while True:
        moved = steps.join(scores, "host").select(F.col("dst").alias("host"), (F.col("share") * F.col("score") * (1 - RESTART)).alias("score"), F.lit(0.0).alias("before"))
        old = scores.select("host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        with written_tables() as written:
            scores = materialise(restart.unionByName(moved).unionByName(old).groupBy("host").agg(
                F.sum("score").alias("score"), F.sum("before").alias("before")), "scores")
        remove_tables(behind, scores)
        behind = written
        if scores.where(F.col("score") - F.col("before") > tolerance * F.col("score")).isEmpty():
            return scores.select("host", "score")


def judge_pages(pages: DataFrame, rules: DataFrame, min_distrust: float = 0.2) -> DataFrame:
    """``(page_id, url, host, path, rule, verdict, trust, distrust)`` for every row of ``pages(page_id, url, html)``.

    ``rules(rule, verdict)`` gives ``allow`` or ``block`` for ``host/path`` texts; the longest fitting rule decides.
    Other pages follow their host: it is blocked if its distrust exceeds its trust and reaches the share
    ``min_distrust`` of a blocked host's own. About a quarter of a host's links must lead to blocked hosts for that. Hosts that a rule blocks as a whole are sources of distrust, also those that
    are only linked to; other hosts with an allowed page are sources of trust. Pages without a host are allowed.
    """
    host, path = host_and_path(F.col("url"))
    judged = materialise(pages.select("page_id", "url", host.alias("host"), path.alias("path")), "pages")
    links = materialise(host_links(pages.select(host.alias("host"), "html")), "host-links")
    hosts = judged.select("host").union(links.select("src")).union(links.select("dst")).distinct()
    places = judged.select("host", "path").union(hosts.select("host", F.lit("/"))).distinct()
    ruled = materialise(fitting_rules(places, rules).withColumnRenamed("verdict", "ruled"), "page-rules")
    seeds = ruled.groupBy("host").agg(F.max(F.when(F.col("path") == "/", F.col("ruled"))).alias("whole"), F.bool_or(F.col("ruled") == "allow").alias("allowed"))
    blocked = seeds.where("whole = 'block'").select("host")
    trusted = seeds.where("allowed and coalesce(whole, 'allow') = 'allow'").select("host")
    trust = personalised_pagerank(links, trusted).withColumnRenamed("score", "trust")
    reversed_links = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    distrust = personalised_pagerank(reversed_links, blocked, shared_by="dst").withColumnRenamed("score", "distrust")
    scores = materialise(trust.join(distrust, "host", "full").na.fill(0.0), "host-scores")
    suspect = F.coalesce((F.col("distrust") > F.col("trust")) & (F.col("distrust") >= min_distrust * RESTART), F.lit(False))
    return judged.join(ruled, ["host", "path"], "left").join(scores, "host", "left").select(
        "page_id", "url", "host", "path", "rule", F.coalesce("ruled", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
