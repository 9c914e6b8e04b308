"""Allowing or blocking pages by rules, and by trust that spreads over links.

A page that no rule covers is judged by its host. Trust flows from hosts whose pages
rules allow, along links, as personalised PageRank; distrust flows from hosts whose
pages rules block, against the links, to those that link there. A host
whose distrust exceeds its trust by a threshold is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
#: Half of what a host has that gets nothing over links and all of whose pages rules block.
THRESHOLD = (1 - DAMPING) / 2
#: Most that later rounds could add to all hosts together when the flow ends.
TOLERANCE = THRESHOLD / 1000
#: Hosts up to this many are joined by broadcast.
BROADCAST_HOSTS = 200_000


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str  # allow or block


def host_of(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return F.coalesce(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (rule, verdict) for a host, its parent domains and the start of its path; else null."""
    by_length = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
    return F.coalesce(*(F.when((host.eqNullSafe(r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in by_length), F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target, weight) between the hosts of pages and those they link to by absolute addresses.

    A host below another that has pages, such as blog.a.org below a.org, counts as linked
    with it once each way: they have one owner.
    """
    hrefs = F.regexp_extract_all(F.coalesce(F.col(html), F.lit("")),
                                 F.lit(r"""(?i)href\s*=\s*["']?(?:https?:)?(//[^\s"'>]+)"""), F.lit(1))
    found = (pages.select(host_of(F.col(url)).alias("source"), F.explode(hrefs).alias("_to"))
                  .select("source", host_of(F.concat(F.lit(":"), "_to")).alias("target"))
                  .groupBy("source", "target").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    hosts = pages.select(host_of(F.col(url)).alias("source")).distinct()
    labels = F.split("source", r"\.")
    parents = (hosts.where(F.size(labels) > 2)
                    .select("source", F.explode(F.transform(F.sequence(F.lit(2), F.size(labels) - 1), lambda i: F.array_join(
                        F.slice(labels, i, F.size(labels)), "."))).alias("target"))
                    .join(hosts.select(F.col("source").alias("target")), "target", "left_semi"))
    family = parents.select("source", "target").union(parents.select("target", "source"))
    return (found.union(family.withColumn("weight", F.lit(1.0)))
                 .where("source != target and source != '' and target != ''")
                 .groupBy("source", "target").agg(F.sum("weight").alias("weight")))


def passed_on(amounts: DataFrame, edges: DataFrame) -> DataFrame:
    """What each host gets over each link from one that has an amount; both sides must be stored tables."""
    return (amounts.join(edges, ["host", "kind"])
                   .select(F.col("to").alias("host"), "kind", (F.col("amount") * F.col("share") * DAMPING).alias("amount")))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) once the flow from seeds of the same columns has settled.

    Both flows run in one loop, over links and reversed links. A round is one join and
    one sum per host. Its amounts are stored before the next join, so Spark may split a host with very many links there, and a
    lost executor costs one round. What a round
    adds over all hosts is at most DAMPING times what the one before added, which bounds all that is to come. The
    largest change of a single host would not: many small amounts may meet at one host later.
    """
    links = links.checkpoint()
    shares = []
    for kind, a, b in (("trust", "source", "target"), ("distrust", "target", "source")):
        total = links.groupBy(F.col(a).alias("host")).agg(F.sum("weight").alias("total")).checkpoint()
        shares.append(links.select(F.col(a).alias("host"), F.col(b).alias("to"), "weight").join(total, "host")
                           .select("host", "to", F.lit(kind).alias("kind"), (F.col("weight") / F.col("total")).alias("share")))
    edges = shares[0].union(shares[1]).checkpoint()
    seeds = seeds.select("host", F.explode(F.map_from_arrays(F.array(F.lit("trust"), F.lit("distrust")),
                                                             F.array("trust", "distrust"))).alias("kind", "amount")).where("amount > 0")
    seeds = seeds.withColumn("amount", F.col("amount") * (1 - DAMPING)).checkpoint()
    total = lambda amounts: amounts.agg(F.sum("amount")).first()[0] or 0.0
    now, reached, to_come = seeds, total(seeds), float("inf")
    while to_come > TOLERANCE:
        now = passed_on(now, edges).union(seeds).groupBy("host", "kind").agg(F.sum("amount").alias("amount")).checkpoint()
        before, reached = reached, total(now)
        to_come = (reached - before) * DAMPING / (1 - DAMPING)
    part = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0.0)).alias(kind)
    return now.groupBy("host").agg(part("trust"), part("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", html: str = "html",
               links: DataFrame | None = None) -> DataFrame:
    """``pages`` plus host, path, rule, verdict, trust and distrust; columns of these names are replaced.

    ``links`` (source, target, weight) defaults to what the pages' html holds. A url that is null or has no
    :// has an empty host and path. A host that neither flow reaches is allowed.
    """
    pages = pages.drop(*({"host", "path", "rule", "verdict", "trust", "distrust"} - {url, html}))
    links = host_links(pages, url, html) if links is None else links
    match = matching_rule(F.col("host"), F.col("path"), rules)
    marked = pages.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url))).withColumn("_match", match)
    share = lambda verdict: F.avg((F.coalesce(F.col("_match.verdict"), F.lit("")) == verdict).cast("double"))
    seeds = marked.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    hosts = spread(links, seeds).checkpoint()
    if hosts.count() <= BROADCAST_HOSTS:
        hosts = F.broadcast(hosts)
    zero = lambda c: F.coalesce(c, F.lit(0.0)).alias(c)
    own = F.when(F.coalesce("distrust", F.lit(0.0)) - F.coalesce("trust", F.lit(0.0)) > THRESHOLD, "block").otherwise("allow")
    return (marked.join(hosts, "host", "left")
                  .select(*(F.col(f"`{c}`") for c in pages.columns), "host", "path", F.col("_match.rule").alias("rule"),
                          F.coalesce("_match.verdict", own).alias("verdict"), zero("trust"), zero("distrust")))
