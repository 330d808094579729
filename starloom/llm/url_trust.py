"""Allow or block URLs by rules and by the trust of their hosts in the link graph.

A rule names a host with a path; it fits the URLs of that host and of all its
subdomains whose path starts with the rule's, and the longest fitting rule
decides.  A URL without a rule is judged by its host.  Hosts spread trust and
distrust over the links between them: a host whose URLs the rules allow passes
trust on to the hosts that it links to, and a host whose URLs they block passes
distrust back to those that link to it (personalised PageRank, once along the
links and once against them).  A host is blocked when its distrust exceeds its
trust by more than ``MARGIN``.

Scores are whole numbers, so they don't depend on the order in which Spark adds
them, and a task that runs again gives the same verdicts.

A URL that is null or has no ``://`` has an empty host and path, fits no rule
and is allowed.  Rows with equal ids stay separate.  A null page has no links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.graph import cut_lineage

#: The score that a host starts with when the rules allow all its URLs, or block them all.
UNIT = 10**8
#: Half of that, so rules that block a few paths of a host don't block the whole host.
MARGIN = UNIT // 2

#: Percentage of a score that a host passes on, in equal parts to its neighbours.
DAMPING = 85

#: Rounds between two looks at the total score, and the growth in percent at which the scores count as settled.
ROUNDS = 5
SETTLED = 1

#: Parts into which the URLs of a host are dealt when they meet its verdict.
PARTS = 64

#: Host of an absolute link, in any element.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>\\]+)"""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for the host and its subdomains, from ``path`` (with its first slash) on."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def split_url(url: str) -> dict[str, Column]:
    """Host in lower case and path of a column of URLs."""
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    return {"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))}


def apply_rules(urls: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add the longest fitting ``rule`` of ``rules`` (a short list) and its verdict as ``ruled``."""
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for each in sorted(rules, key=lambda r: len(r.name)):
        rule = F.when(each.fits(), each.name).otherwise(rule)
        ruled = F.when(each.fits(), each.verdict).otherwise(ruled)
    return urls.withColumns({"rule": rule, "ruled": ruled})


def host_links(pages: DataFrame) -> DataFrame:
    """Each pair ``source``, ``target`` of different hosts where a page of one links to the other, once."""
    hosts = F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    links = pages.select(split_url("url")["host"].alias("source"), F.explode(hosts).alias("target"))
    links = links.withColumn("target", F.translate("target", UPPER, LOWER))
    return links.where("source != '' and source != target").distinct()


def spread_scores(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of every host that gets any.

    ``seeds`` has these columns for the hosts that the rules judge.  A host
    with very many links is a hot key of the joins; they lie between two
    shuffles, so adaptive execution can split it.
    """
    kinds = {"trust": ("source", "target"), "distrust": ("target", "source")}
    flows, start = (
        a.unionByName(b)
        for a, b in (
            [links.select(F.lit(kind).alias("kind"), F.col(u).alias("host"), F.col(v).alias("next")) for kind, (u, v) in kinds.items()],
            [seeds.select(F.lit(kind).alias("kind"), "host", F.col(kind).alias("score")) for kind in kinds],
        )
    )
    flows = cut_lineage(flows.join(flows.groupBy("kind", "host").agg(F.count("*").alias("degree")), ["kind", "host"]))
    start = cut_lineage(start.where("score > 0"))
    scores, total = start, start.agg(F.sum("score")).first()[0] or 0
    while True:
        for _ in range(ROUNDS):
            passed = scores.join(flows, ["kind", "host"]).select(
                "kind", F.col("next").alias("host"), F.expr(f"score * {DAMPING} div (100 * degree)").alias("score")
            )
            scores = passed.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores, before = cut_lineage(scores), total
        total = scores.agg(F.sum("score")).first()[0] or 0
        if total * 100 <= before * (100 + SETTLED):  # scores only grow from round to round
            columns = [F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0)).alias(kind) for kind in kinds]
            return scores.groupBy("host").agg(*columns)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row of ``pages``."""
    urls = apply_rules(pages.select("page_id", *(c.alias(k) for k, c in split_url("url").items())), rules)
    share = {kind: F.expr(f"{UNIT} * count_if(ruled = '{verdict}') div count(*)") for kind, verdict in (("trust", "allow"), ("distrust", "block"))}
    seeds = urls.where("host != ''").groupBy("host").agg(*(c.alias(kind) for kind, c in share.items()))
    blocked = spread_scores(host_links(pages), seeds).where(f"distrust - trust > {MARGIN}")
    # One host may have a third of all URLs, so each host's URLs are dealt into parts.
    blocked = blocked.select("host", F.lit("block").alias("by_host"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    urls = urls.withColumn("part", F.pmod(F.hash("page_id", "path"), F.lit(PARTS)))
    judged = urls.join(blocked, ["host", "part"], "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", "by_host", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every URL of ``pages.parquet`` under ``RULES``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), RULES)
