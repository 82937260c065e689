"""Filtering URLs by rules and by host reputation.

Labelled outcomes of pages (bad or not) say little about hosts with few of
them.  So each host's rate of bad pages is shrunk towards that of its
registered domain, the domain's towards that of its suffix, and the suffix's
towards the overall one.  Each prior is a beta distribution whose strength
comes from how much the groups of that level differ beyond chance.  A host is
blocked if even the lower bound of its rate is above the limit.

Null addresses and those without ``://`` have an empty host and path; no rule
fits them, and their verdict comes from the outcomes of all such pages.
Reputation disregards user names and ports.  An IP address is a domain of its
own, under one prior for all IP addresses.
Without any labels nothing is blocked.  Repeated rows each get a verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import stored
from tributary.llm.expressions import LOWER, UPPER
from tributary.session import scratch_dir
from tributary.sources.tables import read_table

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Kinds of organisations for which most countries register domains under a label of its own, such as co.uk or gov.in.
SECOND_LEVEL = r"^(ac|co|com|edu|go|gob|gouv|gov|mil|ne|net|nhs|nic|or|org|sch)\.[a-z]{2}$"
IP_ADDRESS = r"^([0-9]+(\.[0-9]+){3}|\[.*\])$"
#: A prior counts as so many pages at least and at most.
WEAKEST, STRONGEST = 1.0, 1e4


@dataclass(frozen=True)
class Rule:
    """Fits a host with its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def site_of(host: Column) -> Column:
    """The host without user name, port and closing dot."""
    return F.regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "")


def is_long_suffix(two: Column, suffixes: tuple[str, ...]) -> Column:
    return two.rlike(SECOND_LEVEL) | two.isin(*suffixes)


def suffix_of(host: Column, suffixes: tuple[str, ...] = ()) -> Column:
    """What the host's domain is registered under; ``suffixes`` adds further ones of two labels, such as ``github.io``."""
    two = F.substring_index(host, ".", -2)
    return (F.when(host.rlike(IP_ADDRESS), "[ip]").when(is_long_suffix(two, suffixes), two)
            .otherwise(F.substring_index(host, ".", -1)))


def domain_of(host: Column, suffixes: tuple[str, ...] = ()) -> Column:
    two = F.substring_index(host, ".", -2)
    return (F.when(host.rlike(IP_ADDRESS), host).when(is_long_suffix(two, suffixes), F.substring_index(host, ".", -3))
            .otherwise(two))


def prior_strength(groups: DataFrame) -> float:
    """How many pages the prior rate is worth, from groups with ``bad``, ``labelled`` and ``prior``.

    Squared deviations from the prior exceed chance by the share of variance
    that lies between groups; the less that is, the stronger the prior.
    """
    p, n = F.col("prior"), F.col("labelled")
    some = groups.where((n > 0) & (p > 0) & (p < 1))
    found = some.agg(F.sum(n * (F.col("bad") / n - p) ** 2 / (p * (1 - p))).alias("spread"), F.count("*").alias("groups"),
                     F.sum(n).alias("labelled")).first()
    if not found.groups or found.labelled <= found.groups:
        return STRONGEST
    share = (found.spread - found.groups) / (found.labelled - found.groups)
    return STRONGEST if share <= 0 else min(STRONGEST, max(WEAKEST, 1 / share - 1))


def host_reputations(hosts: DataFrame, certainty: float = 1.645, suffixes: tuple[str, ...] = ()) -> DataFrame:
    """Posterior of each host's rate of bad pages, from one row per host with ``bad`` and ``labelled``.

    Gives ``rate`` and its one-sided ``lower`` bound, by default of 95 %.
    """
    hosts = hosts.withColumns({"suffix": suffix_of(F.col("host"), suffixes), "domain": domain_of(F.col("host"), suffixes)})
    seen = hosts.agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")).first()
    sums = [F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")]
    overall = seen.bad / seen.labelled if seen.labelled else 0.0

    def shrunk(groups: DataFrame) -> tuple[DataFrame, float]:
        k = prior_strength(groups)
        return groups.withColumn("rate", (F.col("bad") + k * F.col("prior")) / (F.col("labelled") + k)), k

    suffixes, _ = shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(overall)))
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes.select("suffix", F.col("rate").alias("prior")), "suffix")
    domains, _ = shrunk(domains)
    hosts = hosts.join(domains.select("domain", F.col("rate").alias("prior")), "domain")
    hosts, k = shrunk(hosts)
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("labelled") + k + 1))
    return hosts.select("host", "bad", "labelled", "rate", F.greatest(F.lit(0.0), F.col("rate") - certainty * deviation).alias("lower"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = (), limit: float = 0.5,
               id_col: str = "page_id", url_col: str = "url", suffixes: tuple[str, ...] = ()) -> DataFrame:
    """Per page its id, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``rate`` and ``lower`` bound.

    ``outcomes`` has ``host``, ``bad`` and ``labelled``, any number of rows per
    host.  The longest rule that fits decides; without one, a host is blocked
    if the lower bound of its rate is above ``limit``.  ``suffixes`` are those
    of two labels that domains are registered under, beside the usual ones.
    """
    folder = scratch_dir(pages.sparkSession, "reputation")
    url = F.col(url_col)
    parts = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    known = outcomes.select(site_of(F.col("host")).alias("host"), "bad", "labelled").union(
        parts.select(site_of(F.col("host")), F.lit(0).alias("bad"), F.lit(0).alias("labelled")))
    hosts = stored(known.groupBy("host").agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")), f"{folder}/hosts")
    fit = parts.withColumns({"fit": longest_rule(F.col("host"), F.col("path"), rules), "site": site_of(F.col("host"))})
    rates = host_reputations(hosts, suffixes=suffixes).select(F.col("host").alias("site"), "rate", "lower")
    own = F.when(F.col("lower") > limit, "block").otherwise("allow")
    return (fit.join(rates, "site", "left")
            .select(id_col, "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"),
                    "rate", "lower"))


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled pages per host.

    A page shows the document whose number is in its path; it is bad if that
    document is labelled as of low quality or toxic.
    """
    url = F.col("url")
    shown = pages.select(host_of(url).alias("host"), F.regexp_extract(path_of(url), r"/([0-9]{1,18})(?:[^0-9]|$)", 1).alias("number"))
    shown = shown.where("number <> ''").withColumn("number", F.col("number").cast("long"))
    bad = F.coalesce(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int"), F.lit(0)).alias("bad")
    return (shown.join(labels.select(F.col("doc_id").alias("number"), bad), "number")
            .groupBy("host").agg(F.sum("bad").alias("bad"), F.count("*").alias("labelled")))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = read_table(spark, root, "pages")
    return judge_urls(pages, page_outcomes(pages, read_table(spark, root, "labels")), RULES)
