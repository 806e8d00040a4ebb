"""URL filtering by rules and by the reputation of hosts.

Where no rule decides, a host is judged by what labelled pages of it turned out
to be.  Few hosts have many labelled pages, so each level borrows from the one
above it: the share of bad pages of a host is drawn towards that of its
registered domain, which is drawn towards that of its suffix and of all pages.
Each is a beta-binomial posterior, and a host is blocked when the share of bad
pages is above the limit even at the posterior's lower bound.  How strongly a
level is drawn towards the one above follows from how much its members differ.
"""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.staging import stage

# How many labelled pages the level above counts for where no members can be compared, and at most.
PRIOR_PAGES = 20.0
MOST_PRIOR_PAGES = 1000.0

# A host is blocked if its share of bad pages exceeds this with the given one-sided deviation.
BAD_SHARE = 0.5
DEVIATIONS = 1.645


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null url or one without ``://``."""
    whole = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(whole, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(whole, pattern, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.

    A rule is a host and the start of a path, such as ``example.com/en/``; it
    fits that host and its subdomains.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda text: (len(text), text)):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def host_levels(host: Column, suffixes: Collection[str] = ()) -> tuple[Column, Column]:
    """Registered domain and suffix of a host: the longest of ``suffixes`` such as ``co.uk`` that fits, else the last label."""
    domain, suffix = F.substring_index(host, ".", -2), F.substring_index(host, ".", -1)
    for dots in sorted({text.count(".") for text in suffixes} - {0}):
        end = F.substring_index(host, ".", -dots - 1)
        fits = end.isin([text for text in suffixes if text.count(".") == dots])
        domain = F.when(fits, F.substring_index(host, ".", -dots - 2)).otherwise(domain)
        suffix = F.when(fits, end).otherwise(suffix)
    return domain, suffix


def prior_strength(members: DataFrame, *group: str) -> float:
    """How many pages the share of a group counts for in its members, by the method of moments.

    Members (``bad`` of ``pages``) that differ no more than by chance are drawn
    strongly towards their group's share, those that differ much hardly at all.
    """
    groups = members.where("pages > 0").groupBy(*group).agg(
        F.sum(F.col("bad") * F.col("bad") / F.col("pages")).alias("squares"),
        F.sum("bad").alias("bad"),
        F.sum("pages").alias("pages"),
        F.sum(F.col("pages").cast("double") * F.col("pages")).alias("pages_squared"),
        (F.count("*") - 1).alias("freedom"),
    )
    mean = F.col("bad") / F.col("pages")
    chance = mean * (1 - mean)
    row = groups.where("pages > 0").agg(
        F.sum(F.col("squares") - F.col("bad") * mean - F.col("freedom") * chance).alias("excess"),
        F.sum(chance * (F.col("pages") - F.col("pages_squared") / F.col("pages") - F.col("freedom"))).alias("most"),
    ).first()
    if not row["most"] or row["most"] < 1e-9:
        return PRIOR_PAGES
    likeness = min(max(row["excess"] / row["most"], 1 / (MOST_PRIOR_PAGES + 1)), 0.5)
    return 1 / likeness - 1


def _posterior(strength: float, prior: Column, prior_variance: Column) -> tuple[Column, Column]:
    """Share of bad pages and its variance, that of the level above included."""
    pages = F.col("pages") + strength
    share = (F.col("bad") + strength * prior) / pages
    return share, share * (1 - share) / (pages + 1) + F.pow(strength / pages, F.lit(2)) * prior_variance


def host_reputations(outcomes: DataFrame, seen: DataFrame, suffixes: Collection[str] = ()) -> DataFrame:
    """``host``, ``bad_share`` and ``lower_bound`` from labelled pages (``host``, ``bad`` as 0 or 1).

    Each ``host`` in ``seen`` is judged too; without labelled pages of its own it
    has the share of its domain, else that of its suffix, else that of all pages.
    Rows without a host or an outcome are left out.
    """
    known = outcomes.where("host != '' AND bad IS NOT NULL").select("host", F.col("bad").cast("long"), F.lit(1).alias("pages"))
    unknown = seen.where("host != ''").select("host", F.lit(0).cast("long").alias("bad"), F.lit(0).alias("pages"))
    counts = F.sum("bad").alias("bad"), F.sum("pages").alias("pages")
    domain, suffix = host_levels(F.col("host"), suffixes)
    hosts = known.unionByName(unknown).groupBy("host").agg(*counts)
    hosts = stage(hosts.select("*", domain.alias("domain"), suffix.alias("suffix")), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(*counts)
    ends = domains.groupBy("suffix").agg(*counts)
    total = ends.agg(*counts).first()
    overall = ((total["bad"] or 0) + 1) / ((total["pages"] or 0) + 2)

    share, variance = _posterior(prior_strength(ends), F.lit(overall), F.lit(0.0))
    ends = ends.select("suffix", share.alias("prior"), variance.alias("prior_variance"))
    share, variance = _posterior(prior_strength(domains, "suffix"), F.col("prior"), F.col("prior_variance"))
    judged = domains.join(ends, "suffix").select("domain", share.alias("prior"), variance.alias("prior_variance"))
    share, variance = _posterior(prior_strength(hosts, "domain"), F.col("prior"), F.col("prior_variance"))
    return hosts.join(judged, "domain").select(
        "host", share.alias("bad_share"), (share - DEVIATIONS * F.sqrt(variance)).alias("lower_bound")
    )


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], url: str = "url", suffixes: Collection[str] = ()
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share``.

    A rule's verdict stands; other pages are blocked or allowed by their host's
    reputation, and allowed where the URL has no host.
    """
    host, path = url_parts(F.col(url))
    taken = {"host", "path", "rule", "verdict", "bad_share", "lower_bound"} - {url}
    parts = pages.drop(*taken).withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    reputations = host_reputations(outcomes, parts, suffixes).hint("rebalance")
    judged = F.when(F.col("lower_bound") > BAD_SHARE, "block").otherwise("allow")
    return (
        parts.join(reputations, "host", "left")
        .withColumns({"rule": rule, "verdict": F.coalesce(verdict, judged)})
        .drop("lower_bound")
    )
