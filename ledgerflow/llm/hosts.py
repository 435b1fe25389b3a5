"""URL filtering: explicit host and path rules first, then the host's reputation.

Reputation is learned from labelled pages. A host's share of bad pages is
shrunk towards that of its registered domain, the domain's towards its suffix
and the suffix's towards the whole corpus, each through a beta-binomial prior
whose strength is estimated from the corpus (empirical Bayes). A host is
blocked when even the lower bound of its posterior share is high, so a few bad
pages don't condemn a new host.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level labels that belong to the suffix below a two-letter country code.
SHARED_LABELS = "ac co com edu gov net org".split()


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, in lower case; empty for a null or relative url."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty for a null or relative url."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule (``verdict``, ``rule``) whose host is that of the row or a parent, and whose path starts the row's."""
    fits = [F.when(((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit("." + r.host))) & F.startswith(F.col("path"), F.lit(r.path)),
                   F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule")))
            for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))]
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict:string,rule:string>"))


def suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """The public suffix and the registered domain of a host, without user and port; an address is its own domain."""
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.$", "")
    shared = rf"(?:(?:{'|'.join(SHARED_LABELS)})\.[a-z]{{2}}|[^.]+)$"
    address = name.rlike(r"^[0-9.]+$|^\[")
    return (F.when(address, "").otherwise(F.regexp_extract(name, shared, 0)),
            F.when(address, name).otherwise(F.regexp_extract(name, rf"(?:[^.]+\.)?{shared}", 0)))


def _posterior(level: DataFrame, parent: DataFrame, key: str, parent_key: str) -> DataFrame:
    """``level`` (key, parent key, ``n``, ``bad``) with ``mean`` and ``strength`` after shrinking towards its parent's mean.

    The prior's strength comes from the spread of the shares around their
    parents' means beyond what chance gives (method of moments).
    """
    joined = level.join(parent.select(parent_key, F.col("mean").alias("prior")), parent_key)
    chance = F.col("prior") * (1 - F.col("prior"))
    moments = joined.where("n > 1").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2)).alias("spread"), F.sum(F.col("n") * chance).alias("expected"),
        F.sum(F.col("n") * (F.col("n") - 1) * chance).alias("room"))
    likeness = F.greatest(F.lit(0.001), F.least(F.lit(0.999), F.try_divide(F.col("spread") - F.col("expected"), F.col("room"))))
    strength = moments.select(F.coalesce(1 / likeness - 1, F.lit(1.0)).alias("prior_strength"))
    return joined.crossJoin(F.broadcast(strength)).select(  # the second side is one number
        key, parent_key, (F.col("n") + F.col("prior_strength")).alias("strength"),
        ((F.col("bad") + F.col("prior") * F.col("prior_strength")) / (F.col("n") + F.col("prior_strength"))).alias("mean"))


def host_reputation(outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """``host``, ``bad_share`` (posterior mean) and ``bad_at_least`` (its lower bound) of every host.

    ``outcomes`` has ``host`` and ``bad`` (1, 0, or null for pages without a
    label, which add nothing; a host of such pages alone has its domain's share).
    """
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).select(
        "host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).withColumn("corpus", F.lit(0))
    corpus = suffixes.groupBy("corpus").agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("mean"))
    by_suffix = _posterior(suffixes, corpus, "suffix", "corpus")
    by_domain = _posterior(domains, by_suffix, "domain", "suffix")
    by_host = _posterior(hosts.drop("suffix"), by_domain, "host", "domain")
    error = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    return by_host.select("host", F.col("mean").alias("bad_share"), F.greatest(F.lit(0.0), F.col("mean") - deviations * error).alias("bad_at_least"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], most_bad: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``bad_share`` and ``bad_at_least``.

    ``pages`` has ``page_id``, ``url`` and ``bad`` (see ``host_reputation``). The
    longest rule that fits decides; else hosts are blocked whose bad share is
    above ``most_bad`` even at its lower bound. Pages without a host share the
    empty one. Repeated rows are judged each; other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "bad")
    known = host_reputation(parts.select("host", "bad"))
    ruled = parts.select("page_id", "host", "path", longest_rule(rules).alias("found")).join(known, "host", "left")
    learned = F.when(F.col("bad_at_least") > most_bad, "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"),
                        "bad_share", "bad_at_least")


def looks_bad(html: Column) -> Column:
    """1 for a page whose text is largely symbols, 0 for another, null for one without text."""
    text = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    letters, symbols = F.length(F.regexp_replace(text, r"[^\p{L}]+", "")), F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,;:'\"()&-]+", ""))
    return F.when(letters + symbols > 0, (symbols > 0.1 * (letters + symbols)).cast("int"))
