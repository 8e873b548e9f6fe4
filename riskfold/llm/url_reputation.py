"""URL verdicts from explicit rules and, beyond them, the reputation of hosts.

Labelled pages give each host a number of bad and of all outcomes.  A host with few
labels says little by itself, so its rate is shrunk towards its registered domain's,
that one's towards its public suffix's, and that one's towards the overall rate.
Each level has a beta-binomial prior whose strength is estimated from how much the
children of that level differ from their parents.  A host is blocked if even the
lower bound of its posterior rate is too high.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.storage import written

# Public suffixes of two labels under which names are registered; others have one label.
SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "net.au", "or.jp", "org.au", "org.uk")


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): what follows the first ``://``, up to a query or fragment; empty if there is none."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def _levels(host: Column, suffixes: tuple[str, ...]) -> tuple[Column, Column]:
    """(registered domain, public suffix) of a host, without user name, port and final dot."""
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.$", "")
    labels = F.split(name, r"\.")
    two = F.array_join(F.slice(labels, -2, 2), ".")
    size = F.when(two.isin(*suffixes), 2).otherwise(1)
    last = F.array_join(F.slice(labels, -F.least(size, F.size(labels)), size), ".")
    domain = F.array_join(F.slice(labels, -F.least(size + 1, F.size(labels)), size + 1), ".")
    is_address = name.rlike(r"^[\d.]+$|^\[")
    return F.when(is_address, name).otherwise(domain), F.when(is_address, "").otherwise(last)


def _strength(level: DataFrame) -> float:
    """Prior strength from the spread of children around their parents' rates (method of moments)."""
    n, bad, rate = F.col("n"), F.col("bad"), F.col("parent_rate")
    chance = rate * (1 - rate)
    row = level.where("n > 0").agg(F.sum((bad - n * rate) ** 2 - n * chance).alias("extra"), F.sum(n * (n - 1) * chance).alias("pairs")).first()
    spread = min(max((row.extra or 0) / row.pairs, 0.001), 0.5) if row.pairs else 0.1
    return 1 / spread - 1


def host_reputation(outcomes: DataFrame, suffixes: tuple[str, ...] = SUFFIXES, z: float = 1.645) -> DataFrame:
    """(host, n, bad, bad_rate, bad_rate_low) per host of ``outcomes`` (host, bad: 1, 0 or null if not labelled)."""
    domain, suffix = _levels(F.col("host"), suffixes)
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("bad"))
    hosts = written(hosts.withColumns({"domain": domain, "suffix": suffix}), "hosts")
    totals = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = hosts.agg(*totals).first()
    level = hosts.groupBy("suffix").agg(*totals).withColumn("parent_rate", F.lit(((overall.bad or 0) + 1) / ((overall.n or 0) + 2)))
    for key, child in (("suffix", "domain"), ("domain", "host"), ("host", None)):
        strength = _strength(level)
        rate = (F.col("bad") + strength * F.col("parent_rate")) / (F.col("n") + strength)
        if child:
            below = hosts.groupBy(key, child).agg(*totals)
            level = written(below.join(level.select(key, rate.alias("parent_rate")), key).drop(*([key] if key != "domain" else [])), "level")
    low = rate - z * F.sqrt(rate * (1 - rate) / (F.col("n") + strength + 1))
    return level.select("host", "n", "bad", rate.alias("bad_rate"), F.greatest(low, F.lit(0.0)).alias("bad_rate_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...], id_column: str = "page_id", url_column: str = "url", max_bad: float = 0.5) -> DataFrame:
    """One row per row of ``pages``: the id, ``host``, ``path``, ``rule``, ``verdict`` and the host's reputation.

    The longest fitting rule decides; without one a host is blocked if the lower
    bound of its bad rate is above ``max_bad``.  ``outcomes`` holds labelled pages
    (``url``, ``bad`` 0 or 1); a null ``bad`` counts as not labelled.  A null url or
    one without ``://`` has an empty host and path, judged like any other host.
    Hosts without labels get their domain's rate.  Repeated rows count each time.
    """
    host, path = split_url(F.col(url_column))
    judged = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    labelled = outcomes.select(split_url(F.col("url"))[0].alias("host"), F.col("bad").cast("long").alias("bad"))
    known = written(host_reputation(labelled.union(judged.select("host", F.lit(None).cast("long")))), "reputation")

    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path) for r in ordered]
    rule = F.coalesce(*(F.when(f, r.host + r.path) for f, r in zip(fits, ordered, strict=True)), F.lit(None).cast("string"))
    ruled = F.coalesce(*(F.when(f, r.verdict) for f, r in zip(fits, ordered, strict=True)), F.lit(None).cast("string"))
    method = F.when(F.col("bad_rate_low") > max_bad, "block").otherwise("allow")
    return judged.join(known, "host", "left").select(id_column, "host", "path", rule.alias("rule"), F.coalesce(ruled, method).alias("verdict"), "n", "bad_rate", "bad_rate_low")
