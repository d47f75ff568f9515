"""URL filtering by rules, and by the reputation of hosts the rules don't name.

Labelled pages say how often a host's pages are good. A host with few labels is
drawn towards its registered domain, that towards its suffix, and that towards
all pages, each by a beta prior whose weight is fitted to how much the lower
level differs within the upper one. A page is blocked if its host's good share
is surely low. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.sources.store import materialize

#: A host is blocked if even the upper bound of its good share is below this.
GOOD_SHARE = 0.5
SURE = 2.0
LEVELS = ("host", "registered", "suffix")


def url_host(url: Column) -> Column:
    """Lower-cased (A-Z) text between the first ``://`` and the path; else empty."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    lower = F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _last_labels(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def match_rules(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and ``outcome`` to pages with ``host`` and ``path``.

    ``rules`` are ``(verdict, domain/path)``. A rule fits its host and all
    subdomains where the page's path starts with the rule's; the longest wins.
    """
    rule = F.lit(None).cast("string")
    outcome = F.lit(None).cast("string")
    for verdict, target in sorted(rules, key=lambda r: len(r[1])):  # the longest is tested first
        domain, _, path = target.partition("/")
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{domain}") & F.col("path").startswith(f"/{path}")
        rule = F.when(fits, F.lit(target)).otherwise(rule)
        outcome = F.when(fits, F.lit(verdict)).otherwise(outcome)
    return pages.withColumn("rule", rule).withColumn("outcome", outcome)


def host_reputation(labelled: DataFrame) -> DataFrame:
    """``host, labels, good, bound``: shrunk good share of each host and its
    upper bound, from rows of ``host`` and ``good`` (true, false, or null for
    pages without a label)."""
    level = materialize(
        labelled.groupBy("host")
        .agg(F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0)).alias("k"))
        .withColumn("registered", _last_labels(F.col("host"), 2))
        .withColumn("suffix", _last_labels(F.col("host"), 1))
        .withColumn("all", F.lit("")),
        "host-labels",
    )
    chain = [*LEVELS, "all"]
    share = level.groupBy("all").agg(F.expr("(sum(k) + 1) / (sum(n) + 2)").alias("mean"))
    for lower, upper in reversed(list(zip(chain, chain[1:]))):
        keys = list(dict.fromkeys(chain[chain.index(lower) :]))
        sums = level.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        joined = sums.join(share, upper)
        # Weight of the prior: how little groups differ beyond chance.
        fit = joined.agg(
            F.expr("sum(if(n > 0, power(k - n * mean, 2) / n, 0))").alias("seen"),
            F.expr("sum(if(n > 0, mean * (1 - mean), 0))").alias("chance"),
            F.expr("sum(n * mean * (1 - mean))").alias("most"),
        ).select(
            F.expr(
                "coalesce(greatest(1.0, least(1e4, (most - chance) / greatest(seen - chance, 1e-9))), 1.0)"
            ).alias("weight")
        )
        weight = F.lit(float(fit.first()["weight"]))
        share = joined.withColumn("weight", weight).select(
            lower, F.expr("(k + weight * mean) / (n + weight)").alias("mean"), F.expr("n + weight").alias("sure"), "n"
        )
        if lower != "host":
            share = share.select(lower, "mean")
    bound = F.expr(f"mean + {SURE} * sqrt(mean * (1 - mean) / (sure + 1))")
    return share.select("host", F.col("n").alias("labels"), F.col("mean").alias("good"), bound.alias("bound"))


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id", url: str = "url"
) -> DataFrame:
    """``page_id, host, path, rule, verdict, good`` per row.

    Pages that a rule fits are the labelled outcomes: allowed ones are good.
    They teach the reputation of their hosts, which judges all other pages.
    A url that is null or has no ``://`` belongs to the empty host.
    """
    parts = pages.select(
        F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    )
    judged = match_rules(parts, rules)
    hosts = host_reputation(judged.select("host", (F.col("outcome") == "allow").alias("good")))
    method = F.when(F.col("bound") < GOOD_SHARE, "block").otherwise("allow")
    return judged.join(hosts, "host").select(
        "page_id", "host", "path", "rule", F.coalesce("outcome", method).alias("verdict"), "good"
    )
