"""URL filtering by rules and by empirical-Bayes host reputation, with DataFrame functions only.

Bad-page rates follow a hierarchical beta-binomial model: a host's prior is centred on the rate of
its registered domain, a domain's on that of its suffix, and a suffix's on the global rate. The
prior strength of each level is estimated from the labels. Hosts with few labelled pages are
therefore shrunk towards their parent's rate, while hosts with many rely on their own labels.
"""

from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.urls import (
    PUBLIC_SUFFIXES,
    extract_domain_and_suffix,
    extract_host,
    extract_path,
)
from logtally.operators.lookup import lookup_join
from logtally.operators.sizing import materialize
from logtally.sources.files import scratch_folder

_LEVELS = ("suffix", "domain", "host")
# Prior strength as a pseudo-count of pages: minimum, maximum, and default if it cannot be estimated.
_WEAKEST, _STRONGEST, _UNKNOWN = 1.0, 1000.0, 10.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching on the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def host_reputation(
    labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Estimate each host's bad-page rate from `labels`, pages with ``url`` and a boolean ``bad``.

    Returns one row per host with ``host``, ``domain``, ``suffix``, ``n_labelled``, ``n_bad``, the
    posterior mean ``bad_rate``, and ``bad_rate_low``, its one-sided lower bound at `confidence`
    under a normal approximation. A null ``bad`` is treated as unlabelled, but its host is still
    returned. Rows are not deduplicated. URLs without a host are grouped under the empty host.
    """
    with scratch_folder(labels.sparkSession, "reputation") as scratch:
        host_counts = labels.groupBy(extract_host(F.col("url")).alias("host")).agg(
            F.count("bad").alias("host_n"), F.count_if("bad").alias("host_bad")
        )
        hosts = host_counts.select(
            "*", *extract_domain_and_suffix(F.col("host"), suffixes)
        )
        hosts = materialize(hosts, f"{scratch}/hosts")
        level_counts = hosts
        for level in ("domain", "suffix"):
            totals = hosts.groupBy(level).agg(
                F.sum("host_n").alias(f"{level}_n"),
                F.sum("host_bad").alias(f"{level}_bad"),
            )
            level_counts = lookup_join(level_counts, totals, [level], identity=["host"])
        level_counts = materialize(level_counts, f"{scratch}/lineages")
        mean, strength = _posterior(*_fit_priors(level_counts))
        margin = NormalDist().inv_cdf(confidence) * F.sqrt(
            mean * (1 - mean) / (strength + 1)
        )
        return materialize(
            level_counts.select(
                *reversed(_LEVELS),
                F.col("host_n").alias("n_labelled"),
                F.col("host_bad").alias("n_bad"),
                mean.alias("bad_rate"),
                F.greatest(mean - margin, F.lit(0.0)).alias("bad_rate_low"),
            )
        )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation per page.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when its host's ``bad_rate_low`` exceeds `max_bad_rate`. With no labelled pages, only
    rules can block a page.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    reputation = host_reputation(
        labels.select("url", "bad").unionByName(unlabelled), confidence, suffixes
    )
    url = F.col("url")
    parsed_urls = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    return (
        lookup_join(parsed_urls, reputation, ["host"], identity=["page_id", "path"])
        .withColumn("fitting", _longest_matching_rule(rules))
        .select(
            *parsed_urls.columns,
            "fitting.rule",
            F.coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
            *reputation.drop("host").columns,
        )
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict, r), reverse=True
    )
    candidates = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule:string,verdict:string>")
    )


def _fit_priors(level_counts: DataFrame) -> tuple[float, dict[str, float]]:
    """Estimate the global bad-page rate and, by the method of moments, each level's prior strength.

    Runs a one-way ANOVA of each level's members around their parent's rate. Each host is weighted
    by its fraction of its ancestors' pages, so a single pass over the hosts covers all levels.
    """
    n_pages, n_bad = (
        n or 0 for n in level_counts.agg(F.sum("host_n"), F.sum("host_bad")).first()
    )
    parent_n = F.lit(n_pages)
    parent_rate = F.lit(n_bad / max(n_pages, 1))
    agg_exprs = []
    for level in _LEVELS:
        n = F.col(f"{level}_n")
        rate = F.col(f"{level}_bad") / n
        anova_terms = {
            "between": n * (rate - parent_rate) ** 2,
            "between_freedom": 1 - n / parent_n,
            "effective_n": n * (1 - n / parent_n),
            "within": n * rate * (1 - rate),
            "within_freedom": n - 1,
        }
        totals = (
            F.sum(term * F.col("host_n") / n).alias(k)
            for k, term in anova_terms.items()
        )
        agg_exprs.append(F.struct(*totals).alias(level))
        parent_n, parent_rate = n, rate
    moments = level_counts.filter("host_n > 0").agg(*agg_exprs).first()
    prior_strengths = {
        level: _prior_weight(**moments[level].asDict()) for level in _LEVELS
    }
    return (n_bad + 1) / (n_pages + 2), prior_strengths


def _prior_weight(
    between: float,
    between_freedom: float,
    effective_n: float,
    within: float,
    within_freedom: float,
) -> float:
    if not between_freedom or not within_freedom:
        return _UNKNOWN
    within_var = within / within_freedom
    between_var = (between - between_freedom * within_var) / effective_n
    # Round so that the result does not depend on floating-point summation order.
    return (
        round(min(max(within_var / between_var, _WEAKEST), _STRONGEST), 4)
        if between_var > 0
        else _STRONGEST
    )


def _posterior(
    global_rate: float, prior_strengths: dict[str, float]
) -> tuple[Column, Column]:
    """Return the mean and strength of each host's beta posterior, computed top-down by level.

    Each level's update excludes the pages of the child level to avoid double counting. Its
    remaining uncertainty reduces the strength of the child's prior.
    """
    mean, uncertainty = F.lit(global_rate), F.lit(0.0)
    for level, child_level in zip(_LEVELS, (*_LEVELS[1:], None)):
        n, n_bad = (
            F.col(f"{level}_{count}")
            - (F.col(f"{child_level}_{count}") if child_level else 0)
            for count in ("n", "bad")
        )
        prior_n = 1 / (1 / prior_strengths[level] + uncertainty)
        mean = (n_bad + prior_n * mean) / (n + prior_n)
        uncertainty = 1 / (n + prior_n)
    return mean, 1 / uncertainty
