"""A URL filter that learns host reputation from labelled pages.

A host's bad-page rate has a beta prior centered on the rate of its registered domain. Likewise, the
domain's prior is centered on its suffix, and the suffix's on the global rate. Prior strengths are
estimated from the data (empirical Bayes), so hosts with few labels shrink toward their parent,
while hosts with many labels are scored mostly on their own data.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from tallymart.llm.beta import beta_quantiles
from tallymart.llm.frames import unwrap_rows, wrap_rows
from tallymart.llm.quality_rules import symbol_count, with_repetition
from tallymart.llm.urls import (
    COMMON_SUFFIXES,
    UrlRule,
    host_levels,
    match_longest_rule,
    url_host,
    url_path,
)
from tallymart.operators.relational import lookup_join
from tallymart.scratch import materialize

LEVELS = ("site", "domain", "suffix")

# Prior strength as a pseudo-count of pages. The default applies when data is insufficient.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 200.0
DEFAULT_STRENGTH = 10.0

MARKUP = (
    r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^>]*+>?|&#?\w{1,32};"
)


@dataclass(frozen=True)
class Reputation:
    """A fitted model with observed counts and a prior strength for each of :data:`LEVELS`.

    ``evidence`` holds ``pages`` and ``bad`` counts per group. A group's contribution to its parent
    is capped near its prior strength, so a single large host cannot dominate its domain.
    """

    evidence: dict[str, DataFrame]
    strengths: dict[str, float]
    overall: float
    suffixes: Collection[str]


def label_pages(pages: DataFrame, max_symbols_per_word: float = 0.1) -> DataFrame:
    """Label pages heuristically from the text of their ``html``, returning ``url`` and ``bad``.

    A page is bad if its text fails the repetition rules or exceeds ``max_symbols_per_word``. Pages
    with null ``html`` are skipped.
    """
    fetched = pages.filter("html IS NOT NULL")
    texts = fetched.select("url", regexp_replace("html", MARKUP, " ").alias("text"))
    is_bad = ~col("kept") | (symbol_count() > max_symbols_per_word * col("n_words"))
    return with_repetition(texts).select("url", is_bad.alias("bad"))


def fit_reputation(
    labels: DataFrame, suffixes: Collection[str] = COMMON_SUFFIXES
) -> Reputation:
    """Fit the model on ``url`` and ``bad``, ignoring rows with a missing host or label."""
    level_cols = host_levels(url_host("url"), suffixes)
    child_counts = labels.filter("bad IS NOT NULL").select(
        *(column.alias(level) for level, column in level_cols.items()),
        lit(1.0).alias("pages"),
        col("bad").cast("double").alias("bad"),
    )
    child_counts = child_counts.filter("site != ''")
    evidence, strengths = {}, {}
    for depth, level in enumerate(LEVELS):
        parents = LEVELS[depth + 1 :]
        sums = (F.sum(name).alias(name) for name in ("pages", "bad"))
        evidence[level] = materialize(child_counts.groupBy(level, *parents).agg(*sums))
        strengths[level] = _estimate_prior_strength(evidence[level], parents)
        pages, bad = _effective_sample_counts(
            col("pages"), col("bad"), strengths[level]
        )
        child_counts = evidence[level].withColumns({"pages": pages, "bad": bad})
    pages, bad = child_counts.agg(F.sum("pages"), F.sum("bad")).first()
    return Reputation(
        evidence, strengths, ((bad or 0) + 0.5) / ((pages or 0) + 1), suffixes
    )


def with_url_verdicts(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_bound``.

    The longest matching rule takes precedence. If none matches, a page is blocked when its host's
    bad-page rate exceeds ``max_bad_share`` with the given posterior ``confidence``, and allowed
    otherwise. ``bad_share`` is the beta posterior mean, and ``bad_share_bound`` its lower quantile.

    A null URL, or one without ``://``, gets an empty host and path and falls back to the global
    rate, like any host with no related data. Duplicate rows get the same result, and empty input
    gives empty output. Other columns are preserved unless an output has the same name.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must be above 0 and below 1")
    parsed = wrap_rows(pages, host=url_host("url"), path=url_path("url"))
    posteriors = materialize(
        _compute_posteriors(parsed.select("host").distinct(), reputation, confidence)
    )
    matched_rule = match_longest_rule(col("host"), col("path"), rules)
    reputation_verdict = when(
        col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    classified = lookup_join(parsed, posteriors, ["host"], ["path"]).withColumns(
        {
            "rule": matched_rule["name"],
            "verdict": coalesce(matched_rule["verdict"], reputation_verdict),
        }
    )
    return unwrap_rows(
        classified, "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def _estimate_prior_strength(group_counts: DataFrame, parents: Sequence[str]) -> float:
    """Estimate the prior strength, in pages, from overdispersion among groups sharing a parent.

    Uses the ANOVA estimator of the intraclass correlation, which for a beta-binomial distribution
    is ``1 / (strength + 1)``.
    """
    parent_stats = group_counts.groupBy(*parents).agg(
        expr("count(*) - 1 AS siblings"),
        expr(
            "sum(bad * bad / pages) - sum(bad) * sum(bad) / sum(pages) AS between_units"
        ),
        expr("sum(pages - 1) AS repeats"),
        expr("sum(bad - bad * bad / pages) AS within_units"),
        expr("sum(pages) - sum(pages * pages) / sum(pages) AS spread"),
    )
    stat_cols = parent_stats.columns[len(parents) :]
    dof_between, ss_between, dof_within, ss_within, size_factor = parent_stats.agg(
        *map(F.sum, stat_cols)
    ).first()
    if not dof_within or dof_within < 1 or dof_between < 1:
        return DEFAULT_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / size_factor
    return (
        min(max(var_within / var_between, MIN_STRENGTH), MAX_STRENGTH)
        if var_between > 0
        else MAX_STRENGTH
    )


def _compute_posteriors(
    hosts: DataFrame, reputation: Reputation, confidence: float
) -> DataFrame:
    """Compute host posteriors by top-down shrinkage. Each prior excludes the child's own counts."""
    hosts = materialize(
        hosts.withColumns(host_levels(col("host"), reputation.suffixes))
    )
    for level, evidence in reputation.evidence.items():
        level_counts = evidence.select(
            level, struct("pages", "bad").alias(f"of_{level}")
        )
        hosts = lookup_join(hosts, level_counts, [level], ["host"], "left")

    bad_share = lit(reputation.overall)
    for level, child in zip_longest(LEVELS[::-1], LEVELS[-2::-1]):
        pages, bad = _get_level_counts(level)
        if child:
            child_pages, child_bad = _effective_sample_counts(
                *_get_level_counts(child), reputation.strengths[child]
            )
            pages, bad = pages - child_pages, bad - child_bad
        concentration = pages + reputation.strengths[level]
        bad_share = (bad + reputation.strengths[level] * bad_share) / concentration

    @arrow_udf("double")
    def lower_quantile(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(beta_quantiles(a.to_numpy(), b.to_numpy(), 1 - confidence))

    lower_bound = lower_quantile(
        bad_share * concentration, (1 - bad_share) * concentration
    )
    return hosts.select(
        "host", bad_share.alias("bad_share"), lower_bound.alias("bad_share_bound")
    )


def _get_level_counts(level: str) -> tuple[Column, Column]:
    return zeroifnull(f"of_{level}.pages"), zeroifnull(f"of_{level}.bad")


def _effective_sample_counts(
    pages: Column, bad: Column, strength: float
) -> tuple[Column, Column]:
    """Scale correlated page counts to their effective sample size for the parent level."""
    weight = (strength + 1) / (pages + strength)
    return weight * pages, weight * bad
