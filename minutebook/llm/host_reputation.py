"""URL filtering by empirical-Bayes host reputation.

Each host's bad-page rate is modelled with a hierarchical beta prior: it is centred on the rate of the registered
domain, which is centred on the rate of the public suffix, which is centred on the global rate. The prior strength at
each level is estimated from the labelled outcomes. A host with many labelled pages is therefore scored on its own data,
while a new host falls back on related hosts. A host is blocked only if its posterior lower bound is too high.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.llm.frames import (
    checkpoint_to_scratch,
    keeps_only_result,
    to_valid_text,
)
from minutebook.llm.logistic import sigmoid
from minutebook.llm.repetition import RepetitionRules, evaluate_repetition_rules
from minutebook.llm.urls import (
    ALLOW,
    BLOCK,
    PUBLIC_SUFFIXES,
    UrlRule,
    domain_and_suffix,
    match_longest_rule,
    url_host,
    url_path,
)
from minutebook.operators.skew import SaltedGroups, temp_column_name

_LEVELS = ("host", "domain", "suffix", "web")
# Prior strength as a pseudo-count of pages: the minimum, the default when it can't be estimated, and the maximum.
_WEAKEST = 1.0
_DEFAULT_STRENGTH = 10.0
_STRONGEST = 1000.0
_GRID_POINTS, _GRID_ROWS = 1024, 128
_TAG_NAME_END = r"(?![^\s/>])"
# Stop searching for a closing tag at the next tag of the same name, so unclosed elements don't each scan the whole page.
_UP_TO_SAME_TAG = rf"(?:[^<]++|<(?!/?\2{_TAG_NAME_END}))*+"
_END_TAG = rf"</\2{_TAG_NAME_END}[^<>]*+>"
_NESTED_ELEMENT = rf"<\2{_UP_TO_SAME_TAG}{_END_TAG}{_UP_TO_SAME_TAG}"
# Matches scripts, styles and comments (to the end of the page if unclosed); closed elements that are boilerplate or
# repeat the main content; then all other tags, and character references.
_MARKUP_PATTERN = (
    rf"(?is)<(script|style){_TAG_NAME_END}.*?(?:</\1{_TAG_NAME_END}[^<>]*+>|\z)|<!--.*?(?:-->|\z)"
    rf"|<(title|h1|nav|footer){_TAG_NAME_END}{_UP_TO_SAME_TAG}(?:{_NESTED_ELEMENT})*+{_END_TAG}"
    r"|<[^<>]*+>|&#?\w{1,8};"
)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Iterable[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, and the host's ``bad_rate`` and ``bad_rate_bound`` to ``pages``.

    The longest matching rule sets the verdict. If none matches, a page is blocked when its host's bad-page rate exceeds
    ``max_bad_rate`` with the given ``confidence``. See :func:`host_reputations` for the ``outcomes`` schema. Null URLs
    and URLs without ``://`` are grouped under the empty host. Every row is returned.
    """
    host_column = temp_column_name()
    reputation_column = temp_column_name()
    by_host = SaltedGroups(
        pages.withColumn(host_column, url_host(url_column)),
        host_column,
        id_column,
        url_column,
    )
    hosts = checkpoint_to_scratch(by_host.agg()).withColumnRenamed(host_column, "host")
    scored_hosts = hosts.join(
        host_reputations(outcomes, hosts, confidence, suffixes), "host"
    )
    reputations = scored_hosts.select(
        F.col("host").alias(host_column),
        "salts",
        F.struct("bad_rate", "bad_rate_bound").alias(reputation_column),
    )
    rule = match_longest_rule(F.col(host_column), url_path(url_column), rules)
    reputation_verdict = F.when(
        F.col(reputation_column)["bad_rate_bound"] > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    output_columns = {
        "host": F.col(host_column),
        "path": url_path(url_column),
        "rule": rule["name"],
        "verdict": F.coalesce(rule["verdict"], reputation_verdict),
        "bad_rate": F.col(reputation_column)["bad_rate"],
        "bad_rate_bound": F.col(reputation_column)["bad_rate_bound"],
    }
    return (
        by_host.join(reputations)
        .withColumns(output_columns)
        .drop(host_column, reputation_column)
    )


@keeps_only_result
def host_reputations(
    outcomes: DataFrame,
    hosts: DataFrame | None = None,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate of each host in ``outcomes`` and each additional ``host`` in ``hosts``.

    ``outcomes`` has a ``url`` column and a ``bad`` label; null means unlabelled, and duplicate rows are all counted.
    The result has ``host``, ``domain``, ``suffix``, ``n_labelled``, ``n_bad``, the posterior mean ``bad_rate``, and the
    ``bad_rate_bound`` that the rate exceeds with probability ``confidence``. With no outcomes, every rate is 0.5.
    """
    host_labels = outcomes.select(
        url_host("url").alias("host"), F.col("bad").cast("boolean")
    )
    if hosts is not None:
        host_labels = host_labels.unionByName(
            hosts.select("host"), allowMissingColumns=True
        )
    host_counts = host_labels.groupBy("host").agg(
        F.count("bad").alias("pages"), F.count_if("bad").alias("bad")
    )
    domain, suffix = domain_and_suffix(F.col("host"), suffixes)
    nodes = _with_priors(
        host_counts.withColumns({"domain": domain, "suffix": suffix, "web": F.lit("")}),
        _LEVELS,
    )
    alpha = F.col("alpha") + F.col("bad")
    beta = F.col("beta") + F.col("pages") - F.col("bad")

    def compute_lower_bounds(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantiles(alphas.to_numpy(), betas.to_numpy(), 1 - confidence)
        )

    return nodes.select(
        *_LEVELS[:-1],
        F.col("pages").alias("n_labelled"),
        F.col("bad").alias("n_bad"),
        (alpha / (alpha + beta)).alias("bad_rate"),
        F.arrow_udf(compute_lower_bounds, "double")(alpha, beta).alias(
            "bad_rate_bound"
        ),
    )


def label_pages_by_content(
    pages: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Derive outcomes for an unlabelled crawl, marking a page as bad if its text fails the quality ``rules``.

    Null pages and pages with too few words to evaluate stay unlabelled.
    """
    visible_text = F.regexp_replace(to_valid_text(html_column), _MARKUP_PATTERN, " ")
    evaluated = evaluate_repetition_rules(
        pages.select(F.col(url_column).alias("url"), visible_text.alias("text")), rules
    )
    return evaluated.select(
        "url", F.when(F.col("n_words") >= rules.min_words, ~F.col("kept")).alias("bad")
    )


def beta_quantiles(
    alphas: np.ndarray, betas: np.ndarray, probability: float
) -> np.ndarray:
    """Compute beta quantiles by numerically integrating the log-odds density, which is smooth and unimodal."""
    shapes, inverse = np.unique(
        np.column_stack([alphas, betas]), axis=0, return_inverse=True
    )
    steps = np.linspace(-10, 10, _GRID_POINTS)
    quantiles = np.empty(len(shapes))
    for start, end in pairwise([*range(0, len(shapes), _GRID_ROWS), len(shapes)]):
        a, b = shapes[start:end].T[:, :, None]
        grid = np.log(a / b) + steps * np.sqrt(1 / a + 1 / b + 1 / a**2 + 1 / b**2)
        log_density = a * grid - (a + b) * np.logaddexp(0, grid)
        density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        cdf = (density.cumsum(axis=1) - density / 2) / density.sum(
            axis=1, keepdims=True
        )
        quantiles[start:end] = [
            np.interp(probability, *row) for row in zip(cdf, grid, strict=True)
        ]
    return sigmoid(quantiles)[inverse]


def _with_priors(nodes: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Add the prior's ``alpha`` and ``beta`` to nodes at ``levels[0]``, given their ``pages`` and ``bad`` counts.

    Priors are leave-one-out: a node's own pages are excluded to avoid double counting. Each node contributes at most as
    much evidence to its parent as one draw from the parent's distribution, so a very large host can't dominate.
    """
    if len(levels) == 1:
        return nodes.withColumns({"alpha": F.lit(1.0), "beta": F.lit(1.0)})
    child, parent = levels[:2]
    nodes = checkpoint_to_scratch(nodes)
    strength = _estimate_prior_strength(nodes, parent)
    discount = (strength + 1) / (strength + F.greatest("pages", F.lit(1)))
    effective_pages = discount * F.col("pages")
    effective_bad = discount * F.col("bad")
    by_parent = SaltedGroups(nodes, parent, child)
    ancestors = (F.min(level).alias(level) for level in levels[2:])
    parents = by_parent.agg(
        F.sum(effective_pages).alias("pages"),
        F.sum(effective_bad).alias("bad"),
        *ancestors,
    )
    posteriors = _with_priors(parents, levels[1:]).select(
        parent,
        "salts",
        (F.col("alpha") + F.col("bad")).alias("family_bad"),
        (F.col("alpha") + F.col("beta") + F.col("pages")).alias("family_pages"),
    )
    evidence = F.col("family_pages") - effective_pages
    prior_mean = F.least(
        F.greatest((F.col("family_bad") - effective_bad) / evidence, F.lit(1e-6)),
        F.lit(1 - 1e-6),
    )
    # Uncertainty in the parent's rate widens the prior; this weight matches the combined variance of both levels.
    weight = strength * evidence / (strength + evidence + 1)
    return by_parent.join(posteriors).withColumns(
        {"alpha": weight * prior_mean, "beta": weight * (1 - prior_mean)}
    )


def _estimate_prior_strength(nodes: DataFrame, parent: str) -> float:
    """Estimate alpha + beta for sibling nodes by the method of moments: within-node over between-node variance."""
    pages = F.col("pages").cast("double")
    bad = F.col("bad").cast("double")
    by_parent = nodes.filter(pages > 0).groupBy(parent)
    sums = by_parent.agg(
        (F.count("*") - 1).alias("between_freedom"),
        F.sum(pages - 1).alias("within_freedom"),
        (F.sum(bad * bad / pages) - F.sum(bad) ** 2 / F.sum(pages)).alias("between"),
        F.sum(bad - bad * bad / pages).alias("within"),
        (F.sum(pages) - F.sum(pages * pages) / F.sum(pages)).alias("weight"),
    )
    totals = sums.agg(
        *(F.sum(name).alias(name) for name in sums.drop(parent).columns)
    ).first()
    if not totals.between_freedom or totals.within_freedom < 1:
        return _DEFAULT_STRENGTH
    within_variance = totals.within / totals.within_freedom
    between_variance = (
        totals.between - totals.between_freedom * within_variance
    ) / totals.weight
    return (
        min(max(within_variance / between_variance, _WEAKEST), _STRONGEST)
        if between_variance > 0
        else _STRONGEST
    )
