"""Document scoring that combines a text classifier with site-level priors using empirical Bayes.

The priors are hierarchical: the corpus is the prior for each host, a host for its paths, and a path for its documents.
Classifier probabilities, summed over *all* documents, are the soft counts that update these Beta priors. The prior
strength (a pseudo-count of documents) is estimated per level by the method of moments, and falls as the true variance
between sites grows. Small sites are thus shrunk toward the global rate, while large ones rely on their own data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
)

from listingflow.llm.documents import select_texts
from listingflow.llm.text_classifier import with_text_log_odds
from listingflow.operators.joins import Lookup

MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e12

_PROBABILITY_EPSILON = 1e-6


@dataclass(frozen=True)
class Priors:
    """The global rate and the prior strengths, as pseudo-counts of documents, at the host and path levels."""

    rate: float = 0.5
    host_strength: float = MAX_STRENGTH
    path_strength: float = MAX_STRENGTH


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading 'www.' or 'm.', or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def url_section(url: Column | str) -> Column:
    """Return the first directory of a URL's path, or '' for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _estimate_prior_strength(
    ss_within: float,
    dof_within: int,
    ss_between: float,
    dof_between: int,
    weight: float,
) -> float:
    """Estimate the ratio of within-group variance to the variance of the true group rates from ANOVA sums of squares."""
    if min(dof_within, dof_between) < 1:
        return MAX_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / weight
    return (
        min(max(var_within / var_between, MIN_STRENGTH), MAX_STRENGTH)
        if var_between > 0
        else MAX_STRENGTH
    )


def _estimate_priors(host_stats_df: DataFrame, target: str) -> Priors:
    host_size = col("host_size").cast("double")
    host_total = col(f"host_{target}")
    sums = host_stats_df.agg(
        count("*").alias("hosts"),
        F.sum("paths").alias("paths"),
        F.sum("host_size").alias("documents"),
        F.sum(host_total).alias("total"),
        F.sum(f"squares_{target}").alias("by_document"),
        F.sum(f"path_squares_{target}").alias("by_path"),
        F.sum(host_total**2 / host_size).alias("by_host"),
        F.sum(host_size**2).alias("host_overlap"),
        F.sum(col("squared_path_sizes") / host_size).alias("path_overlap"),
    ).first()
    if not sums.hosts:
        return Priors()
    n_docs = sums.documents
    return Priors(
        rate=min(
            max(sums.total / n_docs, _PROBABILITY_EPSILON), 1 - _PROBABILITY_EPSILON
        ),
        host_strength=_estimate_prior_strength(
            sums.by_document - sums.by_host,
            n_docs - sums.hosts,
            sums.by_host - sums.total**2 / n_docs,
            sums.hosts - 1,
            n_docs - sums.host_overlap / n_docs,
        ),
        path_strength=_estimate_prior_strength(
            sums.by_document - sums.by_path,
            n_docs - sums.paths,
            sums.by_path - sums.by_host,
            sums.paths - sums.hosts,
            n_docs - sums.path_overlap,
        ),
    )


def with_site_scores(log_odds_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Add ``<target>_prior`` and ``<target>_score``, computed from ``host``, ``path`` and ``<target>_log_odds``.

    Each document's prior uses leave-one-out counts. A null host gets the global rate, and a null path is treated
    as ''. Sums are partially aggregated map-side and joined back with hot keys salted.
    """
    docs_df = log_odds_df.withColumn("path", coalesce("path", lit("")))
    probs = {target: _sigmoid(col(f"{target}_log_odds")) for target in targets}
    by_path = docs_df.filter(isnotnull("host")).groupBy("host", "path")
    path_stats = Lookup.of(
        by_path.agg(
            count("*").alias("path_size"),
            *(F.sum(prob).alias(f"path_{target}") for target, prob in probs.items()),
            *(
                F.sum(prob**2).alias(f"own_squares_{target}")
                for target, prob in probs.items()
            ),
        )
    )
    host_stats = Lookup.of(
        path_stats.rows.groupBy("host").agg(
            count("*").alias("paths"),
            F.sum("path_size").alias("host_size"),
            F.sum(col("path_size") ** 2).alias("squared_path_sizes"),
            *(F.sum(f"path_{target}").alias(f"host_{target}") for target in targets),
            *(
                F.sum(f"own_squares_{target}").alias(f"squares_{target}")
                for target in targets
            ),
            *(
                F.sum(col(f"path_{t}") ** 2 / col("path_size")).alias(
                    f"path_squares_{t}"
                )
                for t in targets
            ),
        )
    )

    score_columns = {}
    for target, prob in probs.items():
        priors = _estimate_priors(host_stats.rows, target)
        rate = lit(priors.rate)
        for level, strength in (
            ("host", priors.host_strength),
            ("path", priors.path_strength),
        ):
            rate = (col(f"{level}_{target}") - prob + strength * rate) / (
                col(f"{level}_size") - 1 + strength
            )
        prior = least(
            greatest(coalesce(rate, lit(priors.rate)), lit(_PROBABILITY_EPSILON)),
            lit(1 - _PROBABILITY_EPSILON),
        )
        log_odds_shift = log(prior / (1 - prior)) - math.log(
            priors.rate / (1 - priors.rate)
        )
        score_columns |= {
            f"{target}_prior": prior,
            f"{target}_score": _sigmoid(col(f"{target}_log_odds") + log_odds_shift),
        }
    joined_df = host_stats.attach(
        path_stats.attach(docs_df, ["host", "path"]), ["host"], hot_keys_from=docs_df
    )
    return joined_df.withColumns(score_columns).select(*docs_df.columns, *score_columns)


def score_documents(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    targets: Sequence[str] = ("quality",),
    max_labelled: int = 50_000,
) -> DataFrame:
    """Score every row with ``<target>_score``, the probability that each binary target in ``labels`` is 1.

    ``host`` and ``path`` identify a document's site, for example ``url_host("url")`` and ``url_section("url")``. The
    result also has ``doc_id``, ``host``, ``path``, the classifier's raw ``<target>_log_odds``, the site's
    ``<target>_prior``, and ``is_example``, which flags the training documents (at most ``max_labelled``). A null text
    is scored as empty. Duplicate rows and rows with a null id are each scored and counted in their site's statistics.
    """
    texts_df = select_texts(
        documents, host.cast("string").alias("host"), path.cast("string").alias("path")
    )
    return with_site_scores(
        with_text_log_odds(texts_df, labels, targets, max_labelled), targets
    )
