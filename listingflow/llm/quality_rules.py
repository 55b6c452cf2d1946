"""Quality rules with cutoffs calibrated to bound false rejections, using "Learn then Test" (Angelopoulos et al., 2021).

Each rule rejects a text when one of its ratios, such as the symbol ratio, exceeds a cutoff.

1. One third of the labelled documents is used to propose a cutoff for every rule.
2. Cutoffs are interpolated in ``CALIBRATION_STEPS`` steps from values that reject nothing down to the proposed ones.
3. In each stratum, an exact binomial test on the held-out two thirds checks, step by step, whether the combined rules
   reject too many good documents. The stratum uses the last step that passes.

Fixed-sequence testing needs no multiple-testing correction across steps; a Bonferroni correction covers the strata.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from listingflow.llm.blocks import map_blocks, to_struct_array
from listingflow.llm.documents import select_texts, uniform
from listingflow.llm.text_shape import COUNT_COLUMNS, RATIO_COLUMNS, compute_text_stats
from listingflow.operators.joins import Lookup
from listingflow.runtime import materialize_columns

CALIBRATION_STEPS = 50
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_CUTOFF_GRID_SIZE = 200
_PROPOSAL_FRACTION = 1 / 3
# Cost of rejecting a good document relative to keeping a bad one, used when proposing cutoffs.
_FALSE_REJECTION_COST = 2


@dataclass(frozen=True)
class CalibrationGuarantee:
    """Calibration target: with probability ``confidence``, in all strata simultaneously, the calibrated rules reject
    at most ``max_false_rejection`` of the good documents that pass the base rules.

    Strata are the values of the ``stratum`` column, including null. Each is certified on its own labels, and one with
    too few labels gets only the base rules. Pooling is opt-in: strata with fewer than ``min_labels`` good held-out
    documents are merged into the null stratum, and the guarantee then holds for the pool, not for each of them.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    min_labels: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection and confidence must lie strictly between 0 and 1"
            )


@dataclass(frozen=True)
class QualityRuleResults:
    """Result of :func:`apply_quality_rules`.

    ``rows`` has ``doc_id``, the count columns, ``base_failed``, ``failed_rules`` and ``kept``. ``certificates`` has
    one row per ``stratum`` (null also denotes the pool) with its ``step`` and the supporting ``n_good`` and
    ``n_rejected`` counts.
    """

    rows: DataFrame
    certificates: DataFrame
    proposed_cutoffs: dict[str, float]


def max_allowed_rejections(trials: int, rate: float, significance: float) -> int:
    """Return the most rejections for which an exact binomial test shows a true rate below ``rate``, or -1 if zero fails."""
    k = np.arange(trials)
    log_ratios = np.log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
    log_pmf = trials * math.log1p(-rate) + np.append(0, np.cumsum(log_ratios))
    return (
        int(
            np.count_nonzero(np.logaddexp.accumulate(log_pmf) <= math.log(significance))
        )
        - 1
    )


def _rule_ratio(rule: str) -> Column:
    return coalesce(try_divide(*RATIO_COLUMNS[rule]), lit(0.0))


def _propose_cutoffs(examples_df: DataFrame) -> dict[str, float]:
    """Greedily tighten the rule with the highest gain on the remaining examples to the median of its best cutoffs.

    A rule that adds no gain over the others keeps a cutoff of 1, which rejects nothing.
    """
    cutoffs = dict.fromkeys(RATIO_COLUMNS, 1.0)
    for _ in RATIO_COLUMNS:
        binned_df = examples_df.select(
            "is_good",
            posexplode(
                array(
                    *(
                        ceil(_rule_ratio(rule) * _CUTOFF_GRID_SIZE)
                        for rule in RATIO_COLUMNS
                    )
                )
            ),
        )
        gains = np.zeros((len(RATIO_COLUMNS), _CUTOFF_GRID_SIZE + 1))
        for is_good, rule_index, bin_index, count in (
            binned_df.groupBy(*binned_df.columns).count().collect()
        ):
            gains[rule_index, :bin_index] += (
                -_FALSE_REJECTION_COST * count if is_good else count
            )
        if gains.max() <= 0:
            break
        rule_index = gains.max(axis=1).argmax()
        rule, best_bins = list(RATIO_COLUMNS)[rule_index], np.flatnonzero(
            gains[rule_index] == gains.max()
        )
        cutoffs[rule] = int(best_bins[(len(best_bins) - 1) // 2]) / _CUTOFF_GRID_SIZE
        examples_df = examples_df.filter(_rule_ratio(rule) <= cutoffs[rule])
    return cutoffs


def _first_rejecting_step(rule: str, proposed_cutoff: float) -> Column:
    """Return the first step at which the rule rejects the text, or null if the last step still accepts it.

    The cutoff at step k is ``1 - (1 - proposed_cutoff) * k / CALIBRATION_STEPS``.
    """
    step = (
        floor(
            try_divide(
                (1 - _rule_ratio(rule)) * CALIBRATION_STEPS, lit(1 - proposed_cutoff)
            )
        )
        + 1
    )
    return when(
        _rule_ratio(rule) > proposed_cutoff, least(step, lit(CALIBRATION_STEPS))
    )


def _certify_strata(good_docs_df: DataFrame, guarantee: CalibrationGuarantee) -> Lookup:
    """Select each stratum's step from the ``first_step`` at which each good held-out document is rejected."""
    step_counts_df = good_docs_df.groupBy("stratum", "first_step").count()
    sizes_df = (
        step_counts_df.filter(col("stratum").isNotNull())
        .groupBy("stratum")
        .agg(F.sum("count").alias("size"))
    )
    large_strata = Lookup.of(sizes_df.filter(col("size") >= guarantee.min_labels))
    pooled_df = large_strata.attach(step_counts_df, ["stratum"]).withColumn(
        "stratum", when(isnotnull("size"), col("stratum"))
    )
    # Exclude strata from the Bonferroni correction if they are too small to pass even uncorrected with zero rejections.
    min_sample_size = math.log(1 - guarantee.confidence) / math.log(
        1 - guarantee.max_false_rejection
    )
    n_tested = (
        pooled_df.groupBy("stratum")
        .agg(F.sum("count").alias("total"))
        .filter(col("total") >= min_sample_size)
        .count()
    )
    significance = (1 - guarantee.confidence) / max(n_tested, 1)

    def certify_stratum(histogram: pa.Table) -> pa.Table:
        first_steps = (
            histogram["first_step"].fill_null(CALIBRATION_STEPS + 1).to_numpy()
        )
        counts = histogram["count"].to_numpy()
        cum_rejections = (
            np.bincount(first_steps, counts, CALIBRATION_STEPS + 2)
            .cumsum()
            .astype(np.int64)
        )
        max_rejections = max_allowed_rejections(
            int(cum_rejections[-1]), guarantee.max_false_rejection, significance
        )
        step = np.count_nonzero(cum_rejections[1:-1] <= max_rejections)
        stats = {
            "step": [int(step)],
            "n_good": cum_rejections[-1:],
            "n_rejected": cum_rejections[step : step + 1],
        }
        return pa.table({"stratum": histogram["stratum"][:1], **stats})

    histograms = (
        pooled_df.groupBy("stratum", "first_step")
        .agg(F.sum("count").alias("count"))
        .groupBy("stratum")
    )
    return Lookup.of(
        histograms.applyInArrow(
            certify_stratum, "stratum string, step long, n_good long, n_rejected long"
        )
    )


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    guarantee: CalibrationGuarantee = CalibrationGuarantee(),
) -> QualityRuleResults:
    """Calibrate the rules on all of ``labels`` (``doc_id``, ``quality`` 0 or 1) and evaluate them on every row.

    A text with fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED_PERCENT`` of them in repeated windows,
    fails the base rules and is never kept; this includes null and empty texts. A ratio equal to its cutoff passes.
    Where there are too few labels to certify a step, only the base rules apply. Null labels are ignored, conflicting
    labels count as bad, and calibration deduplicates by id. Duplicate rows and rows with a null id are each evaluated.
    """
    counts_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts = map_blocks(
        "text",
        counts_schema,
        lambda: lambda texts: to_struct_array(**compute_text_stats(texts)),
    )
    texts_df = select_texts(
        documents, col(guarantee.stratum).cast("string").alias("stratum")
    )
    counts_df = materialize_columns(
        texts_df.withColumn("counts", counts).select("doc_id", "stratum", "counts.*")
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    stats_df = counts_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )

    doc_labels_df = (
        labels.groupBy("doc_id")
        .agg((F.min(col("quality").cast("int")) > 0).alias("is_good"))
        .dropna()
    )
    deduplicated_df = (
        stats_df.filter(~col("base_failed"))
        .groupBy("doc_id")
        .agg(F.min(struct("stratum", *COUNT_COLUMNS)).alias("row"))
    )
    examples_df = materialize_columns(
        deduplicated_df.join(doc_labels_df, "doc_id").select(
            "doc_id", "is_good", "row.*"
        )
    )
    in_proposal_split = uniform(col("doc_id")) < _PROPOSAL_FRACTION
    proposed_cutoffs = _propose_cutoffs(examples_df.filter(in_proposal_split))
    first_steps = {
        rule: _first_rejecting_step(rule, cutoff)
        for rule, cutoff in proposed_cutoffs.items()
    }
    held_out_df = examples_df.filter(~in_proposal_split & col("is_good")).withColumn(
        "first_step", least(*first_steps.values())
    )
    certificates = _certify_strata(held_out_df, guarantee)

    pool_certificate = certificates.rows.filter(isnull("stratum")).first()
    is_pooled = isnull("stratum") | lit(guarantee.min_labels > 0)
    step = coalesce(
        "step",
        when(is_pooled, pool_certificate.step if pool_certificate else 0),
        lit(0),
    )
    failed_rules = array_compact(
        array(
            *(
                when(first_step <= step, rule)
                for rule, first_step in first_steps.items()
            )
        )
    )
    passes_all_rules = ~col("base_failed") & (size(failed_rules) == 0)
    result_df = certificates.attach(stats_df, ["stratum"]).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        failed_rules.alias("failed_rules"),
        passes_all_rules.alias("kept"),
    )
    return QualityRuleResults(result_df, certificates.rows, proposed_cutoffs)
