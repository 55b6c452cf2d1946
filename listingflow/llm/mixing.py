"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006)."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    struct,
    try_divide,
    when,
)

from listingflow.llm.blocks import (
    as_bytes,
    count_bytes,
    map_blocks,
    split_words,
    to_struct_array,
)
from listingflow.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    resample_documents,
    select_texts,
    uniform,
)
from listingflow.operators.joins import Lookup
from listingflow.operators.ordering import (
    POSITION,
    rank_rows,
    with_preceding_sums,
    with_order_blocks,
)
from listingflow.runtime import materialize_columns

MIN_QUALITY = 1e-6

_NON_PROSE_BYTES = (
    string.ascii_uppercase + string.digits + string.punctuation
).encode()
# Wraps the source in a struct to make it a null-safe join key.
_POOL_COLUMN = "pool"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how many words to sample from each source.

    ``weights`` maps sources to weights; missing sources get 0. A sequence is assigned round-robin to the sources in code
    point order, nulls last. The total budget is ``scale`` times the corpus word count. Each source is capped at
    ``max_epochs`` times its own word count, and any excess is redistributed to the other sources by weight.

    ``quality`` names a column of document weights; null and NaN count as 1, and the minimum is ``MIN_QUALITY``.
    If unset, the weight is the fraction of bytes that are not uppercase, digits or punctuation, to the fourth power.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 1
    quality: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.scale < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs weights and a scale of 0 or more, and at least one epoch"
            )


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    prose_ratio = 1 - count_bytes(texts, _NON_PROSE_BYTES) / np.maximum(
        np.diff(as_bytes(texts)[1]), 1
    )
    return to_struct_array(size=np.diff(split_words(texts)[1]), prose=prose_ratio**4)


def _build_candidates(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one narrow row per document with its exponential sampling key, ``draw``. Smaller keys are sampled first."""
    input_quality = (
        nanvl(col(config.quality).cast("double"), lit(1.0))
        if config.quality
        else lit(None)
    )
    texts = select_texts(
        documents,
        col("source").cast("string").alias("source"),
        input_quality.alias("given"),
    )
    stats = map_blocks("text", "size long, prose double", lambda: _compute_text_stats)
    with_stats = texts.select(
        document_key().alias(DOCUMENT_KEY_COLUMN),
        "source",
        "given",
        stats.alias("measures"),
    )
    quality = coalesce("given", lit(1.0)) if config.quality else col("measures.prose")
    weight = greatest(F.max(quality), lit(MIN_QUALITY))
    return with_stats.groupBy(DOCUMENT_KEY_COLUMN, "measures.size").agg(
        struct(F.min("source").alias("source")).alias(_POOL_COLUMN),
        (-log(uniform(lit(config.seed), col(DOCUMENT_KEY_COLUMN))) / weight).alias(
            "draw"
        ),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = col(_POOL_COLUMN)["source"]
    ranked = rank_rows(sources, source.asc_nulls_last()).rows
    if isinstance(weights, Mapping):
        weight_cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return ranked.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    weight_index = (col(POSITION) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    cap: Column = config.max_epochs * col("source_size")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), words_per_weight * col("weight"))
            )
        words_per_weight = max(
            words_per_weight,
            (config.scale * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_num_capped = num_capped


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    Each source first contributes as many full epochs as fit in its target. For the remainder, its documents are sorted
    by an exponential draw divided by their quality, and selected as long as that brings the total closer to the
    target. Each source therefore misses its target by at most half a document, and the result is deterministic.

    The result also has ``document``, ``doc_id``, ``source``, ``size`` (word count, split on ASCII whitespace),
    ``source_size`` and ``target``. A null text has size 0, null is a valid source, and a source with no words
    contributes nothing. Duplicate rows count as one document, assigned to their smallest source. Ties are broken by id.
    Running totals are computed over blocks of draws, so no source is sorted in a single task.
    """
    candidates = materialize_columns(_build_candidates(documents, config))
    sizes = candidates.groupBy(_POOL_COLUMN).agg(F.sum("size").alias("source_size"))
    targets = Lookup.of(
        _with_targets(_with_weights(sizes, config.weights), config).select(
            _POOL_COLUMN, "source_size", "target"
        )
    )

    bucketed = with_order_blocks(candidates, "draw").withColumn(
        "place", struct("draw", DOCUMENT_KEY_COLUMN)
    )
    running_totals = with_preceding_sums(
        bucketed, [_POOL_COLUMN], "place", {"words_before": col("size")}
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    in_last_epoch = col("words_before") + col("size") / 2 < col(
        "target"
    ) - epochs * col("source_size")
    copies = (epochs + in_last_epoch.cast("long")).alias("copies")
    return targets.attach(
        running_totals, [_POOL_COLUMN], hot_keys_from=candidates
    ).select(
        DOCUMENT_KEY_COLUMN,
        f"{DOCUMENT_KEY_COLUMN}.doc_id",
        f"{_POOL_COLUMN}.source",
        "size",
        "source_size",
        "target",
        copies,
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the resampled documents with all their columns, one row per copy selected by :func:`plan_mix`."""
    return resample_documents(
        documents, plan_mix(documents, config).filter(col("copies") > 0)
    )
