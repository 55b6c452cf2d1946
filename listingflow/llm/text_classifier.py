"""Lightweight document classifier: logistic regression on text statistics and per-term log odds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
)

from listingflow.arrays import to_lists, to_matrix
from listingflow.llm import blocks
from listingflow.llm.documents import uniform
from listingflow.llm.text_shape import RATIO_COLUMNS, compute_text_stats
from listingflow.runtime import materialize, materialize_columns

_NUM_BUCKETS = 1 << 20
_STEM_BYTES = (4, 6)
_WORD_BYTE_TABLE = blocks.make_normalization_table(bytes.isalnum)
# Repeated terms carry more signal, but counts are capped so that no single text dominates a term's log odds.
_MAX_TERM_COUNT = 4
# Additive smoothing: each term starts with this many pseudo-counts, split by the overall label distribution.
_PSEUDO_COUNT = 10
_LOG_ODDS_THRESHOLDS = (1.0, 2.0)
_NUM_FEATURES = len(RATIO_COLUMNS) + 4 + 4 * len(_LOG_ODDS_THRESHOLDS)
_L2_PENALTY = 1.0
_UNKNOWN_LABEL = -1


class _BagsOfWords(NamedTuple):
    """Sparse term counts for a block: one entry per text and hash bucket, covering words and word prefixes."""

    text: np.ndarray
    bucket: np.ndarray
    uses: np.ndarray


def _build_bags_of_words(texts: pa.Array) -> _BagsOfWords:
    words, offsets = blocks.split_words(texts, _WORD_BYTE_TABLE)
    word_ids, vocabulary = blocks.factorize(words.cast(pa.binary()))
    forms = [
        vocabulary,
        *(pc.binary_slice(vocabulary, 0, length) for length in _STEM_BYTES),
    ]
    terms = pa.concat_arrays(forms).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, terms), np.int64, len(terms)
    ).reshape(len(forms), -1)
    # Offset each form's hash so that a short word does not collide with its own identical prefixes.
    buckets = (hashes + np.arange(len(forms))[:, None]) % _NUM_BUCKETS
    keys, counts = np.unique(
        blocks.offsets_to_row_ids(offsets) * _NUM_BUCKETS + buckets[:, word_ids],
        return_counts=True,
    )
    return _BagsOfWords(
        keys // _NUM_BUCKETS, keys % _NUM_BUCKETS, np.minimum(counts, _MAX_TERM_COUNT)
    )


def _iter_labelled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _BagsOfWords, np.ndarray]]:
    """Yield each block of examples, its bags of words, and each entry's term count by target and label."""
    for batch in batches:
        for chunk in blocks.chunk_slices(
            blocks.as_bytes(batch["text"])[1], blocks.BLOCK_BYTES
        ):
            rows = batch[chunk]
            bags = _build_bags_of_words(rows["text"])
            labels = to_matrix(rows["labels"], len(rows["labels"][0]))
            has_label = labels.T[:, None, :] == np.arange(2)[:, None]
            yield rows, bags, has_label[:, :, bags.text] * bags.uses


def _count_terms(examples_df: DataFrame, target_count: int) -> np.ndarray:
    """Return term counts by target, label and hash bucket. The result size does not depend on the data."""
    shape = (target_count, 2, _NUM_BUCKETS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for _, bags, block_counts in _iter_labelled_blocks(batches):
            for index in np.ndindex(target_count, 2):
                np.add.at(counts[index], bags.bucket, block_counts[index])
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        examples_df.mapInArrow(count_partition, "cell long, uses long")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )
    term_counts = np.zeros(shape, np.int32)
    term_counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return term_counts


def _log_odds(term_counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each bucket's smoothed log odds ratio for label 1, given its counts and the ``totals`` over all buckets."""
    log_counts = np.log(
        term_counts * (totals + 1).sum(axis=1, keepdims=True) / (totals + 1)
        + _PSEUDO_COUNT
    )
    return log_counts[:, 1] - log_counts[:, 0]


def _features(texts: pa.Array, bags: _BagsOfWords, log_odds: np.ndarray) -> np.ndarray:
    """Build features per text and target: text ratios, length, and the mean, extremes and tails of the term log odds."""
    stats = compute_text_stats(texts)
    ratios = [
        np.sqrt(stats[numerator] / np.maximum(stats[denominator], 1))
        for numerator, denominator in RATIO_COLUMNS.values()
    ]
    n_terms = np.maximum(np.bincount(bags.text, bags.uses, len(texts)), 1)
    columns = []
    for odds in log_odds.astype(np.float64):
        columns += [
            *ratios,
            np.log1p(stats["n_words"]),
            np.bincount(bags.text, odds * bags.uses, len(texts)) / n_terms,
        ]
        for signed in (odds, -odds):
            max_odds = np.zeros(len(texts))
            np.maximum.at(max_odds, bags.text, signed)
            columns.append(max_odds)
            for threshold in _LOG_ODDS_THRESHOLDS:
                in_tail = np.flatnonzero(signed > threshold)
                tail_sum = np.bincount(
                    bags.text[in_tail],
                    (signed[in_tail] - threshold) * bags.uses[in_tail],
                    len(texts),
                )
                columns += [np.log1p(tail_sum), np.sqrt(tail_sum / n_terms)]
    return np.column_stack(columns).reshape(len(texts), len(log_odds), _NUM_FEATURES)


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the intercept and weights fitted by Newton's method, with a light L2 penalty on standardised features."""
    if not len(labels):
        return 0.0, np.zeros(features.shape[1])
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack((np.ones(len(labels)), (features - mean) / scale))
    weights = np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ candidate)).sum()
            + _L2_PENALTY * candidate @ candidate / 2
        )

    while True:
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - _L2_PENALTY * weights
        )
        while (improvement := loss(weights) - loss(weights + step)) < 0:
            step /= 2
        weights += step
        if improvement < 1e-8:
            return float(weights[0] - weights[1:] @ (mean / scale)), weights[1:] / scale


def _fit_regressions(
    examples_df: DataFrame, term_counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic regression per target and return the intercepts and weights.

    Features use leave-one-out term log odds, so the regression learns how well these odds generalise to unseen
    text without needing a holdout set.
    """
    broadcast_counts = examples_df.sparkSession.sparkContext.broadcast(term_counts)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bags, own_counts in _iter_labelled_blocks(batches):
            features = _features(
                rows["text"],
                bags,
                _log_odds(
                    broadcast_counts.value[:, :, bags.bucket] - own_counts, totals
                ),
            )
            flat_features = to_lists(features.reshape(len(rows), -1).astype(np.float32))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "labels": rows["labels"],
                    "features": flat_features,
                }
            )

    features_df = examples_df.mapInArrow(
        extract_features, "doc_id long, labels array<int>, features array<float>"
    )
    deduplicated_df = features_df.groupBy("doc_id").agg(
        F.min(struct("labels", "features")).alias("example")
    )
    training_table = (
        deduplicated_df.select("doc_id", "example.*").toArrow().sort_by("doc_id")
    )
    broadcast_counts.unpersist()
    features = to_matrix(
        training_table["features"], len(term_counts) * _NUM_FEATURES
    ).reshape(-1, len(term_counts), _NUM_FEATURES)
    models = [
        fit_logistic(
            features[labels != _UNKNOWN_LABEL, target].astype(np.float64),
            labels[labels != _UNKNOWN_LABEL],
        )
        for target, labels in enumerate(
            to_matrix(training_table["labels"], len(term_counts)).T
        )
    ]
    return np.array([intercept for intercept, _ in models]), np.array(
        [weights for _, weights in models]
    )


def with_text_log_odds(
    texts_df: DataFrame, labels_df: DataFrame, targets: Sequence[str], max_labelled: int
) -> DataFrame:
    """Replace ``text`` with ``<target>_log_odds`` for each binary target in ``labels_df``, and add ``is_example``.

    At most ``max_labelled`` labelled ids are sampled by hash, which bounds the data that is broadcast or collected.
    Training texts are deduplicated. Null labels are ignored and conflicting labels resolve to 0; a target with no
    labels gets log odds of 0.
    """
    label_cols = [f"answer_{i}" for i in range(len(targets))]
    min_labels = [
        F.min((col(name).cast("int") > 0).cast("int")).alias(alias)
        for name, alias in zip(targets, label_cols)
    ]
    labelled_df = (
        labels_df.dropna(subset=["doc_id"])
        .groupBy("doc_id")
        .agg(*min_labels)
        .dropna("all", subset=label_cols)
    )
    sample_df = materialize(
        labelled_df.orderBy(uniform(col("doc_id")), "doc_id").limit(max_labelled)
    )
    label_array = array(
        *(coalesce(F.min(label_col), lit(_UNKNOWN_LABEL)) for label_col in label_cols)
    )
    grouped_by_text = texts_df.join(broadcast(sample_df), "doc_id").groupBy("text")
    examples_df = materialize_columns(
        grouped_by_text.agg(
            F.min("doc_id").alias("doc_id"), label_array.alias("labels")
        )
    )

    term_counts = _count_terms(examples_df, len(targets))
    totals = term_counts.sum(axis=2, keepdims=True, dtype=np.float64)
    intercepts, weights = _fit_regressions(examples_df, term_counts, totals)
    broadcast_odds = texts_df.sparkSession.sparkContext.broadcast(
        _log_odds(term_counts, totals).astype(np.float32)
    )

    def score_block(block: pa.Array) -> pa.Array:
        bags = _build_bags_of_words(block)
        return to_lists(
            intercepts
            + (
                _features(block, bags, broadcast_odds.value[:, bags.bucket]) * weights
            ).sum(axis=2)
        )

    scores_col = blocks.map_blocks("text", "array<double>", lambda: score_block)
    scored_df = materialize_columns(
        texts_df.withColumn("log_odds", scores_col).drop("text")
    )
    flagged_df = scored_df.join(
        broadcast(sample_df.select("doc_id", lit(True).alias("is_example"))),
        "doc_id",
        "left",
    )
    log_odds_cols = {
        f"{name}_log_odds": col("log_odds")[i] for i, name in enumerate(targets)
    }
    return flagged_df.withColumns(
        {"is_example": isnotnull("is_example"), **log_odds_cols}
    ).drop("log_odds")
