"""Word embeddings learned from co-occurrence counts.

Skip-gram training implicitly factorises the matrix of pointwise mutual information between words and their
contexts (Levy and Goldberg, 2014). This module factorises it directly, which suits Spark far better: the
corpus is only scanned for counting, and neither the vocabulary nor the vectors have to fit on a single machine,
as MLlib's Word2Vec requires. Unlike Word2Vec, it can also warm-start from pretrained vectors.

Each pass replaces a word's vector with the weighted sum of its context vectors and then partially whitens the
result, which is subspace iteration (Halko, Martinsson and Tropp, 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    transform,
    when,
)

from listingflow.arrays import to_lists, to_matrix
from listingflow.functions.tokens import word_pieces
from listingflow.functions.vectors import array_sum
from listingflow.operators.joins import Lookup, join_one_to_one
from listingflow.operators.neighbours import (
    TiledMatrix,
    compute_ppmi,
    count_cooccurrences,
    word_id,
)
from listingflow.operators.pooling import mean_per_token, pool_vectors
from listingflow.runtime import materialize, materialize_columns, run_concurrently

# Subword training converges for any step size below 2.
_PIECE_STEP = 1.5


@dataclass(frozen=True)
class WordVectorTrainer:
    """Trains ``width``-dimensional embeddings for words that occur at least ``min_count`` times."""

    width: int
    window: int = 10
    passes: int = 5
    min_count: int = 5
    seed: int = 1

    def fit(
        self, sentences: DataFrame, pretrained: DataFrame | None = None
    ) -> DataFrame:
        """Train on the ``words`` column and return word, word_count, is_new and embedding for every word.

        Words below ``min_count`` get a null embedding. ``pretrained`` vectors warm-start the training: a pretrained
        word is trained regardless of ``min_count``, stays anchored to its original vector and keeps its norm, or is
        left unchanged if it does not occur. New words are scaled to the mean pretrained norm, or 1 if there is none.
        """
        sentences = materialize_columns(sentences.select("words"))
        words = materialize(_build_word_table(sentences, pretrained))
        vocab = words.filter(
            col("word_count") >= when(isnull("old"), self.min_count).otherwise(1)
        )
        initial_vector = arrow_udf(self._start_vectors, "array<float>")("id", "old")
        vocab_lookup = Lookup.of_stored(vocab.select("id"))
        initial_df, cooccurrences = run_concurrently(
            sentences.sparkSession,
            lambda: materialize(
                vocab.select(
                    "id",
                    initial_vector.alias("start"),
                    isnotnull("old").alias("anchored"),
                )
            ),
            lambda: materialize_columns(
                count_cooccurrences(sentences, self.window, vocab_lookup)
            ),
        )
        vectors = initial_df.select("id", col("start").alias("vector"))
        with TiledMatrix(
            compute_ppmi(cooccurrences, vocab), vocab.count() * self.width
        ) as matrix:
            for _ in range(self.passes):
                sums = materialize(
                    join_one_to_one([initial_df, matrix.times(vectors)], ["id"])
                )
                vectors = sums.select(
                    "id",
                    _update_vector(_partial_whitening_matrix(sums, self.width)).alias(
                        "vector"
                    ),
                )

        norm = coalesce("length", lit(words.agg(avg("length")).first()[0] or 1.0))
        embedding = coalesce(
            transform("vector", lambda x: (x * norm).cast("float")), "old"
        )
        joined = join_one_to_one([words, vectors], ["id"])
        return joined.select(
            "word",
            "word_count",
            isnull("old").alias("is_new"),
            embedding.alias("embedding"),
        )

    def _start_vectors(self, ids: pa.Array, pretrained: pa.Array) -> pa.Array:
        """Return initial unit vectors: pretrained if available, else random and determined by word ID and seed."""
        matrix = np.empty((len(ids), self.width), np.float32)
        is_pretrained = np.asarray(pretrained.is_valid())
        matrix[is_pretrained] = to_matrix(pretrained.drop_null(), self.width)
        for index, token_id in zip(
            np.flatnonzero(~is_pretrained),
            ids.to_numpy().view(np.uint64)[~is_pretrained],
        ):
            matrix[index] = np.random.default_rng([self.seed, token_id]).normal(
                size=self.width
            )
        return to_lists(_normalise_rows(matrix))


def _build_word_table(sentences: DataFrame, pretrained: DataFrame | None) -> DataFrame:
    """Return each corpus or pretrained word with its word_count, id, pretrained vector ``old`` and norm ``length``."""
    occurrences = sentences.select(explode("words").alias("word")).filter(
        isnotnull("word")
    )
    counts = occurrences.groupBy("word").agg(count("*").alias("word_count"))
    if pretrained is None:
        words = counts.withColumn("old", lit(None).cast("array<float>"))
    else:
        words = counts.join(pretrained.toDF("word", "old"), "word", "full").fillna(
            {"word_count": 0}
        )
    norm = expr("sqrt(aggregate(old, 0D, (total, x) -> total + x * x))")
    return words.withColumns({"id": word_id("word"), "length": nullif(norm, lit(0.0))})


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def _partial_whitening_matrix(sums: DataFrame, width: int) -> np.ndarray:
    """Return a symmetric matrix that damps the dominant directions of the summed vectors to prevent collapse.

    Raising their Gram matrix to the power -1/3 makes the passes converge to eigenvectors weighted by the square root
    of their eigenvalues, which is known to give good similarities (Levy, Goldberg and Dagan, 2015).
    """

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            unit_vectors = _normalise_rows(to_matrix(batch["total"].drop_null(), width))
            gram += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"row": np.arange(width), "values": to_lists(gram)})

    gram_rows = (
        sums.select("total")
        .mapInArrow(compute_partition_gram, "row long, values array<double>")
        .groupBy("row")
    )
    gram = np.zeros((width, width))
    for row, values in gram_rows.agg(array_sum("values")).collect():
        gram[row] = values
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    floor = 1e-6 * max(eigenvalues[-1], 1.0)
    return (
        (eigenvectors * np.maximum(eigenvalues, floor) ** (-1 / 3)) @ eigenvectors.T
    ).astype(np.float32)


def _update_vector(whitening_matrix: np.ndarray) -> Column:
    """Return the updated unit vector; anchored words move halfway, and words without context keep the initial one."""

    @arrow_udf("array<float>")
    def update(
        context_sums: pa.Array, initial_vectors: pa.Array, is_anchored: pa.Array
    ) -> pa.Array:
        has_context = np.asarray(context_sums.is_valid())
        vectors = (
            to_matrix(initial_vectors, len(whitening_matrix))
            * (np.asarray(is_anchored) | ~has_context)[:, None]
        )
        vectors[has_context] += _normalise_rows(
            to_matrix(context_sums.drop_null(), len(whitening_matrix))
            @ whitening_matrix
        )
        return to_lists(_normalise_rows(vectors))

    return update("total", "start", "anchored")


def _average_piece_vectors(word_vectors: DataFrame) -> DataFrame:
    words = word_vectors.select(word_pieces("word").alias("pieces"), "target")
    return materialize(
        mean_per_token(words, "pieces", "target").toDF("piece", "embedding")
    )


def piece_vectors(word_vectors: DataFrame, passes: int = 2) -> DataFrame:
    """Train a vector for each subword ``piece``, so that the mean of a word's pieces predicts the word's contexts.

    The word's own vector is the best predictor, and the error grows with the distance from it, so this is a least
    squares problem with one equation per word. Each piece is initialised to the mean of its words, which adds noise
    from unrelated words that happen to share it; each pass then updates it by the mean residual of its words.
    """
    words = word_vectors.select(
        "word", col("embedding").alias("wanted"), col("embedding").alias("target")
    )
    for _ in range(passes):
        composed = compose_from_pieces(words, _average_piece_vectors(words))
        target = expr(
            f"transform(target, (own, k) -> float(own + {_PIECE_STEP}D * (wanted[k] - embedding[k])))"
        )
        words = materialize(composed.select("word", "wanted", target.alias("target")))
    return _average_piece_vectors(words)


def compose_from_pieces(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add an ``embedding`` to distinct words: the mean vector of their known pieces, or null if none is known."""
    pooled = pool_vectors(
        words.withColumn("pieces", word_pieces("word")), "pieces", pieces
    )
    return pooled.select(
        *words.columns, col("pooled").cast("array<float>").alias("embedding")
    )
