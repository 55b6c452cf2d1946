"""Softmax text classifier with learned word embeddings that scales to thousands of classes.

A text's features are the mean-pooled and max-pooled embeddings of its last words, plus a constant 1 for the bias.
Class probabilities are the softmax of those features times the class weights. The embedding table and class weights
are both bounded in size, whereas a full word-by-class weight matrix would not fit in a single process.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, reverse, when

from listingflow.arrays import run_start_indices, to_lists
from listingflow.models.descent import (
    GradientDescent,
    Gradients,
    Weights,
    count_ids,
    iter_minibatches,
)
from listingflow.models.progress import read_arrays, write_arrays
from listingflow.operators.sequences import WordIndex

# Additive smoothing for the class priors that initialise the biases.
_UNSEEN_CLASS_PSEUDOCOUNT = 0.05


class _PooledBatch:
    """Mean- and max-pooled features for a minibatch of texts, with backpropagation to the word embeddings."""

    def __init__(
        self,
        embeddings: np.ndarray,
        ids: np.ndarray,
        counts: np.ndarray,
        dtype: type = np.float32,
    ):
        self._shares = counts / counts.sum(axis=1, keepdims=True, dtype=dtype).clip(1)
        self._texts, self._words = np.nonzero(counts)
        vectors = embeddings[ids]
        text_offsets = run_start_indices(self._texts)
        self._listed = vectors[self._words]
        self._largest = np.zeros((len(counts), embeddings.shape[1]), embeddings.dtype)
        for text_idx, text_vectors in zip(
            self._texts[text_offsets], np.split(self._listed, text_offsets[1:])
        ):
            text_vectors.max(axis=0, out=self._largest[text_idx])
        self.inputs = np.hstack(
            (self._shares @ vectors, self._largest, np.ones((len(counts), 1), dtype))
        )

    def word_slopes(self, input_grads: np.ndarray) -> np.ndarray:
        mean_grads, max_grads = np.hsplit(input_grads[:, :-1], 2)
        word_grads = self._shares.T @ mean_grads
        argmax_rows, columns = np.divmod(
            np.flatnonzero(self._listed == self._largest[self._texts]),
            word_grads.shape[1],
        )
        flat_indices = self._words[argmax_rows] * word_grads.shape[1] + columns
        np.add.at(
            word_grads.ravel(),
            flat_indices,
            max_grads[self._texts[argmax_rows], columns],
        )
        return word_grads


def _softmax_probabilities(inputs: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    logits = inputs @ class_weights.T
    exp_logits = np.exp((logits - logits.max(axis=1, keepdims=True)).clip(-30))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class _LogLoss:
    """Log loss whose gradients apply word dropout and label smoothing, as described in :class:`SoftmaxTrainer`."""

    dropout: float
    smoothing: float

    def losses(self, weights: Weights, batch: pa.RecordBatch) -> np.ndarray:
        inputs = _PooledBatch(weights["words"], *count_ids(batch["word_ids"])).inputs
        return -np.log(
            _softmax_probabilities(inputs, weights["classes"])[
                np.arange(len(batch)), batch["label"]
            ]
        )

    def gradients(
        self, weights: Weights, batch: pa.RecordBatch, rng: np.random.Generator
    ) -> Gradients:
        ids, counts = count_ids(batch["word_ids"])
        pooled = _PooledBatch(
            weights["words"],
            ids,
            counts * (rng.random(counts.shape, np.float32) >= self.dropout),
        )
        logit_grads = _softmax_probabilities(
            pooled.inputs, weights["classes"]
        ) - self.smoothing / len(weights["classes"])
        logit_grads[np.arange(len(batch)), batch["label"]] -= 1 - self.smoothing
        word_grads = pooled.word_slopes(logit_grads @ weights["classes"])
        return {
            "words": (ids, word_grads),
            "classes": (slice(None), logit_grads.T @ pooled.inputs),
        }


def _last_word_ids(
    index: WordIndex, words_col: str, id_limit: int, max_length: int
) -> Column:
    return F.slice(reverse(index.ids(words_col, id_limit)), 1, max_length)


@dataclass(frozen=True, eq=False)
class TextSoftmax:
    """Fitted classifier: word index, best-epoch weights, and validation log loss before training and per epoch."""

    index: WordIndex
    weights: Weights
    length: int
    validation_losses: Sequence[float]

    def transform(self, docs: DataFrame, words_col: str) -> DataFrame:
        """Replace ``words_col`` with ``predicted_class`` (the lowest on ties) and its probability, ``confidence``."""
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("predicted_class int, confidence double")
        def classify(word_ids: pa.Array) -> pa.Array:
            embeddings = broadcast_weights.value["words"]
            class_weights = broadcast_weights.value["classes"].astype(float)
            predictions = []
            for batch in iter_minibatches(word_ids):
                # Round the confidence so that its last digits do not depend on the text's position in the batch.
                probabilities = _softmax_probabilities(
                    _PooledBatch(embeddings, *count_ids(batch), float).inputs,
                    class_weights,
                )
                fields = [
                    probabilities.argmax(axis=1).astype(np.int32),
                    probabilities.max(axis=1).round(9),
                ]
                predictions.append(
                    pa.StructArray.from_arrays(
                        fields, ["predicted_class", "confidence"]
                    )
                )
            return pa.concat_arrays(predictions)

        prediction = classify(
            _last_word_ids(
                self.index, words_col, len(self.weights["words"]), self.length
            )
        )
        return docs.withColumn(words_col, prediction).select(
            *docs.drop(words_col).columns, f"{words_col}.*"
        )

    def _rows_of(self, weights_key: str, id_col: str) -> DataFrame:
        table = pa.table(
            {
                id_col: np.arange(len(self.weights[weights_key])),
                "embedding": to_lists(self.weights[weights_key]),
            }
        )
        return self.index.words.sparkSession.createDataFrame(table)

    def word_vectors(self) -> DataFrame:
        """Return the learned ``embedding`` for each ``word`` in the model's vocabulary."""
        return self.index.name_rows(
            self._rows_of("words", "word_id"), "word_id"
        ).select("word", "embedding")

    def class_vectors(self) -> DataFrame:
        """Return an ``embedding`` for each ``class``: its mean-pooling weights, max-pooling weights and bias."""
        return self._rows_of("classes", "class")

    def save(self, path: str) -> None:
        """Save the model under ``path``."""
        self.index.save(path)
        metadata = {"length": self.length, "losses": self.validation_losses}
        write_arrays(
            self.index.words.sparkSession,
            f"{path}/weights.npz",
            self.weights | metadata,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextSoftmax:
        """Load a model saved under ``path``."""
        arrays = read_arrays(spark, f"{path}/weights.npz")
        return cls(
            WordIndex.load(spark, path),
            arrays,
            int(arrays.pop("length")),
            arrays.pop("losses").tolist(),
        )


@dataclass(frozen=True)
class SoftmaxTrainer:
    """Train a classifier on the last ``length`` words with ids below ``id_limit``, embedded in ``width`` dimensions.

    To reduce overconfidence, training drops a random fraction ``dropout`` of each text's words and applies label
    smoothing, which spreads a fraction ``smoothing`` of each label over all classes (Szegedy et al., 2016).
    """

    classes: int
    id_limit: int
    length: int
    width: int = 100
    dropout: float = 0.2
    smoothing: float = 0.09
    descent: GradientDescent = GradientDescent(
        learning_rate=0.12, max_epochs=10, batch_rows=64, rounds_per_epoch=2
    )

    def fit(
        self, docs: DataFrame, index: WordIndex, folder: str | None = None
    ) -> TextSoftmax:
        """Fit a model that predicts the zero-based ``label`` from ``words``, training on documents not ``held_out``.

        ``docs`` must have a unique ``id`` and should be cheap to scan. Checkpoints are written to ``folder``.
        """
        label = col("label").cast("int").alias("label")
        vocab_size = min(self.id_limit, index.size + 1)
        is_valid_label = label.between(0, self.classes - 1)
        counts = dict(
            docs.groupBy(when(is_valid_label, label))
            .agg(count_if(~col("held_out")))
            .collect()
        )
        if None in counts:
            raise ValueError(
                f"every label must be a class from 0 to {self.classes - 1}"
            )
        initial_weights = {
            "words": np.random.default_rng(self.descent.seed).normal(
                0, 0.05, (vocab_size, self.width)
            ),
            "classes": np.zeros((self.classes, 2 * self.width + 1)),
        }
        initial_weights["classes"][:, -1] = np.log(
            [
                counts.get(class_id, 0) + _UNSEEN_CLASS_PSEUDOCOUNT
                for class_id in range(self.classes)
            ]
        )
        encoded_df = docs.select(
            "id",
            "held_out",
            label,
            _last_word_ids(index, "words", vocab_size, self.length).alias("word_ids"),
        )
        trained = self.descent.fit(
            _LogLoss(self.dropout, self.smoothing), initial_weights, encoded_df, folder
        )
        return TextSoftmax(index, trained.weights, self.length, trained.losses)
