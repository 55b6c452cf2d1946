"""Train the neural network that :func:`listingflow.models.stored.predict_network` uses for scoring.

Each category value and word has a learned embedding. These feed a single ReLU hidden layer with the numeric features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_pop

from listingflow.arrays import to_lists, to_matrix
from listingflow.models.descent import (
    GradientDescent,
    Gradients,
    TrainingResult,
    Weights,
    count_ids,
)
from listingflow.operators.encoders import COLUMN, VALUE, CategorySlots
from listingflow.operators.joins import Lookup
from listingflow.operators.sequences import WordIndex
from listingflow.runtime import materialize, run_concurrently


class _SquaredError:
    """Squared error loss on the sigmoid output. The last element of ``numbers`` is a constant 1 for the hidden bias."""

    def _forward(
        self, weights: Weights, batch: pa.RecordBatch
    ) -> tuple[dict, np.ndarray, np.ndarray]:
        word_ids, counts = count_ids(batch["word_ids"])
        inputs = {
            "words": (word_ids, counts / counts.sum(axis=1, keepdims=True).clip(1)),
            "slots": count_ids(batch["slots"]),
            "numbers": (
                slice(None),
                to_matrix(batch["numbers"], len(weights["numbers"])),
            ),
        }
        hidden = sum(
            values @ weights[name][indices]
            for name, (indices, values) in inputs.items()
        ).clip(0)
        return (
            inputs,
            hidden,
            (1 + np.tanh((hidden @ weights["out"][0] + weights["out_bias"][0]) / 2))
            / 2,
        )

    def losses(self, weights: Weights, batch: pa.RecordBatch) -> np.ndarray:
        return (self._forward(weights, batch)[2] - batch["label"].to_numpy()) ** 2

    def gradients(
        self, weights: Weights, batch: pa.RecordBatch, rng: np.random.Generator
    ) -> Gradients:
        inputs, hidden, outputs = self._forward(weights, batch)
        logit_grads = (
            2 * (outputs - batch["label"].to_numpy()) * outputs * (1 - outputs)
        )[:, None]
        hidden_grads = logit_grads * weights["out"] * (hidden > 0)
        gradients = {
            name: (indices, values.T @ hidden_grads)
            for name, (indices, values) in inputs.items()
        }
        return gradients | {
            "out": (slice(None), logit_grads.T @ hidden),
            "out_bias": (slice(None), logit_grads.sum(keepdims=True)),
        }


@dataclass(frozen=True)
class NetworkTrainer:
    """Trainer for a network with ``width`` hidden units and a vocabulary of the word IDs below ``id_limit``."""

    id_limit: int
    width: int = 10
    descent: GradientDescent = GradientDescent(learning_rate=0.1)

    def fit(
        self,
        df: DataFrame,
        categorical_cols: Sequence[str],
        numeric_features: Mapping[str, Column],
        words_col: Column,
        folder: str | None = None,
    ) -> tuple[DataFrame, TrainingResult]:
        """Train on the rows that are not ``held_out`` to predict ``label``. The unique numeric ``id`` orders the rows.

        Returns the weights as a DataFrame of input_name, feature and weights, along with the training result.
        Checkpoints are written to ``folder``. Numeric features are standardised during training, but the returned
        weights apply to the raw values.
        """
        spark = df.sparkSession
        imputed_cols = [
            coalesce(value, lit(0.0)) for value in numeric_features.values()
        ]
        input_cols = (
            *categorical_cols,
            F.array(*imputed_cols).alias("numbers"),
            words_col.alias("words"),
        )
        df = materialize(df.select("id", "held_out", "label", *input_cols))
        train_df = df.filter("NOT held_out")
        numeric_cols = [col("numbers")[k] for k in range(len(numeric_features))]
        moments = (F.array(*map(agg_fn, numeric_cols)) for agg_fn in (avg, stddev_pop))
        word_index, slots, (mean_label, means, stddevs) = run_concurrently(
            spark,
            lambda: WordIndex.fit(train_df, "words", ["id"]),
            lambda: CategorySlots.fit(train_df, categorical_cols),
            train_df.agg(avg("label"), *moments).first,
        )
        if mean_label is None:
            raise ValueError("there are no rows to train a network on")
        stddevs = [stddev if stddev > 1e-9 else 1.0 for stddev in stddevs]
        scaled_cols = (
            (value - mean) / stddev
            for value, mean, stddev in zip(numeric_cols, means, stddevs)
        )
        encoded_cols = F.array(*scaled_cols, lit(1.0)).alias("numbers"), word_index.ids(
            "words", self.id_limit
        ).alias("word_ids")
        initial_weights = self._start(
            min(self.id_limit, word_index.size + 1),
            slots.count,
            len(numeric_features),
            mean_label,
        )
        encoded_df = slots.transform(df).select(
            "id", "held_out", "label", "slots", *encoded_cols
        )
        result = self.descent.fit(_SquaredError(), initial_weights, encoded_df, folder)

        weights = {name: array.astype(float) for name, array in result.weights.items()}
        numeric_weights = weights["numbers"][:-1] / np.reshape(stddevs, (-1, 1))
        dense_weights = dict(zip(numeric_features, numeric_weights)) | {
            "bias": weights["numbers"][-1] - means @ numeric_weights
        }
        dense_weights |= {name: weights[name][0] for name in ("out", "out_bias")}
        dense_rows = [
            {"input_name": name, "feature": "", "weights": array.tolist()}
            for name, array in dense_weights.items()
        ]

        def join_embeddings(features_df: DataFrame, matrix: np.ndarray) -> DataFrame:
            embeddings_df = spark.createDataFrame(
                pa.table({"row": np.arange(len(matrix)), "weights": to_lists(matrix)})
            )
            indexed_df = features_df.toDF("input_name", "feature", "row")
            return (
                Lookup(embeddings_df, 2 * matrix.nbytes)
                .attach(indexed_df, ["row"], "inner")
                .drop("row")
            )

        words_df = join_embeddings(
            word_index.commonest(self.id_limit).select(lit("word"), "*"),
            weights["words"],
        )
        categories_df = join_embeddings(
            slots.encoder.codes.rows.select(COLUMN, VALUE, "code"), weights["slots"]
        )
        return (
            words_df.union(categories_df).union(
                spark.createDataFrame(pa.Table.from_pylist(dense_rows))
            ),
            result,
        )

    def _start(
        self, num_words: int, num_slots: int, num_numeric: int, mean_label: float
    ) -> Weights:
        """Initialise the weights with small random embeddings and a positive hidden bias that keeps the ReLUs active.

        Output weights alternate in sign, and the output bias is set so that predictions start near the mean label.
        """
        rng = np.random.default_rng(self.descent.seed)
        base_rate = np.clip(mean_label, 1e-3, 1 - 1e-3)
        sizes = {"words": num_words, "slots": num_slots, "numbers": num_numeric + 1}
        weights = {
            name: rng.normal(0, 0.05, (size, self.width))
            for name, size in sizes.items()
        }
        weights["numbers"][-1], out = 0.3, 0.5 * (-1.0) ** np.arange(self.width)
        return weights | {
            "out": out[None],
            "out_bias": np.full(
                (1, 1), np.log(base_rate / (1 - base_rate)) - 0.3 * out.sum()
            ),
        }
