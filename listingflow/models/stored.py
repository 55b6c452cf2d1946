"""Scoring with models stored in a weights table with columns model_name, input_name, feature and weights.

The weights stay in a DataFrame and are joined to the inputs, so there is no limit on model size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    struct,
    transform,
)

from listingflow.functions.numeric import sum_columns, logistic
from listingflow.functions.vectors import array_literal, sparse_entries
from listingflow.operators.joins import Lookup
from listingflow.operators.tfidf import Tfidf


class StoredModel:
    """The rows of the weights table that belong to one model."""

    def __init__(self, model_weights: DataFrame, name: str):
        self.name = name
        self.rows = model_weights.filter(col("model_name") == name).select(
            "input_name", "feature", "weights"
        )

    def constants(self, *input_names: str) -> list[list[float]]:
        """Collect the weights of single-row inputs, such as a bias."""
        constants_df = self.rows.filter(
            col("input_name").isin(*input_names) & (col("feature") == "")
        )
        weights_by_input = dict(constants_df.select("input_name", "weights").collect())
        if missing := [name for name in input_names if name not in weights_by_input]:
            raise ValueError(f"model {self.name!r} has no weights for {missing}")
        return [weights_by_input[name] for name in input_names]


def load_term_weights(model: StoredModel, tfidf: Tfidf) -> tuple[float, list[float]]:
    """Return a linear text model's bias and its weight for each ``tfidf`` column, with 0 for missing terms.

    Only weights for terms in the vocabulary are collected, which bounds driver memory use.
    """
    [[bias]] = model.constants("bias")
    term_weights_df = model.rows.filter(col("input_name") == "term").withColumnRenamed(
        "feature", "term"
    )
    weight_by_column = dict(
        tfidf.vocabulary.join(term_weights_df, "term")
        .select("column_no", col("weights")[0])
        .collect()
    )
    return bias, [weight_by_column.get(column, 0.0) for column in range(tfidf.width)]


def linear_term_score(
    bias: float, weights: Sequence[float], vector_col: str = "features"
) -> Column:
    """Score a sparse vector column using the bias and weights from :func:`load_term_weights`."""
    coefficients = array_literal(weights, "double")
    return aggregate(
        sparse_entries(vector_col),
        lit(bias),
        lambda acc, entry: acc
        + entry["weight"] * get(coefficients, entry["column_no"]),
    )


def predict_network(
    model: StoredModel,
    df: DataFrame,
    key_cols: Sequence[str],
    categorical_cols: Sequence[str],
    numeric_features: Mapping[str, Column],
    words: Column,
) -> DataFrame:
    """Apply a network with one ReLU hidden layer and a sigmoid output. ``key_cols`` uniquely identify a row.

    Each hidden unit sums the weights of the categorical values, the weighted numeric features, and the mean weight
    of the in-vocabulary words. Null and unknown inputs contribute nothing. Rows are exploded into long format
    (input_name, feature, amount) so that a single join looks up the weights for all inputs.
    """
    hidden_bias, output_weights, [output_bias] = model.constants(
        "bias", "out", "out_bias"
    )

    def make_entry(input_name: str, feature: Column, amount: Column) -> Column:
        return struct(
            lit(input_name).alias("input_name"),
            feature.alias("feature"),
            amount.alias("amount"),
        )

    tabular_entries = array(
        *(
            make_entry(name, col(name).cast("string"), lit(1.0))
            for name in categorical_cols
        ),
        *(
            make_entry(name, lit(""), amount)
            for name, amount in numeric_features.items()
        ),
    )
    entries = concat(
        tabular_entries,
        transform(words, lambda word: make_entry("word", word, lit(1.0))),
    )
    inputs_df = df.select(*key_cols, inline_outer(entries))
    weighted_df = Lookup.of_stored(model.rows).attach(
        inputs_df, ["input_name", "feature"]
    )

    def hidden_activation(unit: int) -> Column:
        tabular_sum = f"sum(if(input_name = 'word', NULL, amount * weights[{unit}]))"
        word_mean = f"avg(if(input_name = 'word', weights[{unit}], NULL))"
        return greatest(
            hidden_bias[unit]
            + expr(f"coalesce({tabular_sum}, 0) + coalesce({word_mean}, 0)"),
            lit(0.0),
        )

    logit = output_bias + sum_columns(
        hidden_activation(unit) * weight for unit, weight in enumerate(output_weights)
    )
    return weighted_df.groupBy(*key_cols).agg(logistic(logit).alias("prediction"))
