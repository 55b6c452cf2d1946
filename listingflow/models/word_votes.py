"""A count-based text classifier that scales to thousands of classes.

A dense word-by-class weight matrix would be too large to fit at that scale. Instead, each distinct word in a document
votes with its class distribution, weighted by how discriminative it is. A class's probability is its vote share.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    sort_array,
    struct,
)

from listingflow.operators.joins import Lookup, broadcast_limit

# Votes are stored as integer multiples of this unit. This makes sums independent of summation order, so
# identical documents get identical predictions.
_VOTE_UNIT = 1e-9
_BYTES_PER_VOTE, _BYTES_PER_WORD = 12, 16


def _voting_words(words_col: str) -> Column:
    """Return the distinct words plus an empty token, which is in every document and so represents the class prior."""
    return array_union(words_col, lit([""]))


@dataclass(frozen=True)
class WordVotes:
    """A lookup from each ``word`` to the ``classes`` of the documents containing it and its ``votes`` for them."""

    votes: Lookup

    @classmethod
    def fit(
        cls, docs: DataFrame, words_col: str, label_col: str, doubt: float = 3.0
    ) -> WordVotes:
        """Fit the model by counting documents per word and class. Labels must be zero-based class indices.

        ``doubt`` is a smoothing pseudo-count added to each word's document count, which down-weights rare words.
        """
        pairs = docs.select(
            explode(_voting_words(words_col)).alias("word"),
            col(label_col).cast("int").alias("class"),
        )
        # The collected list has one entry per class, regardless of how many documents contain the word.
        by_word = (
            pairs.groupBy("word", "class")
            .count()
            .groupBy("word")
            .agg(
                sort_array(collect_list(struct("class", "count"))).alias("counts"),
                (
                    F.max("count") ** 2 / (F.sum("count") + doubt) ** 3 / _VOTE_UNIT
                ).alias("per_text"),
            )
        )
        votes = F.transform(
            "counts.count", lambda count: ceil(count * col("per_text"))
        ).alias("votes")
        return cls(
            Lookup.of(
                by_word.select("word", col("counts.class").alias("classes"), votes)
            )
        )

    def _fewest_broadcast_classes(self) -> int:
        """Return a threshold such that the words with at least that many classes fit within the broadcast limit."""
        size = (
            octet_length("word") + _BYTES_PER_WORD + _BYTES_PER_VOTE * F.size("classes")
        )
        size_by_class_count = sorted(
            self.votes.rows.groupBy(F.size("classes")).agg(F.sum(size)).collect(),
            reverse=True,
        )
        limit = broadcast_limit(self.votes.rows.sparkSession)
        totals = accumulate(size for _, size in size_by_class_count)
        return next(
            (
                class_count + 1
                for (class_count, _), total in zip(size_by_class_count, totals)
                if total > limit
            ),
            0,
        )

    def transform(self, docs: DataFrame, words_col: str) -> DataFrame:
        """Replace ``words_col`` with ``predicted_class`` (the lowest on a tie) and its probability, ``confidence``.

        The other columns must uniquely identify a document. The few common words have the most classes, and as many
        of them as fit are broadcast. Any remaining words have short vote lists and are joined.
        """
        id_cols = [column for column in docs.columns if column != words_col]
        doc_words = docs.select(
            struct(*id_cols).alias("doc"), _voting_words(words_col).alias("voters")
        )
        min_classes = self._fewest_broadcast_classes()
        common_table = self.votes.rows.filter(
            F.size("classes") >= min_classes
        ).toArrow()
        broadcast_votes = docs.sparkSession.sparkContext.broadcast(
            [column.combine_chunks() for column in common_table.columns]
        )
        rare_cols = [array().cast("array<int>"), array().cast("array<long>")]
        if min_classes:
            rare_lookup = Lookup.of_stored(
                self.votes.rows.filter(F.size("classes") < min_classes)
            )
            matched = rare_lookup.attach(
                doc_words.select("doc", explode("voters").alias("word")),
                ["word"],
                "inner",
            )
            rare_by_doc = matched.groupBy("doc").agg(
                collect_list(struct("classes", "votes")).alias("rare")
            )
            doc_words = doc_words.join(rare_by_doc.hint("merge"), "doc", "left")
            rare_cols = [
                coalesce(flatten(f"rare.{name}"), empty)
                for name, empty in zip(("classes", "votes"), rare_cols)
            ]

        @arrow_udf("predicted_class int, confidence double")
        def predict(
            words: pa.Array, rare_classes: pa.Array, rare_votes: pa.Array
        ) -> pa.Array:
            common_words, *common_lists = broadcast_votes.value
            word_indices = pc.index_in(words.flatten(), common_words)
            predictions = np.empty(len(words), np.int32)
            confidences = np.empty(len(words))
            for i, end in enumerate(np.cumsum(words.value_lengths())):
                doc_word_indices = word_indices[end - len(words[i]) : end].drop_null()
                classes, votes = (
                    np.append(common.take(doc_word_indices).flatten(), rare[i].values)
                    for common, rare in zip(common_lists, (rare_classes, rare_votes))
                )
                totals = np.bincount(classes, votes)
                predictions[i], confidences[i] = (
                    totals.argmax(),
                    totals.max() / totals.sum(),
                )
            return pa.StructArray.from_arrays(
                [predictions, confidences], ["predicted_class", "confidence"]
            )

        return doc_words.select(
            "doc", predict("voters", *rare_cols).alias("tally")
        ).select("doc.*", "tally.*")

    def save(self, path: str) -> None:
        """Save the model to ``path``."""
        self.votes.save(f"{path}/votes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordVotes:
        """Load a saved model from ``path``."""
        return cls(Lookup.load(spark, f"{path}/votes"))
