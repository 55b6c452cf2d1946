"""Frequency-ranked word ids, padded id sequences, and embedding matrices indexed by word id."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from listingflow.functions.tokens import pad_left
from listingflow.operators.ordering import POSITION, rank_rows


@dataclass(frozen=True)
class WordIndex:
    """A corpus vocabulary with each word's word_id, word_count and doc_count. Id 0 is reserved for padding."""

    words: DataFrame
    size: int

    @classmethod
    def fit(
        cls, docs: DataFrame, words_col: str, order_cols: Sequence[str]
    ) -> WordIndex:
        """Assign ids from 1 by descending word count, breaking ties by first occurrence.

        ``order_cols`` must uniquely identify and order the documents. The vocabulary stays
        distributed throughout, so it needs no size limit.
        """
        *leading_order_cols, last_order_col = order_cols
        # Emit each word once per occurrence (flag 0) and once per document (flag 1).
        flagged_docs = docs.select(
            *order_cols,
            posexplode(array(words_col, array_distinct(words_col))).alias(
                "flag", "words"
            ),
        )
        tokens = flagged_docs.select(
            *order_cols, "flag", posexplode("words").alias("at", "word")
        )
        doc_no = when(col("flag") == 1, col(last_order_col))
        # A min over numeric columns allows hash aggregation, whereas a min over structs would sort all tokens.
        partial_counts = tokens.groupBy("word", *leading_order_cols).agg(
            F.sum(1 - col("flag")).alias("word_count"),
            F.sum("flag").alias("doc_count"),
            F.min(doc_no).alias("first_doc"),
            min_by("at", doc_no).alias("at"),
        )
        counts = partial_counts.groupBy("word").agg(
            F.sum("word_count").alias("word_count"),
            F.sum("doc_count").alias("doc_count"),
            F.min(struct(*leading_order_cols, "first_doc", "at")).alias("first_seen"),
        )
        ranking = rank_rows(counts, desc("word_count"), "first_seen")
        word_id = (col(POSITION) + 1).cast("int").alias("word_id")
        return cls(
            ranking.rows.select("word", word_id, "word_count", "doc_count"),
            ranking.count,
        )

    def commonest(self, id_limit: int) -> DataFrame:
        """Return word and word_id for the most frequent words, those with an id below ``id_limit``."""
        return self.words.filter(col("word_id") < id_limit).select("word", "word_id")

    def ids(self, words_col: str, id_limit: int) -> Column:
        """Map an array column of words to ids, preserving order and dropping words with no id below ``id_limit``.

        The vocabulary below ``id_limit`` is broadcast, so the documents are neither exploded nor shuffled.
        """
        vocabulary = (
            self.commonest(id_limit)
            .toArrow()
            .sort_by("word_id")["word"]
            .combine_chunks()
        )
        broadcast_vocabulary = self.words.sparkSession.sparkContext.broadcast(
            vocabulary
        )

        @arrow_udf("array<int>")
        def known_ids(token_lists: pa.Array) -> pa.Array:
            word_indices = pc.index_in(
                pc.list_flatten(token_lists), broadcast_vocabulary.value
            )
            counts = np.bincount(
                pc.list_parent_indices(token_lists).filter(word_indices.is_valid()),
                minlength=len(token_lists),
            )
            return pa.ListArray.from_arrays(
                np.append(0, counts.cumsum()), word_indices.drop_null().to_numpy() + 1
            )

        return known_ids(words_col)

    def sequences(
        self, docs: DataFrame, words_col: str, id_limit: int, length: int
    ) -> DataFrame:
        """Replace ``words_col`` with ``word_ids``: the last ``length`` ids below ``id_limit``, left-padded."""
        encoded = docs.withColumn("word_ids", self.ids(words_col, id_limit)).drop(
            words_col
        )
        return encoded.withColumn("word_ids", pad_left(col("word_ids"), length))

    def embedding_matrix(
        self, vectors: DataFrame, id_limit: int, dim: int, extra_rows: int = 2
    ) -> DataFrame:
        """Return one row per word_id from 0, with its embedding from ``vectors``, or zeros if none is ``found``.

        The matrix has min(``id_limit``, vocabulary size) + ``extra_rows`` rows.
        """
        ids = self.words.sparkSession.range(min(id_limit, self.size) + extra_rows)
        word_vectors = self.commonest(id_limit).join(
            vectors.select("word", "embedding"), "word", "left"
        )
        matrix = ids.select(col("id").cast("int").alias("word_id")).join(
            word_vectors, "word_id", "left"
        )
        embedding = coalesce("embedding", array_repeat(lit(0).cast("float"), dim))
        return matrix.select(
            "word_id",
            "word",
            isnotnull("embedding").alias("found"),
            embedding.alias("embedding"),
        )

    def name_rows(self, weights: DataFrame, word_id_col: str) -> DataFrame:
        """Add the word to each row of a table keyed by word id, dropping unmatched rows."""
        return self.words.select("word", "word_id").join(
            weights.withColumnRenamed(word_id_col, "word_id"), "word_id"
        )

    def save(self, path: str) -> None:
        """Save the index under ``path``."""
        self.words.write.parquet(f"{path}/words")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordIndex:
        """Load a saved index."""
        words = spark.read.parquet(f"{path}/words")
        return cls(words, words.count())
