"""Word n-gram vocabularies and TF-IDF vectors over one or more text fields.

Fitting is a single aggregation by term. The vocabulary is bounded by ``max_terms``, so transforming needs no shuffle.
N-grams are built in Arrow batches, because Spark interprets array lambdas element by element.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_prepend,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    log,
    row_number,
    sort_array,
    spark_partition_id,
)

from listingflow.arrays import run_start_indices
from listingflow.functions.vectors import sparse_entries, vector_metadata
from listingflow.operators.combine import union_tables
from listingflow.runtime import core_count, materialize
from listingflow.sources.files import read_json, write_json

# Every task sends its top max_terms to a single final task, so the number of tasks must be capped.
_MAX_TOP_K_TASKS = 512
# Documents per counting task, before dividing by the number of n-gram lengths. A task holds all its distinct terms.
_DOCUMENTS_PER_COUNT = 400_000
# Approximate number of tokens expanded into n-grams per chunk.
_TOKENS_AT_ONCE = 250_000


@dataclass(frozen=True)
class TextField:
    """A token column and its vocabulary settings.

    A term must occur in at least ``min_docs`` documents and in at most ``max_doc_share`` of them. Of those
    terms, the ``max_terms`` most frequent are kept, with ties broken by code-point order.
    """

    name: str
    max_terms: int
    shortest: int = 1
    longest: int = 3
    min_docs: int = 5
    max_doc_share: float = 0.9

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.longest:
            raise ValueError(
                f"not a range of n-gram lengths: {self.shortest} to {self.longest}"
            )


def _iter_ngram_batches(
    token_lists: pa.Array, field: TextField
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the n-grams of each chunk of token lists, along with each n-gram's document index."""
    lengths = pc.list_value_length(token_lists).fill_null(0).to_numpy()
    bounds = [
        *run_start_indices((lengths.cumsum() - lengths) // _TOKENS_AT_ONCE).tolist(),
        len(token_lists),
    ]
    for start, end in pairwise(bounds):
        tokens, doc_indices = pc.list_flatten(token_lists[start:end]), np.arange(
            start, end
        ).repeat(lengths[start:end])
        ngrams, ngram_doc_indices = [], []
        for length in range(field.shortest, field.longest + 1):
            count = max(len(tokens) - length + 1, 0)
            shifted = (tokens[k : k + count] for k in range(length))
            joined = pc.binary_join_element_wise(*shifted, pa.scalar(" ", tokens.type))
            is_valid_ngram = (
                doc_indices[:count] == doc_indices[length - 1 :]
            ) & np.asarray(joined.is_valid())
            ngrams.append(joined.filter(is_valid_ngram))
            ngram_doc_indices.append(doc_indices[:count][is_valid_ngram])
        yield pa.concat_arrays(ngrams), np.concatenate(ngram_doc_indices)


def _count_doc_term_pairs(
    doc_indices: np.ndarray, term_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (document index, term index) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(doc_indices << 32 | term_indices, return_counts=True)
    return pairs >> 32, pairs & (1 << 32) - 1, counts


def _partial_term_counts(
    field: TextField, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ngrams, doc_indices in _iter_ngram_batches(batch.column(0), field):
            encoded = ngrams.dictionary_encode()
            codes = encoded.indices.to_numpy()
            counts = np.bincount(
                _count_doc_term_pairs(doc_indices, codes)[1]
            ), np.bincount(codes)
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["term", "doc_count", "total_count"]
            )


def _build_sparse_vectors(
    fields: Sequence[tuple], columns: Sequence[pa.Array], sublinear: bool, width: int
) -> pa.Array:
    """Build sparse MLlib vectors from one token column per field; ``fields`` holds (settings, terms, IDF) tuples."""
    entries, column_offset = [], 0
    for (field, terms, idf), token_lists in zip(fields, columns):
        for ngrams, doc_indices in _iter_ngram_batches(token_lists, field):
            vocab_indices = pc.index_in(ngrams, terms).fill_null(-1).to_numpy()
            rows, term_indices, counts = _count_doc_term_pairs(
                doc_indices[vocab_indices >= 0], vocab_indices[vocab_indices >= 0]
            )
            weights = (1 + np.log(counts) if sublinear else counts) * idf[term_indices]
            entries.append(
                (
                    rows,
                    column_offset + term_indices,
                    weights / np.sqrt(np.bincount(rows, weights**2))[rows],
                )
            )
        column_offset += len(terms)
    rows, feature_indices, weights = map(np.concatenate, zip(*entries))
    num_docs = len(columns[0])
    order = rows.argsort(kind="stable")
    offsets = np.append(0, np.bincount(rows, minlength=num_docs).cumsum())
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[order])
        for values in (feature_indices.astype(np.int32), weights)
    )
    struct_arrays = [
        pa.array(np.zeros(num_docs, np.int8)),
        pa.array(np.full(num_docs, width, np.int32)),
        *list_arrays,
    ]
    return pa.StructArray.from_arrays(
        struct_arrays, ["type", "size", "indices", "values"]
    )


def term_counts(docs: DataFrame, terms_col: str) -> DataFrame:
    """Return each ``term`` of an array column with its doc_count and total_count; ``docs`` may be a stream.

    In a sorted array, a term's first occurrence is the one that differs from the previous element, so
    document frequency is computed without grouping by document.
    """
    sorted_terms = docs.select(sort_array(terms_col).alias("term"))
    with_previous = sorted_terms.select(
        inline(arrays_zip("term", array_prepend("term", "").alias("previous")))
    )
    by_term = with_previous.filter(isnotnull("term")).groupBy("term")
    return by_term.agg(
        expr("count_if(term != previous)").alias("doc_count"),
        F.count("*").alias("total_count"),
    )


def _repartition_large_corpus(
    docs: DataFrame, field: TextField, num_docs: int
) -> DataFrame:
    """Repartition a large corpus, because an input split's n-grams are many times its size."""
    num_partitions = math.ceil(
        num_docs * (field.longest - field.shortest + 1) / _DOCUMENTS_PER_COUNT
    )
    if num_partitions <= core_count(docs.sparkSession):
        return docs
    # Salt with the source partition id so that duplicate texts do not all land in one partition.
    return docs.select(field.name, spark_partition_id().alias("_origin")).repartition(
        num_partitions, field.name, "_origin"
    )


def select_top_terms(docs: DataFrame, field: TextField, num_docs: int) -> DataFrame:
    """Select a field's vocabulary: term, term_index in code-point order, doc_count and total_count."""
    docs = _repartition_large_corpus(docs, field, num_docs).select(field.name)
    partial_counts = docs.mapInArrow(
        partial(_partial_term_counts, field),
        "term string, doc_count long, total_count long",
    )
    sums = (F.sum(name).alias(name) for name in ("doc_count", "total_count"))
    counts = partial_counts.filter("term != ''").groupBy("term").agg(*sums)
    eligible = counts.filter(
        col("doc_count").between(field.min_docs, field.max_doc_share * num_docs)
    )
    if (
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_TOP_K_TASKS
    ):
        eligible = eligible.repartition(_MAX_TOP_K_TASKS, "term")
    top_terms = eligible.orderBy(desc("total_count"), "term").limit(field.max_terms)
    # The unpartitioned window is safe: it covers at most max_terms rows.
    term_index = row_number().over(Window.orderBy("term")) - 1
    return top_terms.select(
        "term", term_index.alias("term_index"), "doc_count", "total_count"
    )


@dataclass(frozen=True)
class Tfidf:
    """A fitted vocabulary of (field, term, column_no, factor) that transforms documents into sparse vectors.

    Each field is L2-normalized separately, and the fields are concatenated into one vector.
    """

    fields: Sequence[TextField]
    vocabulary: DataFrame
    sublinear: bool = False

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        fields: Sequence[TextField],
        sublinear: bool = False,
        smooth: bool = True,
    ) -> Tfidf:
        """Select the vocabulary and compute each term's IDF factor, ln(N / df) + 1.

        ``smooth`` adds one to N and to df. ``sublinear`` scales term frequency to 1 + ln(count).
        """
        num_docs = docs.count()
        terms = union_tables(
            {field.name: select_top_terms(docs, field, num_docs) for field in fields},
            "field",
        )
        field_no = array_position(lit([field.name for field in fields]), col("field"))
        # The unpartitioned window is safe: it covers at most max_terms rows per field.
        column_no = row_number().over(Window.orderBy(field_no, "term")) - 1
        idf = log((num_docs + int(smooth)) / (col("doc_count") + int(smooth))) + 1
        vocabulary = terms.select(
            "field", "term", column_no.alias("column_no"), idf.alias("factor")
        )
        return cls(fields, materialize(vocabulary), sublinear)

    @cached_property
    def _terms(self) -> pa.Table:
        return self.vocabulary.toArrow().sort_by("column_no")

    @cached_property
    def _shared_terms(self) -> Broadcast[list[tuple[pa.Array, np.ndarray]]]:
        """A broadcast of each field's terms and IDF factors."""
        tables = (
            self._terms.filter(pc.field("field") == field.name) for field in self.fields
        )
        terms_and_idf = [
            (table["term"].combine_chunks(), table["factor"].to_numpy())
            for table in tables
        ]
        return self.vocabulary.sparkSession.sparkContext.broadcast(terms_and_idf)

    @property
    def term_count(self) -> int:
        """The number of terms in all fields."""
        return len(self._terms)

    @property
    def width(self) -> int:
        """The vector size. MLlib rejects vectors of size 0, so an empty vocabulary gets 1."""
        return max(self.term_count, 1)

    def transform(self, docs: DataFrame, output: str = "features") -> DataFrame:
        """Replace the token columns with one vector, which is all zeros if no term is in the vocabulary."""
        fields = self.fields
        broadcast_terms = self._shared_terms
        sublinear = self.sublinear
        width = self.width

        @arrow_udf(VectorUDT())
        def vectorize(*columns: pa.Array) -> pa.Array:
            return _build_sparse_vectors(
                [
                    (field, *vocab)
                    for field, vocab in zip(fields, broadcast_terms.value)
                ],
                columns,
                sublinear,
                width,
            )

        token_cols = [field.name for field in fields]
        return docs.select(
            *docs.drop(*token_cols).columns,
            vectorize(*token_cols).alias(output, metadata=vector_metadata(width)),
        )

    def entries(self, vectors: DataFrame, vector: str = "features") -> DataFrame:
        """Explode sparse vectors into one row per stored entry, with its field, term, column_no and weight."""
        passthrough_cols = vectors.drop(vector).columns
        exploded = vectors.select(*passthrough_cols, inline(sparse_entries(vector)))
        # The vocabulary is small enough to broadcast: at most max_terms rows per field.
        with_terms = exploded.join(broadcast(self.vocabulary), "column_no")
        return with_terms.select(
            *passthrough_cols, "field", "term", "column_no", "weight"
        )

    def save(self, path: str) -> None:
        """Save the vocabulary and its settings under ``path``."""
        self.vocabulary.write.parquet(f"{path}/terms")
        settings = {
            "fields": list(map(asdict, self.fields)),
            "sublinear": self.sublinear,
        }
        write_json(self.vocabulary.sparkSession, f"{path}/settings.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tfidf:
        """Load a saved vocabulary and its settings."""
        settings = read_json(spark, f"{path}/settings.json")
        fields = [TextField(**field) for field in settings["fields"]]
        return cls(fields, spark.read.parquet(f"{path}/terms"), settings["sublinear"])
