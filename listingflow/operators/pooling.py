"""Element-wise mean and max pooling of a document's word vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, explode, pmod, size, xxhash64
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from listingflow.arrays import to_lists, to_matrix
from listingflow.operators.joins import Lookup
from listingflow.runtime import core_count, materialize

POOLING_METHODS = ("mean", "max")

# Approximate number of word vectors gathered per chunk, regardless of document length.
_WORDS_AT_ONCE = 1 << 13
# Approximate cap on the vector elements per group of documents or tokens, even if all tokens are distinct.
_NUMBERS_PER_GROUP = 32_000_000


def pool_vectors(
    docs: DataFrame,
    tokens: str,
    vectors: DataFrame,
    pools: Sequence[str] = ("mean",),
    output: str = "pooled",
) -> DataFrame:
    """Replace ``tokens`` with a ``known_words`` count and the concatenated pooled vectors of those words.

    ``vectors`` has two columns: a unique token and its vector. Repeated tokens count each time, and the
    output is null if all tokens are out of vocabulary. The other columns of ``docs`` must form a unique key.

    A small vector table is broadcast as a matrix, which avoids copying a vector per token.
    A large one is joined so that each group of documents gets one copy of the vectors it needs.
    """
    if not pools or not set(pools) <= set(POOLING_METHODS):
        raise ValueError(f"pools must be among {POOLING_METHODS}, not {pools}")
    table = Lookup.of_stored(vectors.toDF("_token", "_vector"))
    pool_fn = _pool_by_matrix if table.is_small else _pool_by_join
    return pool_fn(docs, tokens, table, pools).withColumnRenamed("_pooled", output)


def _segment_sums_and_maxima(
    matrix: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and max of ``matrix[words]`` per segment of length ``counts``, batching equal-length segments."""
    shape = (len(counts), matrix.shape[1])
    starts = counts.cumsum() - counts
    sums = np.zeros(shape)
    maxima = np.full(shape, -np.inf)
    for length in np.unique(counts):
        segments = np.flatnonzero(counts == length)
        chunk_size = max(1, _WORDS_AT_ONCE // len(segments))
        for offset in range(0, length, chunk_size):
            vectors = matrix[
                words[
                    starts[segments]
                    + np.arange(offset, min(offset + chunk_size, length))[:, None]
                ]
            ]
            sums[segments] += vectors.sum(axis=0, dtype=np.float64)
            maxima[segments] = np.maximum(maxima[segments], vectors.max(axis=0))
    return sums, maxima


def _pooled(
    token_lists: pa.Array, words: pa.Array, matrix: np.ndarray, pools: Sequence[str]
) -> dict[str, pa.Array]:
    word_indices = pc.index_in(pc.list_flatten(token_lists), value_set=words)
    doc_indices = pc.list_parent_indices(token_lists).filter(word_indices.is_valid())
    counts = np.bincount(doc_indices.to_numpy(), minlength=len(token_lists))
    sums, maxima = _segment_sums_and_maxima(
        matrix, word_indices.drop_null().to_numpy(), counts
    )
    pooled = [
        sums / counts.clip(1)[:, None] if method == "mean" else maxima
        for method in pools
    ]
    return {
        "known_words": pa.array(counts, pa.int32()),
        "_pooled": to_lists(np.hstack(pooled), missing=counts == 0),
    }


def _to_vocabulary_and_matrix(vectors: pa.Table) -> tuple[pa.Array, np.ndarray]:
    dim = len(vectors["_vector"][0]) if len(vectors) else 0
    return vectors["_token"].combine_chunks(), to_matrix(vectors["_vector"], dim)


def _pool_by_matrix(
    docs: DataFrame, tokens: str, table: Lookup, pools: Sequence[str]
) -> DataFrame:
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(
        _to_vocabulary_and_matrix(table.rows.toArrow())
    )

    @arrow_udf("known_words int, _pooled array<double>")
    def pool(token_lists: pa.Array) -> pa.Array:
        return pa.record_batch(
            _pooled(token_lists, *broadcast_vectors.value, pools)
        ).to_struct_array()

    return docs.withColumn(tokens, pool(tokens)).select("*", f"{tokens}.*").drop(tokens)


def _choose_group_count(docs: DataFrame, numbers: Column) -> int:
    total_elements = docs.agg(F.sum(numbers)).first()[0] or 0
    return max(
        core_count(docs.sparkSession), math.ceil(total_elements / _NUMBERS_PER_GROUP)
    )


def _pool_by_join(
    docs: DataFrame, tokens: str, table: Lookup, pools: Sequence[str]
) -> DataFrame:
    key_schema = docs.drop(tokens).schema
    docs = materialize(docs)
    [dim] = table.rows.select(size("_vector")).first() or [0]
    num_groups = _choose_group_count(docs, array_size(tokens).cast("long") * dim)
    group_id = pmod(xxhash64(*key_schema.names), num_groups)
    group_tokens = docs.select(
        group_id.alias("_needed_by"), explode(tokens).alias("_token")
    ).distinct()
    # Each token appears at most once per group, so the join has no hot keys.
    group_vectors = group_tokens.join(table.rows.hint("merge"), "_token").select(
        "_needed_by", "_token", "_vector"
    )

    def pool_group(group_docs: pa.Table, vectors: pa.Table) -> pa.Table:
        pooled = _pooled(
            group_docs[tokens].combine_chunks(),
            *_to_vocabulary_and_matrix(vectors),
            pools,
        )
        return pa.table({name: group_docs[name] for name in key_schema.names} | pooled)

    grouped_docs = (
        docs.select(group_id.alias("_group"), "*")
        .repartition(num_groups, "_group")
        .groupBy("_group")
    )
    schema = StructType(
        [StructField(field.name, field.dataType) for field in key_schema]
    )
    schema = schema.add("known_words", IntegerType()).add(
        "_pooled", ArrayType(DoubleType())
    )
    return grouped_docs.cogroup(
        group_vectors.repartition(num_groups, "_needed_by").groupBy("_needed_by")
    ).applyInArrow(pool_group, schema)


def _sum_by_token(
    tokens: pa.Array, matrix: np.ndarray, rows: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct tokens and each one's sum of matrix rows; ``rows[i]`` is the row index for ``tokens[i]``."""
    encoded = tokens.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return (
        encoded.dictionary,
        _segment_sums_and_maxima(
            matrix, rows[codes.argsort(kind="stable")], np.bincount(codes)
        )[0],
    )


def mean_per_token(docs: DataFrame, tokens: str, vector: str) -> DataFrame:
    """Return each ``token`` with the ``mean`` of ``vector`` over the documents that contain it.

    ``docs`` should be cheap to scan. Tasks shuffle one partial sum per token and batch, never a vector per occurrence.
    """
    docs = docs.select(tokens, vector)
    num_groups = _choose_group_count(
        docs, array_size(tokens).cast("long") * array_size(vector)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for token_lists, vectors in (batch.columns for batch in batches):
            # Append a column of ones so that the last element of each sum is its document count.
            matrix = np.pad(
                to_matrix(vectors, len(vectors[0])), [(0, 0), (0, 1)], constant_values=1
            )
            distinct_tokens, sums = _sum_by_token(
                token_lists.flatten(),
                matrix,
                pc.list_parent_indices(token_lists).to_numpy(),
            )
            yield pa.record_batch(
                {
                    "token": distinct_tokens,
                    "sums": pa.array(map(np.ndarray.tobytes, sums), pa.binary()),
                }
            )

    def compute_means(partial_sums: pa.Table) -> pa.Table:
        matrix = np.frombuffer(b"".join(partial_sums["sums"].to_pylist())).reshape(
            len(partial_sums), -1
        )
        distinct_tokens, sums = _sum_by_token(
            partial_sums["token"].combine_chunks(), matrix, np.arange(len(partial_sums))
        )
        return pa.table(
            {
                "token": distinct_tokens,
                "mean": to_lists((sums[:, :-1] / sums[:, -1:]).astype(np.float32)),
            }
        )

    partial_sums = docs.mapInArrow(compute_partial_sums, "token string, sums binary")
    partitioned = partial_sums.select(
        pmod(xxhash64("token"), 4 * num_groups).alias("_group"), "*"
    ).repartition(num_groups, "_group")
    return partitioned.groupBy("_group").applyInArrow(
        compute_means, "token string, mean array<float>"
    )
