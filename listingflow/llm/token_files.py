"""Read and write compact token id files for use in a training loop.

Ids are remapped to their frequency rank in the corpus, so that the 256 most frequent take one byte, and the ranks
are encoded with Stream VByte. The output folder contains:

``shards/``
    Parquet files in ascending ``doc_id`` order. Each row has a document's ``control`` and ``data`` bytes, its
    ``n_tokens``, and its ``shard`` and ``offset`` (the number of preceding tokens in that shard). Parquet keeps the
    two streams in separate column chunks and lets Spark commit them safely on any file system.
``manifest.json``
    The rank-to-token-id mapping and the token count of each shard. It is written last, so a folder without it
    is incomplete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from listingflow.llm import stream_vbyte
from listingflow.llm.blocks import (
    BlockFunction,
    as_bytes,
    lengths_to_offsets,
    from_bytes,
    to_list_array,
    map_blocks,
    chunk_slices,
)
from listingflow.llm.documents import select_texts
from listingflow.llm.tokenizing import CachedEncoder, TokenizerFile
from listingflow.runtime import core_count, new_scratch_path, shared_value
from listingflow.sources.files import read_json, require_empty, write_json

FORMAT = "ranked-stream-vbyte-1"

_SHARD_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, control binary, data binary"
)
_TEXT_BLOCK_BYTES = 4 << 20
_TOKENS_PER_BLOCK = 1 << 17


def _encode_texts(
    merger: CachedEncoder, end_id: int, id_type: np.dtype, texts: pa.Array
) -> pa.Array:
    pre_tokens, pre_token_offsets = merger.tokenizer.split(texts)
    distinct_encodings, indices = merger.merge(pre_tokens)
    encodings = distinct_encodings.take(indices)
    offsets = encodings.offsets.to_numpy()[pre_token_offsets]
    ids = np.insert(encodings.values.to_numpy().astype(id_type), offsets[1:], end_id)
    return from_bytes(
        ids, (offsets + np.arange(len(offsets))) * id_type.itemsize, pa.binary()
    )


def _tokenize(
    documents_df: DataFrame,
    tokenizer_file: TokenizerFile,
    end_id: int,
    id_type: np.dtype,
) -> DataFrame:
    """Materialize ``doc_id`` and fixed-width ``ids`` to shared scratch storage, so that texts are tokenized only once."""
    spark = documents_df.sparkSession
    path = new_scratch_path(spark, "token-ids")
    with shared_value(spark.sparkContext, tokenizer_file) as broadcast_file:

        def make_block_encoder() -> BlockFunction:
            return partial(_encode_texts, broadcast_file.value.merger, end_id, id_type)

        ids = map_blocks(
            "text", "binary", make_block_encoder, _TEXT_BLOCK_BYTES, has_copies=True
        )
        tokenized_df = select_texts(documents_df).select("doc_id", ids.alias("ids"))
        tokenized_df.write.parquet(path, compression="zstd")
    return spark.read.schema(tokenized_df.schema).parquet(path)


def _count_token_ids(
    tokenized_df: DataFrame, id_count: int, id_type: np.dtype
) -> np.ndarray:
    """Return the frequency of each token id. Counts are pre-aggregated per partition and bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_count, np.int64)
        for batch in batches:
            ids = as_bytes(batch["ids"])[0].view(id_type)
            for start in range(0, len(ids), _TOKENS_PER_BLOCK):
                counts += np.bincount(
                    ids[start : start + _TOKENS_PER_BLOCK], minlength=id_count
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = np.zeros(id_count, np.int64)
    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    for token_id, total in partial_counts_df.groupBy("id").sum("count").collect():
        totals[token_id] = total
    return totals


def _encode_shards(
    tokenized_df: DataFrame, ids_by_rank: np.ndarray, id_type: np.dtype, n_shards: int
) -> DataFrame:
    ranks_by_id = np.argsort(ids_by_rank).astype(np.uint32)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in batches:
            for chunk in chunk_slices(
                as_bytes(batch["ids"])[1], _TOKENS_PER_BLOCK * id_type.itemsize
            ):
                rows = batch[chunk]
                content, byte_offsets = as_bytes(rows["ids"])
                offsets = byte_offsets // id_type.itemsize
                control, data = stream_vbyte.encode(
                    ranks_by_id.take(content.view(id_type)), offsets
                )
                index_columns = {
                    "doc_id": rows["doc_id"],
                    "shard": rows["shard"],
                    "offset": shard_offset + offsets[:-1],
                }
                yield pa.record_batch(
                    {
                        **index_columns,
                        "n_tokens": np.diff(offsets),
                        "control": control,
                        "data": data,
                    }
                )
                shard_offset += offsets[-1]

    sort_keys = [col("doc_id").asc_nulls_last(), col("digest")]
    partitioned_df = tokenized_df.withColumn(
        "digest", xxhash64("ids")
    ).repartitionByRange(n_shards, *sort_keys)
    sharded_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
        "doc_id", "ids", spark_partition_id().alias("shard")
    )
    return sharded_df.mapInArrow(encode_partition, _SHARD_SCHEMA)


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_tokens: int = 1 << 24,
) -> None:
    """Tokenize each row without special tokens, append ``end_id``, and write shards of about ``shard_tokens`` tokens.

    A null or empty text is encoded as just ``end_id``. Duplicate rows are kept, since a data mix upsamples documents
    on purpose. Rows with a null id sort last, and ties on id are broken by a hash of the tokens.
    Raises ``FileExistsError`` unless the folder is new or empty.
    """
    spark = documents_df.sparkSession
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    require_empty(spark, folder)
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    id_count = max(tokenizer_file.load().id_count, end_id + 1)
    id_type = np.dtype("<u2" if id_count <= 1 << 16 else "<u4")

    tokenized_df = _tokenize(documents_df, tokenizer_file, end_id, id_type)
    counts = _count_token_ids(tokenized_df, id_count, id_type)
    ids_by_rank = np.argsort(-counts, kind="stable")
    n_shards = max(core_count(spark), math.ceil(counts.sum() / shard_tokens))
    _encode_shards(tokenized_df, ids_by_rank, id_type, n_shards).write.parquet(
        f"{folder}/shards", compression="zstd"
    )

    tokens_by_shard = dict(
        _read_shards(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "shard_tokens": [
            tokens_by_shard.get(shard, 0)
            for shard in range(max(tokens_by_shard, default=-1) + 1)
        ],
        "ids_by_rank": ids_by_rank[: np.count_nonzero(counts)].tolist(),
    }
    write_json(spark, f"{folder}/manifest.json", manifest)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an integer array or, if ``packed`` is set, a binary column of little-endian unsigned 32-bit integers.
    """
    manifest = read_json(spark, f"{folder}/manifest.json")
    if manifest["format"] != FORMAT:
        raise ValueError(f"{folder} holds {manifest['format']}, not {FORMAT}")
    ids_by_rank = np.array(manifest["ids_by_rank"], "<i4")
    shard_starts = lengths_to_offsets(np.array(manifest["shard_tokens"], np.int64))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(
                lengths_to_offsets(batch["n_tokens"].to_numpy()), _TOKENS_PER_BLOCK
            ):
                rows = batch[chunk]
                counts = rows["n_tokens"].to_numpy()
                ids = ids_by_rank.take(
                    stream_vbyte.decode(rows["control"], rows["data"], counts)
                )
                offsets = lengths_to_offsets(counts)
                columns = {
                    "doc_id": rows["doc_id"],
                    "start": shard_starts[rows["shard"].to_numpy()]
                    + rows["offset"].to_numpy(),
                    "n_tokens": counts,
                    "ids": (
                        from_bytes(ids, 4 * offsets, pa.binary())
                        if packed
                        else to_list_array(ids, offsets)
                    ),
                }
                yield pa.record_batch(columns)

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return _read_shards(spark, folder).mapInArrow(decode_partition, schema)
