"""Exact token counting, with a fast path that skips encoding for words known to be a single token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from listingflow.llm.blocks import (
    BlockFunction,
    lengths_to_offsets,
    count_true,
    map_blocks,
    row_sums,
    to_struct_array,
)
from listingflow.llm.documents import select_texts
from listingflow.llm.tokenizing import CachedEncoder, Tokenizer, TokenizerFile

_BLOCK_BYTES = 4 << 20


def single_token_strings(tokenizer: Tokenizer) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token on their own.

    Vocabulary membership is not enough: the merge rules may produce different tokens, and control or byte pieces
    are split up when they appear as literal text. Each string is therefore verified by encoding it once.
    """
    strings = pa.array(sorted(set(tokenizer.vocabulary_strings())), pa.string())
    return strings.filter(pc.equal(tokenizer.encode(strings).value_lengths(), 1))


def count_tokens(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole`` (the number of tokens that needed no merging).

    Counts match the tokenizer library's for the full text, excluding BOS, EOS and padding tokens. Null or empty
    texts have zero tokens. Duplicate rows and rows with a null id are each counted. No shuffle is required.
    """
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    single_tokens = single_token_strings(tokenizer_file.load())

    def make_block_counter() -> BlockFunction:
        tokenizer = tokenizer_file.load()
        encoder = CachedEncoder(tokenizer)

        def count_block(texts: pa.Array) -> pa.Array:
            pre_tokens, offsets = tokenizer.split(texts)
            needs_merging = pc.invert(pc.is_in(pre_tokens, single_tokens))
            ids, indices = encoder.merge(pre_tokens.filter(needs_merging))
            n_merged = count_true(needs_merging.to_numpy(zero_copy_only=False), offsets)
            n_whole = np.diff(offsets) - n_merged
            merged_token_counts = row_sums(
                ids.value_lengths().to_numpy()[indices], lengths_to_offsets(n_merged)
            )
            return to_struct_array(
                n_tokens=n_whole + merged_token_counts, n_whole=n_whole
            )

        return count_block

    counts = map_blocks(
        "text", "n_tokens long, n_whole long", make_block_counter, _BLOCK_BYTES
    )
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    return (
        select_texts(documents_df)
        .select("doc_id", n_bytes, counts.alias("counts"))
        .select("doc_id", "n_bytes", "counts.*")
    )
