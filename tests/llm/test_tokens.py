"""Tests for token counts and token files, validated against the tokenizer libraries on unsplit text."""

import functools
import json
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from listingflow.llm import stream_vbyte
from listingflow.llm.blocks import lengths_to_offsets, map_blocks
from listingflow.llm.jobs import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    token_count_report,
    token_file_index,
)
from listingflow.llm.token_counts import count_tokens, single_token_strings
from listingflow.llm.token_files import read_token_files, write_token_files
from listingflow.llm.tokenizing import CachedEncoder, TokenizerFile, tokenizer_path
from tests.helpers import read_pandas
from tests.llm.corpora import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    prose,
    table,
)

UNSPLITTABLE_TOKENIZER = "word_bpe_49k.json"
TOKENIZERS = (ENCODING_TOKENIZER, COUNTING_TOKENIZER, UNSPLITTABLE_TOKENIZER)
EDGE_CASE_CHARS = [
    *" \n\t\r\x0b\x1c\x00.,!?'-_|<>▁×÷éßЖя҂ſÿ中😀1½",
    *"\x85\xa0 ᠎    　́",
]
EDGE_CASE_CHARS += [
    " ",
    "  ",
    "\n\n",
    "the",
    " the",
    "a",
    "s",
    "'ll",
    "'s",
    "Hello",
    "<|endoftext|>",
    "<s>",
    "...",
    "ā",
    "Ω",
]


@functools.cache
def library(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize("memory_bytes", [20_000, 1 << 24])
def test_splitting_and_caching_preserve_token_ids(name, memory_bytes):
    tokenizer_file = TokenizerFile.read(tokenizer_path(name))
    tokenizer = tokenizer_file.load()
    rng = random.Random(memory_bytes)
    encoder = CachedEncoder(tokenizer, memory_bytes)
    assert tokenizer_file.can_split == (name != UNSPLITTABLE_TOKENIZER)
    for batch_size in (1, 100, 100, 10_000, 100):
        texts = [
            "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(0, 12)))
            for _ in range(batch_size)
        ]
        pre_tokens, offsets = tokenizer.split(pa.array(texts))
        ids, indices = encoder.merge(pre_tokens)
        encoded = ids.take(indices).to_pylist()
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert sum(encoded[start:end], []) == library(name)(text), repr(text)


def test_single_token_strings_encode_to_one_token():
    tokenizer = TokenizerFile.read(tokenizer_path(ENCODING_TOKENIZER)).load()
    single_tokens = set(single_token_strings(tokenizer).to_pylist())
    assert " the" in single_tokens and single_tokens < set(
        tokenizer.vocabulary_strings()
    )
    assert all(
        len(library(ENCODING_TOKENIZER)(string)) == 1 for string in single_tokens
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_count_tokens_handles_edge_case_rows(spark, name):
    rows = [*make_edge_case_rows(), (1, "the cat sat on the mat")]
    counts_df = count_tokens(table(spark, rows), tokenizer_path(name))
    expected = [
        (row[0], len((row[1] or "").encode()), len(library(name)(row[1] or "")))
        for row in rows
    ]
    assert collect_sorted_tuples(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == sort_rows(expected)
    assert counts_df.where("doc_id = 1").first().n_whole == (
        0 if name == UNSPLITTABLE_TOKENIZER else 6
    )


def test_token_count_report_matches_reference(spark, data_dir):
    documents = read_pandas(data_dir, "documents")
    counts = map(len, library(COUNTING_TOKENIZER)(list(documents.text)))
    expected = [
        (doc_id, count, count > 4_096)
        for doc_id, count in zip(documents.doc_id, counts)
    ]
    assert collect_sorted_tuples(
        token_count_report(spark, data_dir), "doc_id", "n_tokens", "over_limit"
    ) == sort_rows(expected)


def test_stream_vbyte_matches_known_layout_and_rejects_truncated_data():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([0, 5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])] and data.to_pylist() == [
        bytes([*range(1, 12), 0, 0, 0])
    ]
    with pytest.raises(ValueError, match="control bytes"):
        stream_vbyte.decode(control, pa.array([b"cut off"]), np.array([5]))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**32 - 1) | st.integers(250, 260), max_size=9),
        max_size=6,
    )
)
def test_stream_vbyte_round_trip(rows):
    values = np.array(sum(rows, []), np.uint32)
    counts = np.array(list(map(len, rows)), np.int64)
    control, data = stream_vbyte.encode(values, lengths_to_offsets(counts))
    assert stream_vbyte.decode(control, data, counts).tolist() == values.tolist()
    assert stream_vbyte.decode(control[1:], data[1:], counts[1:]).tolist() == sum(
        rows[1:], []
    )


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path, end_id):
    rows = [
        *make_edge_case_rows(),
        *((k * 37 % 101 - 20, prose(k)) for k in range(101)),
    ]
    path = tokenizer_path(ENCODING_TOKENIZER)
    write_token_files(
        table(spark, rows), str(tmp_path), path, end_id, shard_tokens=2_000
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (row[0], [*library(ENCODING_TOKENIZER)(row[1] or ""), end_id]) for row in rows
    ]
    assert sort_rows((row.doc_id, row.ids) for row in stored) == sort_rows(expected)
    assert [row.start for row in stored] == lengths_to_offsets(
        [len(row.ids) for row in stored]
    )[:-1].tolist()

    shard_doc_ids = [
        pq.read_table(shard)["doc_id"].to_pylist()
        for shard in sorted((tmp_path / "shards").glob("*.parquet"))
    ]
    sorted_doc_ids = [*sorted(row[0] for row in rows if row[0] is not None), None, None]
    assert (
        len(shard_doc_ids) > 8
        and sum(shard_doc_ids, []) == [row.doc_id for row in stored] == sorted_doc_ids
    )
    frequencies = np.bincount([token for row in stored for token in row.ids])
    assert (
        np.diff(
            frequencies[
                json.loads((tmp_path / "manifest.json").read_text())["ids_by_rank"]
            ]
        )
        <= 0
    ).all()
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, rows), str(tmp_path), path)


def test_empty_tables(spark, tmp_path):
    assert (
        count_tokens(table(spark, []), tokenizer_path(COUNTING_TOKENIZER)).collect()
        == []
    )
    write_token_files(
        table(spark, []), str(tmp_path), tokenizer_path(ENCODING_TOKENIZER)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_file_index_matches_reference(spark, tiny_dir):
    expected, start = [], 0
    for document in (
        read_pandas(tiny_dir, "documents").sort_values("doc_id").itertuples()
    ):
        ids = np.array([*library(ENCODING_TOKENIZER)(document.text), 0], "<u4")
        expected.append((document.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_tuples(
        token_file_index(spark, tiny_dir), "doc_id", "start", "n_tokens", "ids_crc32"
    ) == sort_rows(expected)


def test_map_blocks_deduplicates_inputs_within_batch(spark):
    def init_task():
        return lambda texts: pa.array(
            [f"{text} of {len(texts)}" for text in texts.to_pylist()]
        )

    texts_df = spark.createDataFrame(
        [(text,) for text in ("a", "a", "", "b", "a", "")], "text string"
    ).coalesce(1)
    actual = texts_df.select(
        "text", map_blocks("text", "string", init_task, has_copies=True)
    ).collect()
    assert len(actual) == 6 and all(result == f"{text} of 3" for text, result in actual)


def test_cache_eviction_keeps_recent_words_within_memory_limit(monkeypatch):
    tokenizer = TokenizerFile.read(tokenizer_path(ENCODING_TOKENIZER)).load()
    encoder = CachedEncoder(tokenizer, 20_000)
    for block in range(30):
        words = pa.array([f" {block}w{k}" for k in range(100)])
        expected = encoder.merge(words)[0]
    monkeypatch.setattr(
        tokenizer, "encode", lambda _: pytest.fail("the latest words were merged again")
    )
    assert encoder.merge(words)[0] == expected
    assert encoder._known.nbytes + encoder._known_ids.nbytes <= 20_000
