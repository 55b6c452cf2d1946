"""Test suffix-array decontamination against a sliding-window reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listingflow.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from listingflow.llm.jobs import contamination_report
from listingflow.llm.suffix_array import longest_matches, build_suffix_array
from tests.helpers import read_pandas
from tests.llm.corpora import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    prose,
    table,
)


def words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_decontaminate(documents, items, window_size=13):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - window_size, 0) + 1 if tokens else 0):
            ngram_index[tokens[start : start + window_size]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text in documents:
        tokens = words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= ngram_index[tokens[start : start + length]]
        yield doc_id, len(tokens), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(tokens)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffixes_are_sorted_up_to_next_sentinel(symbols):
    symbols = [*symbols, 0]
    suffix_array = build_suffix_array(np.array(symbols)).tolist()
    suffixes = [symbols[start : symbols.index(0, start)] for start in suffix_array]
    assert sorted(suffix_array) == np.flatnonzero(
        symbols
    ).tolist() and suffixes == sorted(suffixes)


@settings(deadline=None, max_examples=500)
@given(*[st.lists(st.sampled_from([1, 1, 1, 2, 2, 3, 0]), max_size=40)] * 2)
def test_longest_matches_agree_with_brute_force(text, patterns):
    text, patterns = [*text, 0], [*patterns, 0]

    def common_prefix_length(position, pattern_offset):
        return next(
            k
            for k, (a, b) in enumerate(zip(text[position:], patterns[pattern_offset:]))
            if a != b or not a
        )

    matches = sorted(zip(*longest_matches(np.array(text), np.array(patterns))))
    assert [position for position, _, _ in matches] == np.flatnonzero(text).tolist()
    for position, length, pattern_offset in matches:
        assert length == max(
            common_prefix_length(position, offset) for offset in range(len(patterns))
        )
        assert not length or common_prefix_length(position, pattern_offset) == length


@pytest.mark.parametrize(
    "search",
    [
        ContaminationConfig(window=5),
        ContaminationConfig(window=5, shard_bytes=300, benchmark_block_bytes=700),
    ],
)
def test_contamination_matches_reference_regardless_of_sharding(spark, search):
    rng = random.Random(3)

    def make_text(max_words):
        return " ".join(
            rng.choices(
                ["a", "B", "b,", "é", "É", "c-", "7"], k=rng.randint(3, max_words)
            )
        )

    items = [
        *((k, make_text(9)) for k in range(8, 22)),
        (9, "b b b b b b"),
        (30, None),
        (31, "?!"),
        (None, "Two words"),
    ]
    items += [(32, "spam " * 40)] * 2
    rows = [*((k, make_text(90)) for k in range(200)), *make_edge_case_rows()]
    result_df = find_contamination(table(spark, rows), benchmark(spark, items), search)
    expected = reference_decontaminate(
        {(row[0], row[1] or "") for row in rows}, items, 5
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_hit", "items", "contaminated"
    ) == sort_rows(expected)


def test_reports_longest_matches_with_offsets(spark):
    item_words = words(prose("item", 60))
    rows = [
        (
            1,
            " ".join(
                ["zz"] * 7 + list(item_words[10:45]) + ["zz"] + list(item_words[:12])
            ),
        ),
        (2, " ".join(item_words[:7])),
    ]
    rows += [(3, " ".join(item_words[7:14]))]
    result_rows = (
        find_contamination(
            table(spark, rows, 1), benchmark(spark, [(5, " ".join(item_words))])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.matches)) for row in result_rows] == [
        [(7, 42, "5", 10)],
        [],
        [],
    ]


def test_long_and_repetitive_items_match_in_full(spark):
    size = 100_000
    long_text = " ".join(f"w{k}" for k in range(size))
    rows = [(1, f"zz {long_text}"), (2, "la " * (size + 1)), (3, "hm " * size)]
    items = [(7, long_text), (8, "la " * size), (9, "hm"), (9, "hm")]
    result_df = find_contamination(
        table(spark, rows),
        benchmark(spark, items),
        ContaminationConfig(benchmark_block_bytes=1),
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [(row.n_hit, row["items"]) for row in rows] == [
        (size, ["7"]),
        (size + 1, ["8"]),
        (size, ["9"]),
    ]
    assert [list(map(tuple, row.matches)) for row in rows] == [
        [(1, size + 1, "7", 0)],
        [(0, size, "8", 0), (1, size + 1, "8", 0)],
        [(k, k + 1, "9", 0) for k in range(size)],
    ]


def test_shared_prompt_reports_all_matching_items(spark):
    prompt = [f"w{k}" for k in range(400)]
    items = [(k, " ".join([*prompt, f"question{k}"])) for k in range(500)]
    rows = [(k, " ".join(prompt[k % 3 :])) for k in range(1_000)]
    result_df = find_contamination(table(spark, rows), benchmark(spark, items))
    assert collect_sorted_tuples(
        result_df.groupBy("n_hit", "items").count(), "n_hit", "items", "count"
    ) == [
        (n_hit, sorted(map(str, range(500))), count)
        for n_hit, count in ((398, 333), (399, 333), (400, 334))
    ]


def test_drops_only_documents_at_or_above_threshold(spark, at_any_size):
    passage = " ".join(words(prose("leak", 13)))
    rows = [
        (1, passage + " zz" * 247),
        (2, passage + " zz" * 248),
        (None, passage),
        (3, passage),
        (3, passage),
    ]
    documents_df = table(spark, rows + make_edge_case_rows())
    clean_df = drop_contaminated(documents_df, benchmark(spark, [(0, passage)]))
    assert clean_df.columns == documents_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text", "document") == sort_rows(
        (*r[:2], "document") for r in [rows[1], *make_edge_case_rows()]
    )


def test_empty_tables(spark):
    assert (
        find_contamination(table(spark, []), benchmark(spark, [(1, "a b")])).collect()
        == []
    )
    assert collect_sorted_tuples(
        find_contamination(table(spark, [(1, "a b")]), benchmark(spark, [])),
        "n_words",
        "n_hit",
    ) == [(2, 0)]


def test_contamination_report_matches_reference(spark, data_dir):
    documents, items = (
        read_pandas(data_dir, name) for name in ("documents", "benchmark")
    )
    expected = [
        (
            *doc_stats,
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            contaminated,
        )
        for *doc_stats, matched_ids, contaminated in reference_decontaminate(
            zip(documents.doc_id, documents.text), zip(items.item_id, items.text)
        )
    ]
    report_df = contamination_report(spark, data_dir)
    assert any(row[-1] for row in expected) and collect_sorted_tuples(
        report_df, *report_df.columns[:6]
    ) == sort_rows(expected)
