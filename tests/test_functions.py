"""Tests for column expressions against hand-computed values and plain Python equivalents."""

import statistics
import string
from collections import Counter

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from listingflow.features import wording
from listingflow.functions import numeric, paths, text, tokens
from listingflow.functions.vectors import array_literal, sparse_entries, sparse_vector
from listingflow.operators.joins import Lookup
from tests.awkward_tables import EDGE_CASE_TEXTS

NON_NULL_TEXTS = [t for t in EDGE_CASE_TEXTS if t is not None]


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(col("x"))).collect()]


def test_text_features_match_hand_computed_values(spark):
    ads = [
        ("Ёлка,ТОРГ./\nторг и 25✔", "t", "a", None, "c"),
        (None, None, None, None, None),
    ]
    ads = spark.createDataFrame(
        ads,
        "description string, title string, param_1 string, param_2 string, param_3 string",
    )
    features = (
        wording.length_features()
        | wording.character_features()
        | wording.decorative_symbol_features()
    )
    text_df = wording.with_stop_word_count(
        wording.with_clean_texts(ads), Lookup.of(spark.createDataFrame([("и",)]))
    )
    example_row, null_row = text_df.withColumns(
        features | wording.word_usage_features()
    ).collect()
    expected = {
        "clean_params": "a  c",
        "len_description": 23,
        "words_description": 5,
        "digit_count_description": 2,
        "punctuation_count_description": 2,
        "symbols_count_description": 2,
        "uppercase_symbol_count_description": 4,
        "symbol7_count": 23,
        "symbol10_count": 1,
        "max_repeats_description": 1,
        "upper_case_word_count": 1,
        "stopword_count": 1,
    }
    assert {name: example_row[name] for name in expected} == expected
    assert (
        null_row.len_description,
        null_row.title_to_params_length,
        null_row.average_params_word_length,
    ) == (3, None, 0)


def test_word_counts_match_plain_python(spark):
    assert evaluate_expression(spark, text.split_on_space, NON_NULL_TEXTS) == [
        t.split() for t in NON_NULL_TEXTS
    ]
    assert evaluate_expression(spark, text.strip, NON_NULL_TEXTS) == [
        t.strip() for t in NON_NULL_TEXTS
    ]
    assert evaluate_expression(spark, text.count_upper_case_words, NON_NULL_TEXTS) == [
        sum(map(str.isupper, t.split())) for t in NON_NULL_TEXTS
    ]
    max_frequencies = evaluate_expression(
        spark, lambda x: text.max_word_frequency(text.split_on_space(x)), NON_NULL_TEXTS
    )
    assert max_frequencies == [
        max(Counter(t.split()).values(), default=0) for t in NON_NULL_TEXTS
    ]


def test_word_sequence_splits_only_at_ascii_separators(spark):
    texts = [*NON_NULL_TEXTS, "a".join(map(chr, range(1, 200)))]
    separator_map = dict.fromkeys(
        map(ord, "\t\n" + string.punctuation.replace("'", "")), " "
    )
    expected = [
        [word for word in t.lower().translate(separator_map).split(" ") if word]
        for t in texts
    ]
    assert evaluate_expression(spark, tokens.word_sequence, texts) == expected


def test_social_tokens_handles_all_token_types(spark):
    (actual,) = evaluate_expression(
        spark,
        tokens.social_tokens,
        ["See HTTP://a.example/x, :-D <b>#tag 1,5-2x don't--go... 👍! < >"],
    )
    assert (
        " ".join(actual)
        == "see http://a.example/x, :-d <b> #tag 1,5-2 x don't - - go ... 👍 ! < >"
    )


def test_word_tokens_drop_single_characters(spark):
    assert evaluate_expression(spark, tokens.word_tokens, ["A b_c м² Ёж-7"]) == [
        ["b_c", "м²", "ёж"]
    ]


def test_ngrams(spark):
    ngrams = evaluate_expression(
        spark,
        lambda _: tokens.ngrams("x", 1, 3),
        [["a", "b", "c"], ["a"], []],
        "array<string>",
    )
    assert list(map(sorted, ngrams)) == [
        ["a", "a b", "a b c", "b", "b c", "c"],
        ["a"],
        [],
    ]
    with pytest.raises(ValueError):
        tokens.ngrams("x", 3, 2)


def test_word_pieces(spark):
    assert evaluate_expression(spark, tokens.word_pieces, ["ё👍a"]) == [
        ["<ё👍", "ё👍a", "👍a>", "<ё👍a", "ё👍a>", "<ё👍a>"]
    ]


def test_pad_left_keeps_trailing_elements(spark):
    padded = evaluate_expression(
        spark, lambda x: tokens.pad_left(x, 2), [[1, 2, 3], [4], []], "array<int>"
    )
    assert padded == [[2, 3], [0, 4], [0, 0]]


def test_clip_preserves_null(spark):
    assert evaluate_expression(
        spark, numeric.clip, [-0.5, 0.5, 1.5, None], "double"
    ) == [0, 0.5, 1, None]


def test_confident_class_uses_strict_threshold_and_breaks_ties_by_lowest_index(spark):
    scores = [[0.1] * 10, [None, 0.4, 0.4], [None, None]]
    assert evaluate_expression(
        spark, lambda x: numeric.confident_class(x, 0.1), scores, "array<double>"
    ) == [None, 1, None]


def test_row_std_is_exactly_zero_for_equal_values(spark):
    df = spark.createDataFrame(
        [(0.1, 0.1, 0.1), (1e9 + 1, 1e9 + 2, 1e9 + 6)], ["a", "b", "c"]
    )
    constant_std, varying_std = (
        row[0] for row in df.select(numeric.row_std(df.columns)).collect()
    )
    assert constant_std == 0 and varying_std == pytest.approx(
        statistics.stdev([1, 2, 6])
    )


def test_extracts_path_components(spark):
    extractors = (paths.folder_name, paths.file_key, paths.file_stem)
    assert [
        evaluate_expression(spark, extractor, ["/in/Train/A.b.PNG"])[0]
        for extractor in extractors
    ] == ["Train", "a.b.png", "a.b"]


def test_sparse_vectors_preserve_full_precision(spark):
    values = [0.1 + 0.2, -1e-300]
    vector_col = sparse_vector(
        9, array_literal([1, 8], "int"), array_literal(values, "double")
    )
    df = spark.range(1).select(vector_col.alias("v"))
    vector, entries = df.select("v", sparse_entries("v")).first()
    assert vector == Vectors.sparse(9, [1, 8], values) and entries == list(
        zip([1, 8], values)
    )
