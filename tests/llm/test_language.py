"""Tests for language identification: cross-parsing against a substring-search reference, and held-out accuracy."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from listingflow.llm import language
from listingflow.llm.jobs import is_held_out, language_report, train_language_model
from listingflow.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from listingflow.llm.suffix_automaton import (
    PADDING_BYTE,
    build_automaton,
    count_phrases,
)
from tests.helpers import column, read_pandas
from tests.llm.corpora import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    prose,
    table,
)

LANGUAGES = ("aa", "bb", "cc")
EXAMPLES = [(k, prose(k, 60, LANGUAGES[k % 3]), LANGUAGES[k % 3]) for k in range(45)]


def reference_phrases(reference, text):
    phrase_count = 0
    while text:
        length = max(
            [1, *(n for n in range(1, len(text) + 1) if text[:n] in reference)]
        )
        phrase_count, text = phrase_count + 1, text[length:]
    return phrase_count


def has_letter(text):
    return any(character.isalpha() for character in text or "")


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.lists(st.text("abcd", max_size=20), min_size=1, max_size=5),
)
def test_automaton_finds_longest_phrases(reference, texts):
    segments = np.array(
        [list(text.encode().ljust(20, bytes([PADDING_BYTE]))) for text in texts],
        np.uint8,
    ).T
    counts = count_phrases(
        build_automaton(reference.encode()), segments, np.zeros(len(texts), bool)
    )
    assert counts.tolist() == [reference_phrases(reference, text) for text in texts]


@settings(deadline=None)
@given(
    st.text("ab", min_size=1, max_size=40),
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 60)),
        min_size=1,
        max_size=3,
    ),
    st.sampled_from([1, 7, 100]),
)
def test_phrases_span_segments_but_not_texts(reference, repeats, width):
    texts = [pattern * times for pattern, times in repeats]
    offsets = [
        (k, start)
        for k, text in enumerate(texts)
        for start in range(0, len(text), width)
    ]
    segments = [
        list(
            texts[k][start : start + width].encode().ljust(width, bytes([PADDING_BYTE]))
        )
        for k, start in offsets
    ]
    text_indices, starts = np.array(offsets).T
    counts = count_phrases(
        build_automaton(reference.encode()), np.array(segments, np.uint8).T, starts > 0
    )
    assert np.bincount(text_indices, counts).tolist() == [
        reference_phrases(reference, text) for text in texts
    ]


def test_prediction_uses_full_text_regardless_of_case_and_reference_size(
    spark, tmp_path
):
    model = fit_language_model(
        table(spark, [*EXAMPLES, (99, "a", "tiny"), *[(98, "ka ka ka", "aa")] * 500])
    )
    model.save(spark, str(tmp_path / "model"))
    assert LanguageModel.load(spark, str(tmp_path / "model")) == model
    texts = [prose("new", 30, lang).upper().replace(" ", "!!! ") for lang in LANGUAGES]
    texts.append(prose("head", 2_000, "aa") + prose("tail", 9_000, "bb"))
    predictions = identify_languages(table(spark, list(enumerate(texts))), model)
    assert column(predictions, "lang_pred", "doc_id") == [*LANGUAGES, "bb"]


def test_prediction_and_score_match_substring_search_reference(spark):
    def normalize_text(text):
        return "".join(f" {word}" for word in re.findall(r"[^\W\d]+", text.lower()))

    references = {
        lang: normalize_text(prose(lang, 12 + 2 * k, lang)).encode()
        for k, lang in enumerate(LANGUAGES)
    }
    model = fit_language_model(
        table(spark, [(1, text.decode(), lang) for lang, text in references.items()])
    )
    typical_phrase_lengths = {lang: length for lang, _, length, _ in model.automata}
    texts = [
        f"{prose(k, 1 + k % 5, LANGUAGES[k % 3])} {prose(k, k % 4, LANGUAGES[k // 3 % 3])}"
        for k in range(40)
    ]
    for row in identify_languages(
        table(spark, list(enumerate(texts))), model
    ).collect():
        text = normalize_text(texts[row.doc_id])
        phrase_counts = {
            lang: reference_phrases(reference, text.encode())
            for lang, reference in references.items()
        }
        bits = {
            lang: count * (8 + np.log2(1 + len(references[lang])))
            for lang, count in phrase_counts.items()
        }
        best = min(bits, key=bits.get)
        fit = (
            min(
                1,
                max(1, len(text) / typical_phrase_lengths[best]) / phrase_counts[best],
            )
            ** 2
        )
        assert row[1:] == (
            best,
            pytest.approx(
                fit / sum(2 ** ((bits[best] - cost) / 8) for cost in bits.values())
            ),
        )


def test_300_languages_fit_within_reference_size_limit(spark, monkeypatch):
    def make_text(lang_index, seed):
        return "".join(
            random.Random(seed).choices(
                [chr(0x4E00 + 3 * lang_index + k) for k in range(3)], k=60
            )
        )

    monkeypatch.setattr(language, "MAX_REFERENCE_BYTES", 30_000)
    model = fit_language_model(
        table(spark, [(k, make_text(k, 1), f"l{k}") for k in range(300)])
    )
    predictions = identify_languages(
        table(spark, [(k, make_text(k, 2)) for k in range(300)]), model
    )
    assert column(predictions, "lang_pred", "doc_id") == [f"l{k}" for k in range(300)]
    assert sum(size for _, size, _, _ in model.automata) == 30_000


def test_handles_edge_case_rows(spark):
    documents = table(spark, make_edge_case_rows())
    model = fit_language_model(table(spark, EXAMPLES + make_edge_case_rows()))
    predictions = identify_languages(documents, model).collect()
    expected = sort_rows((row[0], has_letter(row[1])) for row in make_edge_case_rows())
    assert (
        sort_rows((row.doc_id, row.lang_pred in LANGUAGES) for row in predictions)
        == expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )
    filtered = filter_by_language(documents, model)
    assert collect_sorted_tuples(filtered, "doc_id", "prediction") == sort_rows(
        (r[0], "prediction") for r in make_edge_case_rows() if has_letter(r[1])
    )
    assert filter_by_language(table(spark, EXAMPLES), model, ["cc"], 0.9).count() == 15


def test_ties_and_missing_labels(spark):
    tied_model = fit_language_model(
        table(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    )
    assert collect_sorted_tuples(
        identify_languages(table(spark, [(1, "text")]), tied_model),
        "lang_pred",
        "score",
    ) == [("yy", 0.5)]
    unlabelled = table(spark, [(1, "text", None), (2, "123", None)])
    empty_model = fit_language_model(unlabelled)
    assert set(
        collect_sorted_tuples(
            identify_languages(unlabelled, empty_model), "lang_pred", "score"
        )
    ) == {("und", 0.0)}
    assert collect_sorted_tuples(
        filter_by_language(unlabelled, empty_model), "doc_id"
    ) == [(1,)]
    assert (
        identify_languages(
            table(spark, []), fit_language_model(table(spark, []))
        ).collect()
        == []
    )


def test_held_out_documents_do_not_affect_training(spark):
    documents = table(spark, EXAMPLES)
    modified = documents.withColumns(
        {
            name: when(is_held_out(), "other").otherwise(col(name))
            for name in ("lang", "text")
        }
    )
    assert documents.where(is_held_out()).count() and train_language_model(
        modified
    ) == train_language_model(documents)


def test_report_is_accurate_on_held_out_documents(spark, data_dir):
    report = (
        language_report(spark, data_dir)
        .toPandas()
        .merge(read_pandas(data_dir, "documents"), on="doc_id")
    )
    held_out = report[report.held_out]
    assert (
        len(report) == 1_000
        and 150 < len(held_out) < 250
        and (held_out.lang_pred == held_out.lang).mean() > 0.97
    )
