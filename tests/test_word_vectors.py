"""Tests for word vectors: words from the same category must have similar embeddings."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode

from listingflow.models import word_vectors as model
from listingflow.operators import neighbours
from listingflow.operators.joins import Lookup
from listingflow.plans import text_sql, word_vectors
from tests.helpers import read_ads_pandas, read_pandas, run_sql


@pytest.fixture(scope="module")
def occurrences(data_dir):
    corpus = run_sql(data_dir, text_sql.TEXT_CORPUS).to_pandas()
    return corpus.merge(
        read_ads_pandas(data_dir)[["split", "row_no", "category_name"]]
    ).explode("words")


def normalize_embeddings(embeddings):
    matrix = np.stack(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def get_dominant_categories(occurrences):
    """Return the top category of each word with at least 20 occurrences, 80% or more of them in that category."""
    counts = (
        occurrences.groupby(["words", "category_name"]).size().unstack(fill_value=0)
    )
    totals = counts.sum(axis=1)
    return counts.idxmax(axis=1)[(totals >= 20) & (counts.max(axis=1) >= 0.8 * totals)]


def category_similarity_gap(vectors, categories):
    matrix = normalize_embeddings(vectors.embedding[categories.index])
    same_category = np.equal.outer(categories.to_numpy(), categories.to_numpy())
    off_diagonal = ~np.eye(len(categories), dtype=bool)
    similarities = matrix @ matrix.T
    return (
        similarities[same_category & off_diagonal].mean()
        - similarities[~same_category].mean()
    )


def test_trained_vectors_are_normalized_and_cluster_by_category(
    spark, data_dir, occurrences
):
    vectors = (
        word_vectors.train_word_vectors(spark, data_dir).toPandas().set_index("word")
    )
    counts = occurrences.words.value_counts()
    assert vectors.word_count.to_dict() == counts[counts >= 5].to_dict()
    assert np.allclose(
        np.linalg.norm(np.stack(vectors.embedding).reshape(-1, 100), axis=1),
        1,
        atol=1e-5,
    )
    assert category_similarity_gap(vectors, get_dominant_categories(occurrences)) > 0.2


def test_subword_vectors_embed_rare_and_unseen_words(
    spark, data_dir, occurrences, tmp_path
):
    vectors = (
        word_vectors.train_subword_vectors(spark, data_dir, tmp_path)
        .toPandas()
        .set_index("word")
    )
    assert vectors.word_count.to_dict() == occurrences.words.value_counts().to_dict()
    assert list(vectors.in_vocabulary) == list(vectors.word_count >= 5)
    assert category_similarity_gap(vectors, get_dominant_categories(occurrences)) > 0.2

    vocab_vectors = vectors[vectors.in_vocabulary].embedding
    stems = {
        w: w[:-k]
        for w in vectors.index[~vectors.in_vocabulary]
        for k in (1, 2)
        if w[4:-k] and w[:-k] in vocab_vectors
    }
    rare_vectors = normalize_embeddings(vectors.embedding[list(stems)])
    stem_similarity = (
        (rare_vectors * normalize_embeddings(vocab_vectors[list(stems.values())]))
        .sum(axis=1)
        .mean()
    )
    assert (
        stem_similarity
        > (rare_vectors @ normalize_embeddings(vocab_vectors).T).mean() + 0.2
    )

    inflections = spark.createDataFrame([(word,) for word in stems], "word string")
    untrained_subwords = model.piece_vectors(
        spark.read.parquet(f"{tmp_path}/word_vectors"), passes=0
    )
    baseline_vectors = (
        model.compose_from_pieces(inflections, untrained_subwords)
        .toPandas()
        .set_index("word")
        .embedding[list(stems)]
    )
    assert (
        stem_similarity
        > (
            normalize_embeddings(baseline_vectors)
            * normalize_embeddings(vocab_vectors[list(stems.values())])
        )
        .sum(axis=1)
        .mean()
        + 0.03
    )

    unseen = spark.createDataFrame(
        [(next(iter(stems.values())) + "ъъ",), ("ωωω",)], "word string"
    )
    composed = dict(
        model.compose_from_pieces(
            unseen, spark.read.parquet(f"{tmp_path}/piece_vectors")
        ).collect()
    )
    assert composed.pop("ωωω") is None and [
        len(vector) for vector in composed.values()
    ] == [64]


def test_embedding_matrix_falls_back_from_words_to_subwords_to_zeros(
    spark, tiny_dir, tmp_path
):
    matrix = (
        word_vectors.subword_embedding_matrix(spark, tiny_dir, tmp_path)
        .orderBy("word_id")
        .collect()
    )
    vocab_vectors = dict(
        spark.read.parquet(f"{tmp_path}/word_vectors")
        .select("word", "embedding")
        .collect()
    )

    def get_trigrams(word):
        return {f"<{word}>"[start : start + 3] for start in range(len(word or ""))}

    vocab_trigrams = set().union(*map(get_trigrams, vocab_vectors))
    assert [row.word for row in matrix] == run_sql(
        tiny_dir, text_sql.EMBEDDING_MATRIX
    ).sort_by("word_id")["word"].to_pylist()
    assert {row.source for row in matrix} == {"word", "pieces", "none"}
    for _, word, source, embedding in matrix:
        assert source == (
            "word"
            if word in vocab_vectors
            else "pieces" if get_trigrams(word) & vocab_trigrams else "none"
        )
        assert (
            len(embedding) == 64
            and any(embedding) == (source != "none")
            and embedding == vocab_vectors.get(word, embedding)
        )


def test_updated_vectors_change_but_remain_similar_to_originals(
    spark, data_dir, occurrences
):
    new_occurrences = occurrences[occurrences.split.str.endswith("active")]
    old_vectors = read_pandas(data_dir, "word_vectors").set_index("word").embedding
    vectors = (
        word_vectors.update_word_vectors(spark, data_dir).toPandas().set_index("word")
    )
    counts = new_occurrences.words.value_counts()
    expected_words = {*old_vectors.index, *counts[counts >= 5].index}
    assert vectors.word_count.to_dict() == {
        word: counts.get(word, 0) for word in expected_words
    }
    assert set(vectors.index[~vectors.is_new]) == set(old_vectors.index)
    assert np.stack(vectors.embedding).any(axis=1).all()

    absent_words = vectors.index[vectors.word_count == 0]
    assert np.array_equal(
        np.stack(vectors.embedding[absent_words]), np.stack(old_vectors[absent_words])
    )
    categories = get_dominant_categories(new_occurrences)
    assert category_similarity_gap(vectors, categories) > 0.1
    shared_words = categories.index.intersection(old_vectors.index)
    similarities = (
        normalize_embeddings(vectors.embedding[shared_words])
        @ normalize_embeddings(old_vectors[shared_words]).T
    )
    assert (
        similarities.diagonal().max() < 0.999
        and similarities.diagonal().mean() > similarities.mean() + 0.3
    )


def test_cooccurrence_counts_match_python_reference(spark, at_any_size):
    sentences = [list("abcabdeafg"), [], ["a"], list("aab")]
    df = spark.createDataFrame([(words,) for words in sentences], "words array<string>")
    hashes = dict(
        df.select(explode("words").alias("word"))
        .select("word", neighbours.word_id("word"))
        .collect()
    )
    pairs = [
        (a, b)
        for words in sentences
        for k, a in enumerate(words)
        for b in words[k + 1 : k + 4]
        if a != b
    ]
    expected = Counter(tuple(sorted((hashes[a], hashes[b]))) for a, b in pairs)
    assert {
        (low, high): n
        for low, high, n in neighbours.count_cooccurrences(df, window=3).collect()
    } == expected
    vocab_lookup = Lookup.of(spark.createDataFrame([(hashes[word],) for word in "ab"]))
    pair = tuple(sorted(hashes[word] for word in "ab"))
    assert neighbours.count_cooccurrences(df, 3, vocab_lookup).collect() == [
        (*pair, expected[pair])
    ]


def test_vectors_are_invariant_to_tiling_and_cover_isolated_words(spark, monkeypatch):
    rng = np.random.default_rng(0)
    sentences = [
        [f"{k % 4}-{n}" for n in rng.integers(0, 12, 8)] for k in range(200)
    ] + [["alone"]] * 5
    df = spark.createDataFrame([(words,) for words in sentences], "words array<string>")

    def train():
        return np.stack(
            model.WordVectorTrainer(width=6, passes=2)
            .fit(df)
            .orderBy("word")
            .toPandas()
            .embedding
        )

    expected = train()
    monkeypatch.setattr(neighbours, "_LINKS_PER_TILE", 20)
    assert expected.shape == (49, 6) and expected.any(axis=1).all()
    np.testing.assert_allclose(train(), expected, atol=1e-3)


def test_pairs_are_counted_in_bounded_batches_without_splitting_sentences(monkeypatch):
    monkeypatch.setattr(neighbours, "_WORDS_AT_ONCE", 10)
    input_batch = pa.record_batch({"ids": [[7, -2, 5], None, []] * 3})
    batches = list(neighbours._rebatch_sentences(iter([input_batch, input_batch])))
    assert [len(batch.flatten()) for batch in batches] == [12, 6]
    pair_counts = [
        neighbours._count_pairs(batch, 10, np.array([7, 5])).to_pylist()
        for batch in batches
    ]
    assert pair_counts == [[{"low": 5, "high": 7, "count": count}] for count in (4, 2)]
