"""Tests that co-occurrence counts for a large corpus are aggregated in groups of bounded size."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import explode

from listingflow.operators import neighbours


def test_cooccurrence_counts_are_exact_without_shuffling_a_row_per_pair(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_PAIRS_PER_GROUP", 50)
    sentences = (
        np.random.default_rng(0).zipf(1.5, (300, 8)).clip(max=30).astype(str).tolist()
    )
    df = spark.createDataFrame(
        [(words,) for words in [*sentences, [], None]], "words array<string>"
    )
    word_ids = dict(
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

    counts_df = neighbours.count_cooccurrences(df, window=3)
    expected = Counter(tuple(sorted((word_ids[a], word_ids[b]))) for a, b in pairs)
    assert sorted(counts_df.collect()) == sorted(
        (*pair, count) for pair, count in expected.items()
    )
    assert (
        "hashpartitioning(low"
        not in counts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_large_corpus_without_pairs_returns_no_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_PAIRS_PER_GROUP", 1)
    df = spark.createDataFrame([(["alone"],)] * 40, "words array<string>")
    assert neighbours.count_cooccurrences(df, window=3).collect() == []
