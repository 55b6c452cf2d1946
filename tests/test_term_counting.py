"""Tests for counting n-grams in a corpus that is too large for one task per core."""

import re

from pyspark.sql.functions import expr

from listingflow.operators import tfidf
from listingflow.runtime import core_count
from tests.helpers import get_physical_plan


def test_large_corpus_is_repartitioned_without_changing_top_terms(spark, monkeypatch):
    num_partitions = core_count(spark) + 3
    num_docs = 20 * num_partitions
    field = tfidf.TextField("words", max_terms=40, longest=5, min_docs=2)
    docs = spark.range(num_docs, numPartitions=1).select(
        expr("split(string(id * id), '') AS words")
    )
    expected = sorted(tfidf.select_top_terms(docs, field, num_docs).collect())
    monkeypatch.setattr(tfidf, "_DOCUMENTS_PER_COUNT", 100)
    top_terms_df = tfidf.select_top_terms(docs, field, num_docs)
    assert re.search(
        rf"hashpartitioning\(words#\d+, _origin#\d+, {num_partitions}\)",
        get_physical_plan(top_terms_df),
    )
    assert len(expected) == 40 and sorted(top_terms_df.collect()) == expected
