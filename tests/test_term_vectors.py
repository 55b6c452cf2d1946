"""Compare batched n-gram generation with a per-document reference implementation."""

from collections import Counter

import numpy as np

from listingflow.functions.tokens import ngrams
from listingflow.operators import tfidf
from listingflow.operators.tfidf import TextField, Tfidf
from tests.helpers import get_physical_plan


def test_batched_tfidf_matches_reference_without_higher_order_functions(
    spark, monkeypatch
):
    monkeypatch.setattr(tfidf, "_TOKENS_AT_ONCE", 7, raising=False)
    texts = ["ababab", "", "я", "bяa", "abяabяabяab", "a", None, "ba", "z"]
    rows = [
        (i, text and list(text) or (None if text is None else []), [])
        for i, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(
        rows, "no int, words array<string>, blank array<string>"
    ).coalesce(2)
    field = TextField("words", max_terms=100, min_docs=2)
    term_freqs = [
        Counter(row[0]) for row in docs.select(ngrams("words", 1, 3)).collect()
    ]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    totals = sum(term_freqs, Counter())
    terms = sorted(term for term in doc_freqs if doc_freqs[term] >= 2)

    top_terms_df = tfidf.select_top_terms(docs, field, len(texts))
    vectors_df = Tfidf.fit(docs, [TextField("blank", 10), field]).transform(docs)
    assert "lambdafunction" not in get_physical_plan(top_terms_df) + get_physical_plan(
        vectors_df
    )
    assert sorted(top_terms_df.collect()) == [
        (term, k, doc_freqs[term], totals[term]) for k, term in enumerate(terms)
    ]
    for (_, vector), tf in zip(vectors_df.collect(), term_freqs, strict=True):
        weights = np.array(
            [
                tf[term] * (np.log((1 + len(texts)) / (1 + doc_freqs[term])) + 1)
                for term in terms
            ]
        )
        np.testing.assert_allclose(
            vector.toArray(), weights / (np.linalg.norm(weights) or 1), rtol=1e-12
        )
