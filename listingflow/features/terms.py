"""TF-IDF configurations for ad text."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from listingflow.features.wording import NULL_TEXT
from listingflow.fitted import NO_OP_STORE, ArtifactStore
from listingflow.functions.text import clean_text, join_texts, fill_null_text
from listingflow.functions.tokens import social_tokens, word_tokens
from listingflow.operators.tfidf import TextField, Tfidf
from listingflow.runtime import repartition_if_small
from listingflow.schema import AD_KEY, PARAMS
from listingflow.sources.tables import in_split


@dataclass(frozen=True)
class TfidfConfig:
    """Tokenization, vocabulary selection and term weighting settings for a set of text fields."""

    fields: Mapping[TextField, Callable[[], Column]]
    sublinear: bool = False
    smooth: bool = True

    def documents(
        self, ads: DataFrame, keep_columns: Sequence[str] = AD_KEY
    ) -> DataFrame:
        """Return ``keep_columns`` and one token column per text field."""
        return repartition_if_small(ads).select(
            *keep_columns,
            *(tokenize().alias(field.name) for field, tokenize in self.fields.items()),
        )

    def fit(self, ads: DataFrame) -> Tfidf:
        """Fit the vocabulary and IDF weights on the train split only."""
        return Tfidf.fit(
            self.documents(ads.filter(in_split("train"))),
            list(self.fields),
            self.sublinear,
            self.smooth,
        )

    def fit_transform(
        self,
        ads: DataFrame,
        keep_columns: Sequence[str] = (),
        parts: ArtifactStore = NO_OP_STORE,
    ) -> tuple[Tfidf, DataFrame]:
        """Return the fitted model and a DataFrame of each ad's key, ``keep_columns`` and TF-IDF ``features``."""
        tfidf = parts.table("vocabulary", Tfidf, lambda: self.fit(ads))
        return tfidf, tfidf.transform(self.documents(ads, [*AD_KEY, *keep_columns]))


# Input to the pretrained text model and the standalone linear models.
DESCRIPTION_FIELD = TextField("description", max_terms=10_000)
DESCRIPTION_TERMS = TfidfConfig(
    {DESCRIPTION_FIELD: lambda: word_tokens(fill_null_text("description", NULL_TEXT))}
)

# Longer n-grams with sublinear TF scaling.
LONG_DESCRIPTION_TERMS = TfidfConfig(
    {
        TextField("description", max_terms=50_000, longest=5): lambda: word_tokens(
            fill_null_text("description")
        )
    },
    sublinear=True,
    smooth=False,
)


def all_fields_tfidf_config(
    max_ngram: int = 3, sublinear: bool = False, smooth: bool = True
) -> TfidfConfig:
    """Build the TF-IDF config for title, description and params, preserving punctuation.

    Used by the stacked linear models and the tree models with sparse inputs.
    ``max_ngram`` is the maximum n-gram length for description and params; titles are short and stay capped at trigrams.
    ``sublinear`` enables sublinear TF scaling, and ``smooth`` enables IDF smoothing.
    """
    return TfidfConfig(
        {
            TextField(
                "title", max_terms=10_000, max_doc_share=1.0
            ): lambda: social_tokens(fill_null_text("title")),
            TextField("description", 50_000, longest=max_ngram): lambda: social_tokens(
                clean_text("description")
            ),
            TextField("params", 50_000, longest=max_ngram): lambda: social_tokens(
                join_texts(PARAMS)
            ),
        },
        sublinear,
        smooth,
    )
