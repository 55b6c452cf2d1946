"""Feature blocks used by the demand models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, col, lit, when

from listingflow.features import words
from listingflow.features.matrix import NEVER_HELD_OUT, FoldMatrix, listing_block
from listingflow.features.pictures import image_features
from listingflow.features.terms import all_fields_tfidf_config
from listingflow.features.text_scores import (
    stacked_text_scores,
    text_matrix,
    transfer_scores,
)
from listingflow.features.validation import TREE_HOLDOUT, fold_of, role_of
from listingflow.fitted import NO_OP_STORE, ArtifactStore
from listingflow.models.stacking import FOLD
from listingflow.operators.joins import Lookup
from listingflow.operators.pooling import POOLING_METHODS, pool_vectors
from listingflow.operators.sequences import WordIndex
from listingflow.operators.splits import FIT, VALID
from listingflow.runtime import run_concurrently
from listingflow.schema import (
    AD_KEY,
    CATEGORIES,
    IMAGE_MEASURES,
    IMAGE_SCORES,
    LABEL,
    MODEL_SPLITS,
)
from listingflow.sources.tables import read_ads, read_table

DESCRIPTION_WIDTH = len(POOLING_METHODS) * words.PRETRAINED_WIDTH
# Models with image features use item_seq_number as a numeric feature instead of target encoding it.
CATEGORIES_WITHOUT_SEQ_NUMBER = tuple(
    column for column in CATEGORIES if column != "item_seq_number"
)


@dataclass(frozen=True)
class FeatureBlockBuilder:
    """Builds feature blocks for ``ads``, keyed by split and item_id.

    ``table`` reads an auxiliary table by name. All fitted state goes through the artifact store ``parts``; when the
    store is frozen, the image tables are the only auxiliary tables read.
    """

    ads: DataFrame
    table: Callable[[str], DataFrame]
    parts: ArtifactStore = NO_OP_STORE

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, parts: ArtifactStore = NO_OP_STORE
    ) -> FeatureBlockBuilder:
        """Create a builder for the train and test ads in ``data_dir``."""
        return cls(
            read_ads(spark, data_dir, MODEL_SPLITS),
            partial(read_table, spark, data_dir),
            parts,
        )

    def transfer_score(self) -> DataFrame:
        """Return the log score from the pretrained text model."""
        read_weights = partial(self.table, "model_weights")
        return transfer_scores(
            self.ads, read_weights, parts=self.parts.under("transfer_score")
        ).drop("score")

    def listing(self, price_variant: str = "price_tree") -> DataFrame:
        """Return the selected price variant, the image class and the 114 derived columns."""
        stop_words = self.parts.table(
            "stop_words", Lookup, lambda: Lookup.of_stored(self.table("stop_words"))
        )
        return listing_block(
            self.ads, stop_words, price_variant, self.parts.under("listing")
        )

    def text_scores(self) -> DataFrame:
        """Return the stacked scores of the four linear text models."""
        parts = self.parts.under("text_scores")
        return stacked_text_scores(
            text_matrix(self.ads, parts=parts)[0], parts=parts
        ).drop(FOLD)

    def sequence_number(self) -> DataFrame:
        """Return the raw item sequence number."""
        return self.ads.select(*AD_KEY, "item_seq_number")

    def picture(self) -> DataFrame:
        """Return the 32 features from externally computed image statistics and scores."""
        return image_features(
            self.ads, self.table("image_stats"), self.table("image_scores")
        )

    def basic_picture(self) -> DataFrame:
        """Return the ten image statistics and the ResNet scores."""
        return self.picture().select(*AD_KEY, *IMAGE_MEASURES, *IMAGE_SCORES["resnet"])

    def terms(self) -> DataFrame:
        """Return ``terms``, the sparse TF-IDF vector of title, description and params."""
        _, vectors_df = all_fields_tfidf_config().fit_transform(
            self.ads, parts=self.parts.under("terms")
        )
        return vectors_df.withColumnRenamed("features", "terms")

    def network_inputs(self) -> DataFrame:
        """Return six categorical features, the imputed log price and the log sequence number."""
        return words.network_tabular_inputs(
            self.ads, self.parts.under("network_inputs")
        )

    def description_vector(self) -> DataFrame:
        """Return ``label`` and ``text``, the pooled pretrained word embeddings of the description."""
        word_index = self.parts.table(
            "word_index", WordIndex, lambda: words.fit_word_index(self.ads)
        )

        def build_embedding_lookup() -> Lookup:
            matched_df = word_index.commonest(words.WORD_ID_LIMIT).join(
                self.table("word_vectors"), "word"
            )
            return Lookup.of(matched_df.select("word_id", "embedding"))

        labelled_df = self.ads.select(*AD_KEY, col(LABEL).alias("label"), "description")
        embeddings_df = self.parts.table(
            "word_vectors", Lookup, build_embedding_lookup
        ).rows
        pooled_df = pool_vectors(
            words.description_sequences(labelled_df, word_index),
            "word_ids",
            embeddings_df,
            POOLING_METHODS,
        )
        text_embedding = coalesce("pooled", array_repeat(lit(0.0), DESCRIPTION_WIDTH))
        return pooled_df.select(
            *AD_KEY, "label", array_to_vector(text_embedding).alias("text")
        )

    def _holdout_as_fold(self) -> Column:
        role = role_of(self.ads, TREE_HOLDOUT)
        return when(role == VALID, 0).when(role == FIT, NEVER_HELD_OUT)

    def matrix(
        self,
        *extra_builders: Callable[[], DataFrame],
        folds: int | None = None,
        encoded: Sequence[str] = CATEGORIES,
        with_terms: bool = False,
    ) -> FoldMatrix:
        """Build the standard and extra blocks concurrently and assemble them into a feature matrix.

        If ``folds`` is not set, the holdout set is the only fold.
        """
        fold_col, terms_df, *blocks = run_concurrently(
            self.ads.sparkSession,
            partial(fold_of, self.ads, folds) if folds else self._holdout_as_fold,
            self.terms if with_terms else lambda: None,
            self.transfer_score,
            self.listing,
            *extra_builders,
        )
        return FoldMatrix.build(
            self.ads,
            fold_col,
            folds or 1,
            blocks,
            encoded,
            terms_df,
            self.parts.under("target_codes"),
        )
