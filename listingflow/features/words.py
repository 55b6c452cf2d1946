"""Tokenization, word id sequences and tabular inputs for models trained on ad text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log1p

from listingflow.features.categories import fill_missing_params
from listingflow.features.prices import (
    PRICE_VALUE,
    with_filled_price,
    with_price_variants,
)
from listingflow.features.wording import NULL_TEXT
from listingflow.fitted import NO_OP_STORE, ArtifactStore
from listingflow.functions.text import join_texts, fill_null_text
from listingflow.functions.tokens import word_sequence
from listingflow.operators.sequences import WordIndex
from listingflow.runtime import repartition_if_small
from listingflow.schema import AD_KEY, CATEGORIES, TEXT_COLUMNS
from listingflow.sources.tables import in_split, split_rank

# Sequence models use only word ids below WORD_ID_LIMIT, and read the last SEQUENCE_LENGTH ids of each text.
WORD_ID_LIMIT = 100_000
SEQUENCE_LENGTH = 100
PRETRAINED_WIDTH = 300

INDEX_SCOPES = ("train", "all")
NETWORK_CATEGORIES = CATEGORIES[:6]
NETWORK_NUMERIC_COLUMNS = ("price", "item_seq_number")

type Tokenizer = Callable[[Column], Column]


def tokenize_ad(null_text: str = "") -> Column:
    """Tokenize an ad's params, title and description, in that order."""
    return word_sequence(join_texts(TEXT_COLUMNS, null_text))


def fit_word_index(
    ads: DataFrame, scope: str = "all", tokenizer: Tokenizer = word_sequence
) -> WordIndex:
    """Fit a word index on the descriptions of the train split or of all ``ads``, depending on ``scope``."""
    if scope not in INDEX_SCOPES:
        raise ValueError(
            f"the word index is fitted on one of {INDEX_SCOPES}, not on {scope!r}"
        )
    scoped_ads = ads.filter(in_split("train")) if scope == "train" else ads
    order_by = ["split_rank", "row_no"]
    docs = repartition_if_small(scoped_ads).withColumn("split_rank", split_rank())
    return WordIndex.fit(
        docs.withColumn("words", tokenizer(fill_null_text("description", NULL_TEXT))),
        "words",
        order_by,
    )


def description_sequences(
    ads: DataFrame, index: WordIndex, tokenizer: Tokenizer = word_sequence
) -> DataFrame:
    """Replace the description with its padded ``word_ids``; other columns pass through unchanged."""
    docs = repartition_if_small(ads, "item_id").withColumn(
        "description", tokenizer(fill_null_text("description", NULL_TEXT))
    )
    return index.sequences(docs, "description", WORD_ID_LIMIT, SEQUENCE_LENGTH)


def network_tabular_inputs(
    ads: DataFrame, store: ArtifactStore = NO_OP_STORE
) -> DataFrame:
    """Return the six categorical columns, mean-imputed log price and log sequence number of each ad."""
    imputed = with_filled_price(ads, parts=store).withColumn(
        PRICE_VALUE, log1p("filled_price")
    )
    return fill_missing_params(with_price_variants(imputed, store)).select(
        *AD_KEY,
        *NETWORK_CATEGORIES,
        col("price_non_tree").alias("price"),
        log1p("item_seq_number").alias("item_seq_number"),
    )
