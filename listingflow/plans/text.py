"""Jobs that turn ad text into tokens, vocabularies, TF-IDF vectors, id sequences and pooled vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from listingflow.features import terms, words
from listingflow.features.validation import NETWORK_HOLDOUT, role_of
from listingflow.features.wording import NULL_TEXT
from listingflow.functions import tokens
from listingflow.functions.text import clean_text, split_on_space, fill_null_text
from listingflow.operators import tfidf
from listingflow.operators.encoders import fit_label_encoder
from listingflow.operators.joins import join_one_to_one
from listingflow.operators.ordering import POSITION, slice_rows
from listingflow.operators.pooling import pool_vectors
from listingflow.operators.sequences import WordIndex
from listingflow.runtime import run_concurrently, repartition_if_small
from listingflow.schema import AD_KEY, LABEL, MODEL_SPLITS, ROW_KEY, TEXT_COLUMNS
from listingflow.sources.outputs import JobOutput
from listingflow.sources.tables import read_ads, read_table, read_word_vectors


def text_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize the ads in all four tables and write them as the corpus for training word vectors."""
    corpus = repartition_if_small(read_ads(spark, data_dir)).select(
        *ROW_KEY, words.tokenize_ad().alias("words")
    )
    return JobOutput(spark, output_dir).table(
        "corpus", corpus.withColumn("word_total", size("words")), ["split"]
    )


def corpus_row_range(
    spark: SparkSession, data_dir: str, offset: int = 300, count: int = 1_000
) -> DataFrame:
    """Return the text columns of ``count`` train_active ads in file order, skipping the first ``offset``."""
    active_ads = read_table(spark, data_dir, "ads_train_active").select(
        "row_no", "item_id", *TEXT_COLUMNS
    )
    sliced_df = slice_rows(active_ads, "row_no", offset, count)
    return sliced_df.select(
        (col(POSITION) + 1).alias("row_position"), *active_ads.columns
    )


def social_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize descriptions, preserving URLs, emoticons, tags, numbers and punctuation."""
    ads = repartition_if_small(read_ads(spark, data_dir, MODEL_SPLITS))
    return ads.select(
        *AD_KEY, tokens.social_tokens(fill_null_text("description")).alias("tokens")
    )


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 10,000 most frequent n-grams across all descriptions, within the document frequency bounds."""
    ads = read_ads(spark, data_dir)
    return tfidf.select_top_terms(
        terms.DESCRIPTION_TERMS.documents(ads), terms.DESCRIPTION_FIELD, ads.count()
    )


def _write_and_explode_tfidf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    config: terms.TfidfConfig,
) -> DataFrame:
    """Write the vocabulary and a sparse vector per ad, then explode the vectors into one row per ad and term."""
    output = JobOutput(spark, output_dir)
    model, vectors = config.fit_transform(read_ads(spark, data_dir, MODEL_SPLITS))
    saved_vectors, _ = run_concurrently(
        spark,
        lambda: output.table("term_vectors", vectors, ["split"]),
        lambda: model.save(output.new_path("vocabulary")),
    )
    return model.entries(saved_vectors)


def description_tfidf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Vectorize descriptions over 10,000 n-grams of up to three words, fitted on the train ads."""
    return _write_and_explode_tfidf(
        spark, data_dir, output_dir, terms.DESCRIPTION_TERMS
    ).drop("field", "column_no")


def sublinear_tfidf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Vectorize descriptions over n-grams of up to five words, with sublinear TF and unsmoothed IDF."""
    return _write_and_explode_tfidf(
        spark, data_dir, output_dir, terms.LONG_DESCRIPTION_TERMS
    ).drop("field", "column_no")


def multi_field_tfidf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, longest: int = 3
) -> DataFrame:
    """Vectorize title, description and params into one sparse matrix, with a separate vocabulary per field."""
    return _write_and_explode_tfidf(
        spark, data_dir, output_dir, terms.all_fields_tfidf_config(longest)
    )


def word_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all description words by frequency and save the index for sequence models."""
    path = JobOutput(spark, output_dir).new_path("word_index")
    words.fit_word_index(read_ads(spark, data_dir, MODEL_SPLITS)).save(path)
    return WordIndex.load(spark, path).words


def sequence_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: str = "all",
) -> DataFrame:
    """Write descriptions as padded id sequences with labels, partitioned by role.

    ``scope`` selects the ads used to fit the word index.
    """
    output = JobOutput(spark, output_dir)
    ads = read_ads(spark, data_dir, MODEL_SPLITS)
    index, role = run_concurrently(
        spark,
        lambda: words.fit_word_index(ads, scope),
        lambda: role_of(ads, NETWORK_HOLDOUT),
    )
    index.save(output.new_path("word_index"))
    sequences = words.description_sequences(
        ads.select(*AD_KEY, LABEL, "description"), index
    )
    dataset = sequences.select(
        *AD_KEY, role.alias("role"), col(LABEL).alias("label"), "word_ids"
    )
    return output.table("sequences", dataset, ["role"])


def named_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a struct of named model inputs per ad: word ids, category codes and log-scaled numeric features."""
    ads = read_ads(spark, data_dir, MODEL_SPLITS)
    index, tabular_df = run_concurrently(
        spark,
        lambda: words.fit_word_index(ads),
        lambda: words.network_tabular_inputs(ads),
    )
    sequences = words.description_sequences(
        ads.select(*AD_KEY, LABEL, "description"), index
    )
    encoded_df = fit_label_encoder(tabular_df, words.NETWORK_CATEGORIES).transform(
        tabular_df
    )
    inputs = struct(
        col("word_ids").alias("text"),
        *(col(f"{column}_code").alias(column) for column in words.NETWORK_CATEGORIES),
        *words.NETWORK_NUMERIC_COLUMNS,
    )
    return join_one_to_one([sequences, encoded_df], AD_KEY).select(
        *AD_KEY, col(LABEL).alias("label"), inputs.alias("inputs")
    )


def embedding_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sequence model's frozen embedding matrix by aligning the pretrained vectors with the word index."""
    index = words.fit_word_index(read_ads(spark, data_dir, MODEL_SPLITS))
    return index.embedding_matrix(
        read_word_vectors(spark, data_dir), words.WORD_ID_LIMIT, words.PRETRAINED_WIDTH
    )


def export_word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ``embeddings`` table, which is indexed by word id, as a table keyed by word."""
    index = words.fit_word_index(read_ads(spark, data_dir, MODEL_SPLITS))
    word_vectors = index.name_rows(read_table(spark, data_dir, "embeddings"), "vec_id")
    return JobOutput(spark, output_dir).table(
        "word_vectors", word_vectors.select("word", "word_id", "embedding")
    )


def description_mean_embedding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mean-pool the pretrained word vectors of each description, matching words exactly as written."""
    ads = repartition_if_small(read_ads(spark, data_dir, MODEL_SPLITS))
    docs = ads.select(
        *AD_KEY, split_on_space(clean_text("description", NULL_TEXT)).alias("words")
    )
    mean_embeddings = pool_vectors(
        docs, "words", read_word_vectors(spark, data_dir), ["mean"], "embedding"
    )
    return JobOutput(spark, output_dir).blocks.write(
        "description_embedding", mean_embeddings
    )


def pooled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply mean and max pooling to the pretrained word vectors of each ad's full text."""
    docs = repartition_if_small(read_ads(spark, data_dir, MODEL_SPLITS)).select(
        *AD_KEY, words.tokenize_ad(NULL_TEXT).alias("words")
    )
    return pool_vectors(
        docs, "words", read_word_vectors(spark, data_dir), ["mean", "max"]
    )
