"""Jobs that train word vectors on ad text, treating each row as one sentence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from listingflow.features.words import (
    PRETRAINED_WIDTH,
    WORD_ID_LIMIT,
    tokenize_ad,
    fit_word_index,
)
from listingflow.models.word_vectors import (
    WordVectorTrainer,
    compose_from_pieces,
    piece_vectors,
)
from listingflow.operators.joins import join_one_to_one
from listingflow.operators.sequences import WordIndex
from listingflow.runtime import materialize, run_concurrently, repartition_if_small
from listingflow.schema import ACTIVE_SPLITS, MODEL_SPLITS, SPLITS
from listingflow.sources.outputs import JobOutput
from listingflow.sources.tables import read_ads, read_word_vectors

SUBWORD_VECTOR_SIZE = 64


def _read_sentences(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    return repartition_if_small(read_ads(spark, data_dir, splits)).select(
        tokenize_ad().alias("words")
    )


def train_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vector_size: int = 100,
) -> DataFrame:
    """Train vectors from scratch for the words that occur at least five times in the four ads tables."""
    words = WordVectorTrainer(vector_size).fit(_read_sentences(spark, data_dir))
    return JobOutput(spark, output_dir).table(
        "word_vectors", words.filter(isnotnull("embedding")).drop("is_new")
    )


def _store_subword_vectors(
    output: JobOutput, data_dir: str, vector_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train and write word and subword vectors, and return both along with the out-of-vocabulary words."""
    words = materialize(
        WordVectorTrainer(vector_size).fit(_read_sentences(output.spark, data_dir))
    )
    words = words.select(
        "word", "word_count", isnotnull("embedding").alias("in_vocabulary"), "embedding"
    )
    vocabulary, subwords = run_concurrently(
        output.spark,
        lambda: output.table("word_vectors", words.filter("in_vocabulary")),
        lambda: output.table(
            "piece_vectors", piece_vectors(words.filter("in_vocabulary"))
        ),
    )
    return vocabulary, subwords, words.filter("NOT in_vocabulary").drop("embedding")


def train_subword_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vector_size: int = SUBWORD_VECTOR_SIZE,
) -> DataFrame:
    """Train vectors for frequent words and their subwords; rare and unseen words are composed from subwords."""
    vocabulary, subwords, oov_words = _store_subword_vectors(
        JobOutput(spark, output_dir), data_dir, vector_size
    )
    return vocabulary.unionByName(compose_from_pieces(oov_words, subwords))


def fill_embedding_matrix(
    index: WordIndex, vocabulary: DataFrame, subwords: DataFrame, vector_size: int
) -> DataFrame:
    """Align saved word and subword vectors with a word index; ``source`` is 'word', 'pieces' or 'none' (zeros)."""
    matrix = materialize(index.embedding_matrix(vocabulary, WORD_ID_LIMIT, vector_size))
    oov_words = matrix.filter(isnotnull("word") & ~col("found")).select(
        "word_id", "word"
    )
    oov_vectors = compose_from_pieces(oov_words, subwords).select(
        "word_id", col("embedding").alias("composed")
    )
    source = (
        when(col("found"), "word")
        .when(isnotnull("composed"), "pieces")
        .otherwise("none")
    )
    embedding = coalesce("composed", "embedding").alias("embedding")
    return join_one_to_one([matrix, oov_vectors], ["word_id"]).select(
        "word_id", "word", source.alias("source"), embedding
    )


def subword_embedding_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vector_size: int = SUBWORD_VECTOR_SIZE,
) -> DataFrame:
    """Train and write subword vectors, then build a sequence model's embedding matrix, including rare words."""
    output = JobOutput(spark, output_dir)
    index, (vocabulary, subwords, _) = run_concurrently(
        spark,
        lambda: fit_word_index(read_ads(spark, data_dir, MODEL_SPLITS)),
        lambda: _store_subword_vectors(output, data_dir, vector_size),
    )
    return fill_embedding_matrix(index, vocabulary, subwords, vector_size)


def update_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vector_size: int = PRETRAINED_WIDTH,
) -> DataFrame:
    """Continue training the saved vectors on the active splits, extend the vocabulary and write a new table."""
    words = WordVectorTrainer(vector_size).fit(
        _read_sentences(spark, data_dir, ACTIVE_SPLITS),
        read_word_vectors(spark, data_dir),
    )
    return JobOutput(spark, output_dir).table(
        "updated_word_vectors", words.filter(isnotnull("embedding"))
    )
