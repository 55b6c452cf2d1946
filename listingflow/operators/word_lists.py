"""Count the words of a text that appear in a word list of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, explode, lit, sha2, to_json, unhex

from listingflow.functions.text import count_words_in_list
from listingflow.operators.joins import Lookup

_MAX_LITERAL_BYTES = 256 << 10


def with_word_list_count(
    df: DataFrame, words: Column, word_list: Lookup, output_col: str
) -> DataFrame:
    """Add ``output_col``: the number of ``words`` found in the single-column ``word_list``, including duplicates.

    A short list is inlined in the query plan as a literal. A long one is joined to the words of each distinct text.
    """
    if word_list.is_small and word_list.size_bytes <= _MAX_LITERAL_BYTES:
        return df.withColumn(
            output_col,
            count_words_in_list(words, [word for (word,) in word_list.rows.collect()]),
        )
    with_digest = df.withColumn("_digest", unhex(sha2(to_json(words), 256)))
    exploded_words = (
        with_digest.select("_digest", words.alias("words"))
        .distinct()
        .select("_digest", explode("words"))
    )
    matched_words = word_list.renamed("col").attach(
        exploded_words, ["col"], "left_semi"
    )
    counts = Lookup.of(
        matched_words.groupBy("_digest").agg(count("*").cast("int").alias(output_col))
    )
    return counts.attach(with_digest, ["_digest"]).select(
        *df.columns, coalesce(output_col, lit(0)).alias(output_col)
    )
