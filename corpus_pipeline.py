"""Convert raw documents to token files: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.

Each stage consumes the full output of the previous stage. All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from listingflow.llm.decontamination import drop_contaminated
from listingflow.llm.jobs import (
    TRAINING_MIX,
    train_language_model,
    write_and_verify_tokens,
)
from listingflow.llm.language import filter_by_language
from listingflow.llm.mixing import mix_sources
from listingflow.llm.simhash import drop_near_duplicates
from listingflow.runtime import scratch_scope, run_checkpointed_stages
from listingflow.session import build_session
from listingflow.sources.tables import read_table

# Unknown scripts and gibberish score below this threshold; clean text in a known language scores well above it.
MIN_LANGUAGE_SCORE = 0.1


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: list[str] | None = None,
    min_score: float = MIN_LANGUAGE_SCORE,
) -> DataFrame:
    """Train a language identifier on the labelled documents and keep rows in a known language, or in ``languages``.

    Drops texts that are null, empty, without letters, in an unknown script or gibberish. A null ``lang`` alone does not
    drop a row, duplicates are kept, and ties are broken by language name. Long texts are not truncated, other columns
    pass through regardless of name, and empty input gives empty output.
    """
    return filter_by_language(docs, train_language_model(docs), languages, min_score)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last).

    Null and empty texts form one group, and exact duplicates collapse to one row. Long texts are not truncated, other
    columns pass through regardless of name, and empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the text overlaps the benchmark table in ``sf_dir``.

    Null texts and texts without words are kept, and duplicates are kept or dropped together. Long texts are not
    truncated, other columns pass through regardless of name, and empty input gives empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times, preserving its id, to match the target source mix.

    A null source is its own source, a null text counts as zero words, duplicate input rows count as one document, and
    sampling ties are broken by id. Long texts are not truncated, other columns pass through regardless of name, and
    empty input gives empty output.
    """
    return mix_sources(docs, TRAINING_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates and null texts, to token files and return their index.

    Long texts are not truncated, other columns are ignored, and empty input gives an empty index.
    """
    return write_and_verify_tokens(docs, folder)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the index of the token files in ``output_dir``.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor only recomputes
    the current stage. A checkpoint is deleted as soon as the next stage's output has been written.
    """
    *cleaning_stages, final_stage = (
        partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES
    )
    return run_checkpointed_stages(
        read_table(spark, sf_dir, "documents"),
        [*cleaning_stages, partial(final_stage, folder=output_dir)],
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean, mix and tokenize a corpus.")
    parser.add_argument(
        "data", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token files")
    options = parser.parse_args()
    session = build_session()
    with scratch_scope(session):
        run(session, options.data, options.output)
