"""Jobs that run the corpus operators over a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality, toxic). Two jobs use ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) instead. Each job
reports on every row. Where an operator's full output is large, the report contains a hash of it, so that runs are
cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    transform,
)

from listingflow.functions.vectors import array_literal
from listingflow.llm.decontamination import find_contamination
from listingflow.llm.fixed_point import exact_squared_deviation, quantize
from listingflow.llm.html_extraction import extract_main_text
from listingflow.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from listingflow.llm.line_dedup import drop_shared_lines
from listingflow.llm.merkle import build_manifest
from listingflow.llm.mixing import MixConfig, plan_mix
from listingflow.llm.personal_data import RECOGNIZERS, find_personal_data
from listingflow.llm.quality_classifier import score_documents
from listingflow.llm.quality_rules import apply_quality_rules
from listingflow.llm.simhash import near_duplicate_groups
from listingflow.llm.token_counts import count_tokens
from listingflow.llm.token_files import read_token_files, write_token_files
from listingflow.llm.tokenizing import tokenizer_path
from listingflow.llm.whitening import fit_whitening, is_finite_vector
from listingflow.runtime import materialize, materialize_columns, new_shared_path
from listingflow.sources.outputs import JobOutput
from listingflow.sources.tables import read_table

TRAINING_MIX = MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
ENCODING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096
WHITENED_COMPONENTS = 8
# Scale (steps per unit) and zero point for fixed-point quantization of embeddings.
GRID_STEPS, GRID_ORIGIN = 1_024, 100_000


def _digest(parts: Column) -> Column:
    return sha2(array_join(parts, ","), 256)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a hash for the high-confidence kinds."""
    high_confidence_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        _digest(format_spans(filter_spans(*high_confidence_kinds))).alias(
            "base_sha256"
        ),
        array_join(format_spans("spans"), ",").alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def write_and_verify_tokens(
    documents_df: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files (to shared storage by default), then read them back to build an index with checksums."""
    spark = documents_df.sparkSession
    folder = folder or new_shared_path(spark, "token-files")
    write_token_files(
        documents_df, folder, tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    )
    tokens_df = read_token_files(spark, folder, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode all documents into token files and report each document's offset, length and checksum."""
    folder = JobOutput(spark, output_dir).new_path("token_files")
    return write_and_verify_tokens(
        read_table(spark, data_dir, "documents"), folder, tokenizer_dir
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell how much of each document repeats benchmark items, and which, so that evaluations stay honest."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    match_lengths = transform("matches", lambda match: match["end"] - match["start"])
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        _digest(col("items")).alias("items_sha256"),
        "contaminated",
        coalesce(array_max(match_lengths), lit(0)).alias("longest_match"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity, marking likely high-quality, non-toxic documents as ``kept``.

    The table has no URLs, so ``source`` is used as a proxy for the host and ``lang`` for the site section.
    """
    documents_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    scored_df = score_documents(
        documents_df,
        labels_df,
        col("source"),
        col("lang"),
        targets=("quality", "toxic"),
    )
    is_kept = (col("quality_score") >= 0.5) & (col("toxic_score") <= 0.5)
    return scored_df.select(
        "doc_id",
        "quality_score",
        "quality_prior",
        "toxic_score",
        "is_example",
        is_kept.alias("kept"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality rules guaranteed to reject at most 5% of good documents per language."""
    rule_results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return rule_results.rows.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those that exceed the model's context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document, along with its source's size and target."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set excluded from language model training. Null IDs are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def train_language_model(documents_df: DataFrame) -> LanguageModel:
    """Fit the language model on the documents that are not held out."""
    return fit_language_model(documents_df.filter(~is_held_out()))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and flag the holdout set for evaluation."""
    documents_df = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        documents_df, train_language_model(documents_df)
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, and report line counts and a hash of each remaining text."""
    deduplicated_df = drop_shared_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with one Merkle root over all documents and an inclusion proof for each."""
    return build_manifest(read_table(spark, data_dir, "documents"))


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = WHITENED_COMPONENTS
) -> DataFrame:
    """Quantize and whiten the embeddings, returning one row per vector and leading component.

    ``deviation`` is exactly n^2 times a vector's squared distance from the mean, and can be used to rank outliers.
    ``identity_error`` is measured on the whitened output. Vectors excluded by :func:`fit_whitening` produce no rows.
    """
    finite_df = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    quantized_df = materialize_columns(
        finite_df.select(
            "vec_id", quantize("embedding", GRID_STEPS, GRID_ORIGIN).alias("x")
        )
    )
    model = fit_whitening(quantized_df, components, "x")
    valid_df = quantized_df.filter(size("x") == len(model.mean))
    deviation = exact_squared_deviation(valid_df, "x", model.count).alias("deviation")
    whitened_df = materialize(
        valid_df.select("vec_id", deviation, model.whitened("x").alias("components"))
    )
    return whitened_df.select(
        "vec_id", "deviation", posexplode("components").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(array_literal(model.explained.tolist(), "double"), "place").alias(
            "explained"
        ),
        lit(model.identity_error(whitened_df, "components")).alias("identity_error"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate and the site template."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_words"
    )
