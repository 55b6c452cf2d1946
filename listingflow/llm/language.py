"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. The correct language yields
long matches and therefore few phrases. Each phrase costs the bits of a pointer into that reference plus one
byte, which makes references of different sizes comparable, and the language with the lowest cost is predicted.

A text in an unknown language still gets a prediction, but its phrases are far shorter than expected for the predicted
language, which lowers the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, greatest

from listingflow.llm import blocks
from listingflow.llm.documents import (
    select_texts,
    uniform,
    unique_column_name,
    whole_text,
)
from listingflow.llm.suffix_automaton import (
    PADDING_BYTE,
    build_automaton,
    count_phrases,
)
from listingflow.operators.joins import Lookup
from listingflow.runtime import core_count, repartition_if_small

UNDETERMINED = "und"
# Total reference size across all languages. An automaton takes up to 27 bytes per byte of its reference.
MAX_REFERENCE_BYTES = 8 << 20
# Texts are split into segments of this many bytes for vectorized parsing. Phrases can span segment boundaries.
SEGMENT_BYTES = 256

_LETTER_PATTERN = r"\p{L}"
_LETTER_BYTE_TABLE = blocks.make_normalization_table(bytes.isalpha)
_BLOCK_BYTES = 4 << 20
# Raw phrase costs are overconfident, so a cost lower by this many bits only makes a language twice as likely.
_BITS_PER_DOUBLING = 8
_AUTOMATA_SCHEMA = (
    "lang string, reference_bytes long, usual_phrase double, automaton binary"
)


def _segment_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to space-prefixed lowercase words and return fixed-length segments with per-text offsets."""
    words, word_offsets = blocks.split_words(pc.utf8_lower(texts), _LETTER_BYTE_TABLE)
    letters, letter_offsets = blocks.as_bytes(words)
    normalized = np.insert(letters, letter_offsets[:-1], ord(" "))
    offsets = letter_offsets[word_offsets] + word_offsets
    lengths = np.diff(offsets)
    padded = np.insert(
        normalized, np.repeat(offsets[1:], -lengths % SEGMENT_BYTES), PADDING_BYTE
    )
    return padded.reshape(-1, SEGMENT_BYTES), blocks.lengths_to_offsets(
        -(-lengths // SEGMENT_BYTES)
    )


def _count_characters(content: np.ndarray) -> np.ndarray:
    """Count UTF-8 characters along the last axis, ignoring padding."""
    return np.count_nonzero(
        (content & 0xC0 != 0x80) & (content != PADDING_BYTE), axis=-1
    )


def _expected_phrase_length(reference: bytes) -> float:
    """Estimate characters per phrase on unseen text by parsing the second half of the reference against the first."""
    half = (len(reference) + 1) // 2
    holdout = np.frombuffer(reference[-half:], np.uint8)
    (phrase_count,) = count_phrases(
        build_automaton(reference[:half]), holdout[:, None], np.zeros(1, bool)
    )
    return max(1.0, float(_count_characters(holdout) / max(1, phrase_count)))


@dataclass(frozen=True)
class LanguageModel:
    """One (name, reference size, expected phrase length, automaton) tuple per language, sorted by name."""

    automata: tuple[tuple[str, int, float, bytes], ...]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table."""
        spark.createDataFrame(list(self.automata), _AUTOMATA_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        return cls.of(spark.read.schema(_AUTOMATA_SCHEMA).parquet(path))

    @classmethod
    def of(cls, automata: DataFrame) -> LanguageModel:
        """Build a model by collecting a DataFrame with one row per language."""
        rows = automata.fillna(1.0, "usual_phrase").collect()
        return cls(
            tuple(
                sorted((*metadata, bytes(automaton)) for *metadata, automaton in rows)
            )
        )

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for a non-null text column."""
        broadcast = spark.sparkContext.broadcast(self.automata)
        return blocks.map_blocks(
            text,
            "lang_pred string, score double",
            lambda: lambda texts: _predict(broadcast.value, texts),
            _BLOCK_BYTES,
        )


def _predict(
    automata: tuple[tuple[str, int, float, bytes], ...], texts: pa.Array
) -> pa.Array:
    if not automata:
        return blocks.to_struct_array(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    segments, offsets = _segment_texts(texts)
    transposed = np.ascontiguousarray(segments.T)
    is_continuation = ~blocks.run_start_mask(blocks.offsets_to_row_ids(offsets))
    names, sizes, phrase_lengths, packed = zip(*automata)
    phrases = np.array(
        [
            blocks.row_sums(
                count_phrases(automaton, transposed, is_continuation), offsets
            )
            for automaton in packed
        ]
    )
    bits = phrases * (8 + np.log2(1 + np.array(sizes)))[:, None]
    best = bits.argmin(axis=0)
    expected = np.maximum(
        blocks.row_sums(_count_characters(segments), offsets)
        / np.array(phrase_lengths)[best],
        1,
    )
    fit = (expected / np.maximum(phrases[best, np.arange(len(texts))], expected)) ** 2
    labels = pa.array(names).take(best)
    scores = fit / np.exp2((bits.min(axis=0) - bits) / _BITS_PER_DOUBLING).sum(0)
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
    return blocks.to_struct_array(
        lang_pred=pc.if_else(has_letter, labels, UNDETERMINED),
        score=pc.if_else(has_letter, scores, 0.0),
    )


def fit_language_model(
    labelled: DataFrame, sample_rows: int = 200, reference_bytes: int = 1 << 15
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring duplicates and rows without a language or any letters.

    About ``sample_rows`` texts per language are sampled by hash. The reference is then a sample of
    ``reference_bytes`` from all their segments, so that no single long text dominates. Any number of languages is
    supported, since their references share ``MAX_REFERENCE_BYTES``, which bounds the model size.
    """
    examples = labelled.select(
        col("lang").cast("string").alias("lang"), whole_text().alias("text")
    )
    examples = examples.filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(_LETTER_PATTERN)
    )
    rate = greatest(
        sample_rows / approx_count_distinct("text"), F.min(uniform(col("text")))
    )
    rates = Lookup.of(examples.groupBy("lang").agg(rate.alias("rate")))
    if not (num_languages := rates.rows.count()):
        return LanguageModel(())
    reference_bytes = min(reference_bytes, max(1, MAX_REFERENCE_BYTES // num_languages))

    def fit_language(sample: pa.Table) -> pa.Table:
        segments, _ = _segment_texts(sample["text"].combine_chunks())
        distinct = {
            segment.tobytes().rstrip(bytes([PADDING_BYTE])) for segment in segments
        }
        reference = bytes([PADDING_BYTE]).join(
            sorted(distinct, key=xxhash.xxh64_intdigest)
        )[:reference_bytes]
        stats = {
            "reference_bytes": [len(reference)],
            "usual_phrase": [_expected_phrase_length(reference)],
        }
        return pa.table(
            {
                "lang": sample["lang"][:1],
                **stats,
                "automaton": [build_automaton(reference)],
            }
        )

    sample = (
        rates.attach(examples, ["lang"])
        .filter(uniform(col("text")) <= col("rate"))
        .distinct()
    )
    by_language = sample.repartition(
        min(num_languages, core_count(labelled.sparkSession)), "lang"
    ).groupBy("lang")
    return LanguageModel.of(by_language.applyInArrow(fit_language, _AUTOMATA_SCHEMA))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row.

    The score is the normalized likelihood of the predicted language. If the text's phrases are shorter than expected
    for that language (capped at the text length), the score is multiplied by the square of that ratio, so unknown
    scripts and gibberish score near 0.

    Predictions depend only on the text, and ties are broken by language name. A text that is null or has no letters is
    'und' with score 0, as is every text if the model is empty. Duplicate rows and rows with a null id are
    all returned. No shuffle is required.
    """
    prediction = model.predict(documents.sparkSession, col("text"))
    return (
        select_texts(documents)
        .select("doc_id", prediction.alias("prediction"))
        .select("doc_id", "prediction.*")
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (default: any except 'und').

    An empty model cannot classify text, so by default it only drops rows without any letters.
    """
    if not model.automata and languages is None:
        return documents.filter(whole_text().rlike(_LETTER_PATTERN))
    temp_col = unique_column_name(documents, "prediction")
    scored = repartition_if_small(documents, "doc_id").withColumn(
        temp_col, model.predict(documents.sparkSession, whole_text())
    )
    lang = col(temp_col)["lang_pred"]
    score = col(temp_col)["score"]
    is_allowed = lang != UNDETERMINED if languages is None else lang.isin(languages)
    return scored.filter(is_allowed & (score >= min_score)).drop(temp_col)
