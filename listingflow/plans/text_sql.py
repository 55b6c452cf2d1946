"""DuckDB SQL equivalents of the jobs in :mod:`listingflow.plans.text`."""

from listingflow.plans.common_sql import (
    ALL_ADS,
    CATEGORIES,
    JOINED_PARAMS,
    MODEL_ADS,
    WHITE_SPACE,
    ad_text,
    clean_description,
    expand_template,
    split_sequence_words,
    split_on_whitespace,
)
from listingflow.plans.encodings_sql import LABEL_CODES
from listingflow.plans.tabular_sql import PRICE_VARIANTS

_WORD = r"[\pL\pN_]"
_SOCIAL_TOKEN = (
    rf"https?://[^{WHITE_SPACE}]+|[:;=]-?[()dp]|<[^<>{WHITE_SPACE}]+>|[#@]{_WORD}+|\d+(?:[.,:/-]\d+)+"
    rf"|{_WORD}+(?:[''-]{_WORD}+)*|\.\.+|[^{WHITE_SPACE}]"
)


def _social_tokens(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '{_SOCIAL_TOKEN}')"


def _word_tokens(null_text: str) -> str:
    return f"regexp_extract_all(lower(coalesce(description, '{null_text}')), '{_WORD}{_WORD}+')"


def _term_counts(ads: str, tokens: str, longest: int) -> str:
    """Build a subquery that counts the occurrences of each n-gram per ad."""
    ngrams = expand_template(
        "[array_to_string(t[i : i + $ - 1], ' ') FOR i IN range(1, len(t) - $ + 2)]",
        range(1, longest + 1),
    )
    return f"""(
        SELECT split, row_no, item_id, term, count(*) AS times
        FROM (SELECT *, unnest(flatten([{ngrams}])) AS term FROM (SELECT *, {tokens} AS t FROM {ads}))
        GROUP BY ALL
    )"""


def _tfidf(
    tokens: str,
    max_terms: int,
    longest: int = 3,
    max_share: float = 0.9,
    sublinear: bool = False,
) -> str:
    raw_weight = (
        "(1 + ln(times)) * (ln(docs / df) + 1)"
        if sublinear
        else "times * (ln((1 + docs) / (1 + df)) + 1)"
    )
    return f"""
        WITH counts AS MATERIALIZED {_term_counts(MODEL_ADS, tokens, longest)}, vocabulary AS (
            SELECT term, count(*) AS df, (SELECT count(*) FROM ads_train) AS docs
            FROM counts WHERE split = 'train' GROUP BY term
            HAVING df BETWEEN 5 AND {max_share} * (SELECT count(*) FROM ads_train)
            ORDER BY sum(times) DESC, term LIMIT {max_terms}
        )
        SELECT split, item_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY split, item_id)) AS weight
        FROM (SELECT *, {raw_weight} AS raw FROM counts JOIN vocabulary USING (term))
    """


TEXT_CORPUS = f"""
SELECT split, row_no, item_id, {split_sequence_words(ad_text())} AS words, len(words)::INT AS word_total FROM {ALL_ADS}
"""

CORPUS_ROW_RANGE = """
SELECT row_number() OVER (ORDER BY row_no) AS row_position, row_no, item_id, param_1, param_2, param_3, title,
    description
FROM ads_train_active QUALIFY row_position BETWEEN 301 AND 1300
"""

SOCIAL_TOKENS = f"""SELECT split, item_id, {_social_tokens("coalesce(description, '')")} AS tokens FROM {MODEL_ADS}"""

TOP_TERMS = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_count, total_count
FROM (
    SELECT term, count(*) AS doc_count, sum(times)::BIGINT AS total_count
    FROM {_term_counts(ALL_ADS, _word_tokens("nan"), 3)} GROUP BY term
    HAVING doc_count BETWEEN 5 AND 0.9 * (SELECT count(*) FROM {ALL_ADS})
    ORDER BY total_count DESC, term LIMIT 10000
)
"""

DESCRIPTION_TFIDF = _tfidf(_word_tokens("nan"), 10_000)
SUBLINEAR_TFIDF = _tfidf(_word_tokens(""), 50_000, longest=5, sublinear=True)

MULTI_FIELD_TFIDF = f"""
SELECT split, item_id, field, term, (dense_rank() OVER (ORDER BY place, term) - 1)::INT AS column_no, weight
FROM (
    SELECT 'title' AS field, 1 AS place, * FROM ({_tfidf(_social_tokens("coalesce(title, '')"), 10_000, max_share=1)})
    UNION ALL SELECT 'description', 2, * FROM ({_tfidf(_social_tokens(clean_description("")), 50_000)})
    UNION ALL SELECT 'params', 3, * FROM ({_tfidf(_social_tokens(JOINED_PARAMS), 50_000)})
)
"""

_DESCRIPTION_WORDS = f"""(
    SELECT split, split_rank, row_no, item_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT *, {split_sequence_words("coalesce(description, 'nan')")} AS words FROM {MODEL_ADS})
)"""

WORD_INDEX = f"""
SELECT word, (row_number() OVER (ORDER BY count(*) DESC, min([split_rank, row_no, place])))::INT AS word_id,
    count(*) AS word_count, count(DISTINCT (split, row_no)) AS doc_count
FROM {_DESCRIPTION_WORDS} GROUP BY word
"""

WORD_ID_SEQUENCES = f"""
SELECT split, item_id, deal_probability AS label, list_concat([0 FOR i IN range(100)], ids)[-100:] AS word_ids
FROM {MODEL_ADS} LEFT JOIN (
    SELECT split, item_id, list(word_id ORDER BY place) AS ids
    FROM {_DESCRIPTION_WORDS} JOIN ({WORD_INDEX}) USING (word) WHERE word_id < 100000 GROUP BY ALL
) USING (split, item_id)
"""

NAMED_MODEL_INPUTS = f"""
SELECT split, item_id, label, struct_pack(
    "text" := word_ids, {expand_template("$ := $_code", CATEGORIES[:6])},
    price := price_non_tree, item_seq_number := ln(1 + item_seq_number::DOUBLE)
) AS inputs
FROM {MODEL_ADS}
JOIN ({WORD_ID_SEQUENCES}) USING (split, item_id)
JOIN ({LABEL_CODES}) USING (split, item_id)
JOIN ({PRICE_VARIANTS}) USING (split, item_id)
"""

EMBEDDING_MATRIX = f"""
WITH words AS MATERIALIZED ({WORD_INDEX})
SELECT word_id::INT AS word_id, word, embedding IS NOT NULL AS found,
    coalesce(embedding, [0::FLOAT FOR i IN range(300)]) AS embedding
FROM (SELECT unnest(range(least(100000, count(*)) + 2)) AS word_id FROM words)
LEFT JOIN (SELECT * FROM words WHERE word_id < 100000) USING (word_id)
LEFT JOIN word_vectors USING (word)
"""

WEIGHT_ROWS_BY_WORD = f"SELECT word, word_id, embedding FROM ({WORD_INDEX}) JOIN embeddings ON vec_id = word_id"


def _pooled(tokens: str, pooled_columns: str) -> str:
    return f"""
        SELECT split, item_id, coalesce(len(vectors), 0)::INT AS known_words, {pooled_columns}
        FROM {MODEL_ADS} LEFT JOIN (
            SELECT split, item_id, any_value(numbers) AS vectors,
                list(list_avg(numbers) ORDER BY place) AS means, list(list_max(numbers) ORDER BY place) AS maxima
            FROM (
                SELECT split, item_id, place, list(x::DOUBLE) AS numbers
                FROM (SELECT split, item_id, unnest({tokens}) AS word FROM {MODEL_ADS})
                JOIN (SELECT word, unnest(embedding) AS x, unnest(range(300)) AS place FROM word_vectors) USING (word)
                GROUP BY ALL
            ) GROUP BY split, item_id
        ) USING (split, item_id)
    """


MEAN_DESCRIPTION_VECTORS = _pooled(
    split_on_whitespace(clean_description()), "means AS embedding"
)
POOLED_TEXT_VECTORS = _pooled(
    split_sequence_words(ad_text("nan")), "means || maxima AS pooled"
)
