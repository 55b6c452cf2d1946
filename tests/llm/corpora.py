"""Small test corpora made entirely of synthetic text."""

import random

import pyarrow as pa

SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "document",
    "copies",
    "rank",
    "prediction",
    "size",
    "score",
    "spans",
    "fingerprint",
    "n_words",
    "kept",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c",
    "one",
    "Two Words",
    "ÀÉÎ İ ß ǅ Straße K",
    "a b c\u0085d\x1ce\x00f",
    "😀 emoji 👩‍👩‍👧 é",
    "日本語のテキスト と 中文",
    "12345 !!! ...",
    "line one\nline two\r\n\nline one\n",
    "<|endoftext|> <s> ▁ ▁▁x <0x0A>",
    "spam " * 3_000,
    "x" * 30_000,
)

_SYLLABLES = {
    "aa": "ka ki ku ta ti na ni ma mo ra".split(),
    "bb": "sch berg ung ach ein tz keit lich ü ß".split(),
    "cc": "ля во про ст ка ние ом жи ть ый".split(),
}


def prose(seed, num_words=80, lang="aa"):
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


# Exceeds the text block size of every operator.
HUGE_TEXT = " ".join([prose("huge", 40_000)] * 18)


def table(spark, rows, num_partitions=3):
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples, adding ``CONFLICTING_COLUMNS``."""
    records = [
        dict(zip(SCHEMA.names, (*row, *(None, None, "aa", "web")[len(row) :])))
        for row in rows
    ]
    documents = pa.Table.from_pylist(records, SCHEMA)
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(name, pa.repeat(name, len(documents)))
    return spark.createDataFrame(documents).repartition(num_partitions)


def make_edge_case_rows(first_id=1_000):
    """Return rows covering the edge-case texts, a duplicate row, an ID with two texts, and null ID, lang and source."""
    rows = [(first_id + k, text, "aa", "web") for k, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(first_id + 50, prose("twice"), "aa", "web")] * 2
    rows += [(first_id + 51, prose(seed), "aa", "web") for seed in ("left", "right")]
    return [
        *rows,
        (None, prose("nameless"), "aa", "web"),
        (first_id + 52, prose("bare"), None, None),
        (None,) * 4,
    ]


def collect_sorted_tuples(df, *columns):
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)
