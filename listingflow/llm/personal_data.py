"""PII detection and redaction: regexes find candidate spans, validators check them, and context words adjust the score.

Detection is a single column expression, so it needs neither a shuffle nor a Python worker.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    conv,
    decode,
    encode,
    explode,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
)

from listingflow.llm.documents import select_texts, unique_column_name, whole_text

CONTEXT_CHARACTERS = 32
CONTEXT_WEIGHT = 0.35
# Context words indicating that the number or code after them is not PII.
NON_PII_CONTEXT_WORDS = (
    "checksum",
    "commit",
    "hash",
    "invoice",
    "isbn",
    "md5",
    "order",
    "serial",
    "sha1",
    "version",
)
# ISO 13616 country codes keyed by IBAN length. The length determines where an IBAN ends and the next word begins.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Access tokens identified by a documented prefix: cloud provider, code hosting, chat and payment service
# credentials, and JWTs.
TOKEN_FORMATS = (
    r"A[KS]IA[A-Z0-9]{16}",
    r"AIza[A-Za-z0-9_-]{35}",
    r"(?:gh[opsur]_|github_pat_|glpat-)[A-Za-z0-9_-]{20,}+",
    r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    r"sk(?:_live_|_test_|-)(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+",
    r"eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++",
)

_SPANS_TYPE = "array<struct<start:int,precedence:int,end:int,kind:string,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` must not match the empty string. ``marks`` is a prefilter: every match must contain one of its
    characters, and texts without any are skipped. A match that passes ``is_valid`` gets ``score`` as its base
    score. If ``certain`` is set, spans are reported regardless of their score.
    """

    kind: str
    pattern: str
    score: float
    context_words: tuple[str, ...]
    is_valid: Callable[[Column], Column] = isnotnull
    marks: str = "0123456789"
    certain: bool = False


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; Spark would re-evaluate it per element in an array function."""
    return transform(array(value), lambda bound: body(bound))[0]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum: with every second digit from the right doubled, the digit sum ends in 0."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN: with the first four characters moved to the end and A-Z mapped to 10-35, it is 1 modulo 97."""
    rotated = regexp_replace(replace(account, lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    remainder = aggregate(
        values, lit(0), lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97
    )
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _iban_pattern() -> str:
    """Build a regex that matches an IBAN by its country's length, falling back to groups of four characters."""
    country_patterns = [
        rf"(?:{'|'.join(countries.split())})..(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ]
    fallback_pattern = r"....(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{'|'.join([*country_patterns, fallback_pattern])})(?![A-Za-z0-9])"


def _is_card_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(12, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_ipv4(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ipv6(match: Column) -> Column:
    """Check for eight groups, or fewer with one '::'. A digit is required to exclude identifiers like 'face::add'."""
    groups = "[0-9A-Fa-f]+(?::[0-9A-Fa-f]+)"
    return match.rlike(
        f"^(?:{groups}{{7}}|(?:{groups}*)?::(?:{groups}*)?)$"
    ) & match.rlike("(?=.*[0-9]).*[^:]{3}")


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _has_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


# Possessive quantifiers keep the regex engine's stack shallow, and lookbehinds prevent retries inside a run that
# has already failed. Neither changes what is matched, but they keep matching time linear on long texts.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        context_words=("contact", "email", "mail", "write"),
        marks="@",
        certain=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        context_words=("address", "client", "host", "ip", "login"),
        is_valid=_is_ipv4,
        certain=True,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        score=0.65,
        context_words=("amex", "card", "credit", "debit", "mastercard", "visa"),
        is_valid=_is_card_number,
        certain=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.65,
        context_words=("call", "fax", "mobile", "phone", "tel"),
        is_valid=_is_phone,
        marks="+",
        certain=True,
    ),
    Recognizer(
        kind="iban",
        pattern=_iban_pattern(),
        score=0.9,
        context_words=("account", "bank", "iban", "transfer"),
        is_valid=passes_mod_97,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.4,
        context_words=("social security", "ssn", "taxpayer"),
        is_valid=_is_valid_ssn,
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![0-9+(-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.4,
        context_words=("call", "fax", "mobile", "phone", "tel"),
    ),
    Recognizer(
        kind="secret",
        pattern=r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{16,}+",
        score=0.25,
        context_words=(
            "api_key",
            "apikey",
            "bearer",
            "key",
            "password",
            "secret",
            "token",
        ),
        is_valid=_has_letters_and_digits,
    ),
    Recognizer(
        kind="access_token",
        pattern=rf"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{{15}})(?:{'|'.join(TOKEN_FORMATS)})(?![A-Za-z0-9])",
        score=0.9,
        context_words=("bearer", "key", "secret", "token"),
    ),
    Recognizer(
        kind="private_key",
        pattern=r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----(?:[^-]*+-----END [A-Z0-9 ]{11,40}-----)?",
        score=0.9,
        context_words=(),
        marks="-",
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![A-Za-z0-9:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{0,4}+(?![A-Za-z0-9:])",
        score=0.6,
        context_words=("address", "client", "host", "ip", "login"),
        is_valid=_is_ipv6,
        marks=":",
    ),
)


def _prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute prefix sums or maxima with a Hillis-Steele scan, in O(n log n) where appending would be O(n^2)."""
    levels = sequence(lit(0), floor(log2(size(values))).cast("int"))

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda x, index: combine(x, coalesce(get(acc, index - stride), lit(0)))
        )

    return aggregate(levels, values, scan_step)


def _score(recognizer: Recognizer, text_before: Column, text_after: Column) -> Column:
    """Adjust the base score by the nearest preceding context word; if there is none, a following one raises it."""

    def find_words(context: Column, words: Sequence[str]) -> Column:
        return regexp_extract_all(
            context,
            lit(rf"(?i)(?<!\p{{L}})(?:{'|'.join(words) or '(?!)'})(?!\p{{L}})"),
            0,
        )

    window_size = lit(CONTEXT_CHARACTERS)
    words_before = find_words(
        right(text_before, window_size),
        (*recognizer.context_words, *NON_PII_CONTEXT_WORDS),
    )
    nearest_word = get(
        concat(
            reverse(words_before),
            find_words(left(text_after, window_size), recognizer.context_words),
        ),
        0,
    )
    is_non_pii = lower(nearest_word).isin(*NON_PII_CONTEXT_WORDS).cast("int")
    score = recognizer.score + CONTEXT_WEIGHT * coalesce(1 - 2 * is_non_pii, lit(0))
    return F.round(least(greatest(score, lit(0.0)), lit(1.0)), 6)


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, precedence: int, min_score: float
) -> Column:
    """Find one recognizer's spans. Gaps and matches alternate, so their cumulative lengths give the end offsets."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            fields = {
                "start": end - F.length(matches[index]),
                "precedence": lit(precedence),
                "end": end,
                "kind": lit(recognizer.kind),
                "score": _score(recognizer, gaps[index], gaps[index + 1]),
            }
            return when(
                recognizer.is_valid(matches[index]),
                struct(*(v.alias(k) for k, v in fields.items())),
            )

        segment_lengths = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        spans = transform(
            _let(segment_lengths, lambda lengths: _prefix_scan(add, lengths)),
            build_span,
        )
        return F.filter(
            spans,
            lambda span: span["score"] >= (0.0 if recognizer.certain else min_score),
        )

    def matches_to_spans(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            _let(
                split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    return _let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return a text's PII spans as an array of (kind, start, end, score), sorted by start, then recognizer order."""
    empty_spans = array().cast(_SPANS_TYPE)
    spans_by_prefilter: dict[str, list[Column]] = {}
    for precedence, recognizer in enumerate(recognizers):
        spans = _find_recognizer_spans(text, recognizer, precedence, min_score)
        spans_by_prefilter.setdefault(recognizer.marks, []).append(
            coalesce(spans, empty_spans)
        )

    def contains_any(chars: str) -> Column:
        return (
            text.contains(chars) if len(chars) == 1 else text.rlike(rf"[\Q{chars}\E]")
        )

    span_arrays = [
        when(contains_any(chars), concat(*spans)).otherwise(empty_spans)
        for chars, spans in spans_by_prefilter.items()
    ]
    return transform(
        sort_array(concat(empty_spans, *span_arrays)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        ),
    )


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for every row. Offsets are in code points and ends are exclusive.

    Matches of the same kind are leftmost and non-overlapping, and a match that fails validation is dropped without a
    retry. Spans of different kinds may overlap; ties on start are broken by recognizer order. Null and empty texts
    have no spans. Duplicate rows and rows with a null id are each reported.
    """
    spans = personal_data_spans(col("text"), recognizers, min_score)
    # A generator's output is computed once per row, however often downstream expressions and filters reference it.
    texts_df = select_texts(documents).select(
        "doc_id", explode(array("text")).alias("text")
    )
    return texts_df.select("doc_id", explode(array(spans)).alias("spans"))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with one placeholder. ``spans`` must not be empty.

    The text is sliced as UTF-32 for constant-time indexing; in UTF-8 every slice would scan from the start.
    """

    def build_masked_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder consumes one BOM, so prepend one to preserve a leading U+FEFF in the slice.
            return decode(
                concat(
                    lit(BOM_UTF32_BE),
                    utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def mask_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, mask_segment), ""),
            slice_text(array_max(max_ends), F.length(text)),
        )

    max_ends = _let(
        transform(spans, lambda span: span["end"]),
        lambda ends: _prefix_scan(greatest, ends),
    )
    return _let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: _let(
            max_ends, lambda bound_ends: build_masked_text(utf32_bytes, bound_ends)
        ),
    )


def redact_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a placeholder such as '[EMAIL]'.

    Overlapping spans are merged and use the first span's placeholder. All rows and other columns are preserved,
    and texts without spans, including nulls, are unchanged. No shuffle is needed.
    """
    text_col, spans_col = (
        unique_column_name(documents, name) for name in ("whole_text", "spans")
    )
    texts_df = documents.withColumn(text_col, explode(array(whole_text())))
    spans_df = texts_df.withColumn(
        spans_col,
        explode(array(personal_data_spans(col(text_col), recognizers, min_score))),
    )
    redacted = when(
        size(spans_col) > 0, _mask_spans(col(text_col), col(spans_col))
    ).otherwise(col("text"))
    return spans_df.withColumn("text", redacted).drop(text_col, spans_col)
