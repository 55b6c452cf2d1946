"""Tests for PII detection against reference regexes. All addresses, numbers and keys here are synthetic."""

import hashlib
import random
import re
import string

from listingflow.llm.jobs import personal_data_report
from listingflow.llm.personal_data import find_personal_data, redact_personal_data
from tests.helpers import get_physical_plan, read_pandas
from tests.llm.corpora import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    prose,
    table,
)


def digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(numbers):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(numbers))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(digits(match)) <= 19 and is_luhn_valid(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def reference_spans(text):
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(
            pattern, text if text and re.search("[0-9@]", text) else ""
        )
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_spans(spark, *texts):
    detections = (
        find_personal_data(table(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, text[span.start : span.end], span.score) for span in row.spans]
        for row, text in zip(detections, texts)
    ]


def test_base_detectors_match_reference_on_adversarial_text(spark):
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "0",
        "256",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "😀",
        "\n",
        "x",
    ]
    parts += [
        "+1 (555) 010-0199",
        "0000000000001.2.3.4",
        "99999999999999999999.1.1.1",
        "()",
        "5500005555555559",
    ]
    rng = random.Random(1)
    rows = [
        (k, "".join(rng.choices(parts, k=rng.randint(1, 14)))) for k in range(900)
    ] + make_edge_case_rows()
    detections = find_personal_data(table(spark, rows)).collect()
    actual = [
        (
            row.doc_id,
            [
                (s.kind, s.start, s.end)
                for s in row.spans
                if s.kind in REFERENCE_DETECTORS
            ],
        )
        for row in detections
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], reference_spans(row[1])) for row in rows
    )


def test_validates_candidates_by_checksum_and_context(spark):
    key = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "IBAN BE68 5390 0754 7034 BIC GEBABEBB": ["iban"],
        "DE89370400440532013000 250 EUR": ["iban"],
        "my SSN is 123-45-6789": ["ssn"],
        "part 123-45-6789": [],
        "my SSN is 666-45-6789": [],
        "call (555) 010-0199": ["local_phone"],
        "size 555 010 0199": [],
        f"token = '{key}'": ["secret"],
        f"commit {key} adds a key": [],
    }
    assert [
        [kind for kind, _, _ in spans] for spans in collect_spans(spark, *cases)
    ] == list(cases.values())


def test_extended_detectors_find_injected_spans_without_false_positives(spark):
    rng = random.Random(3)

    def make_random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    def make_iban():
        account = make_random_string(string.digits, 18)
        return f"DE{98 - int(f'{account}131400') % 97:02}{account}"

    alnum = string.ascii_letters + string.digits
    factories = {
        "iban": lambda: ("", make_iban()),
        "ssn": lambda: (
            "ssn ",
            f"{rng.randint(100, 665)}-{rng.randint(10, 99)}-{rng.randint(1_000, 9_999)}",
        ),
        "local_phone": lambda: (
            "call ",
            f"{rng.randint(200, 999)}-555-01{make_random_string(string.digits, 2)}",
        ),
        "secret": lambda: (
            rng.choice(["key ", "password="]),
            f"{make_random_string(alnum, rng.randint(15, 40))}7",
        ),
        "access_token": lambda: (
            "",
            rng.choice(
                [
                    f"ghp_{make_random_string(alnum, 35)}1",
                    f"AKIA{make_random_string(alnum.upper(), 15)}2",
                ]
            ),
        ),
        "private_key": lambda: (
            "",
            f"-----BEGIN {rng.choice(['', 'RSA ', 'OPENSSH '])}PRIVATE KEY-----",
        ),
        "ipv6": lambda: (
            "",
            "2001:db8:"
            + rng.choice([":", "0:a:b:c:d:"])
            + make_random_string("0123456789abcdef", 4),
        ),
    }
    injected = [
        (kind, *factory()) for kind, factory in factories.items() for _ in range(40)
    ]
    suffixes = ["", ".", " for the order", " to order", ", version two"]
    texts = [
        f"{prose(k, 9)} {context}{span}{rng.choice(suffixes)}"
        for k, (_, context, span) in enumerate(injected)
    ]
    negatives = [
        "at 12:30:45 face::add a[1::2]",
        "0a:1b:2c:3d:4e:5f",
        "sk-learn-style-estimators 2",
        "key ---- 1",
    ]
    actual = [
        [span[:2] for span in spans]
        for spans in collect_spans(spark, *texts, *negatives)
    ]
    assert actual == [[(kind, span)] for kind, _, span in injected] + [[]] * len(
        negatives
    )


def test_context_adjusts_base_detector_score_without_dropping_span(spark):
    boosted, neutral, penalized = collect_spans(
        spark, "host 10.0.0.1", "at 10.0.0.1", "version 10.0.0.1"
    )
    assert [spans[0][2] for spans in (boosted, neutral, penalized)] == [0.95, 0.6, 0.25]


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(spark):
    digit_spans, dotted_spans, letter_spans, repeated_spans = collect_spans(
        spark,
        "1 " * 300_000,
        "a@b" + ".c" * 100_000,
        "a" * 500_000 + "@",
        "é a@b.c " * 30_000,
    )
    assert not digit_spans and not letter_spans and len(dotted_spans[0][1]) == 200_003
    assert len(repeated_spans) == 30_000 and {
        text for _, text, _ in repeated_spans
    } == {"a@b.c"}


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        "a@b.c": "[EMAIL]",
        "\ufeff😀 a@b.c\ufeffé, host 10.0.0.1.": "\ufeff😀 [EMAIL]\ufeffé, host [IP].",
        "to a@10.0.0.1.x.10.0.0.2.y or 4111 1111 1111 1111@b.c!": "to [EMAIL] or [CARD]!",
        "4111 1111 1111 1112": "4111 1111 1111 1112",
        "é a@b.c " * 30_000: "é [EMAIL] " * 30_000,
    }
    documents, expected = (
        table(spark, [*enumerate(texts), *make_edge_case_rows()])
        for texts in (cases, cases.values())
    )
    redacted = redact_personal_data(documents)
    assert redacted.columns == documents.columns and "Python" not in get_physical_plan(
        redacted
    )
    assert collect_sorted_tuples(redacted, "*") == collect_sorted_tuples(expected, "*")


def test_handles_empty_input(spark):
    assert find_personal_data(table(spark, [])).collect() == []
    assert redact_personal_data(table(spark, [])).collect() == []


def test_report_hashes_spans_without_python_udfs(spark, data_dir):
    report = personal_data_report(spark, data_dir)
    texts = read_pandas(data_dir, "documents").set_index("doc_id").text
    rows = report.collect()
    assert (
        len(rows) == len(texts)
        and sum(row.n_card for row in rows)
        and "Python" not in get_physical_plan(report)
    )
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
