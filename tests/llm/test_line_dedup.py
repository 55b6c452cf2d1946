"""Tests for line deduplication against Python and SQL reference implementations."""

import random
from collections import defaultdict

import pytest

from listingflow.llm.jobs import shared_line_report
from listingflow.llm.jobs_sql import SHARED_LINE_REPORT
from listingflow.llm.line_dedup import drop_shared_lines
from tests.helpers import assert_matches_sql, get_physical_plan
from tests.llm.corpora import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    table,
)


def reference_line_dedup(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        shared = [
            len(normalize(line)) >= 10
            and len(doc_ids_by_line[normalize(line)]) >= min_documents
            for line in lines
        ]
        retained_lines = [
            line
            for line, is_shared in zip(lines, shared)
            if not is_shared or doc_id in (None, min(doc_ids_by_line[normalize(line)]))
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("min_documents", [2, 40])
def test_line_dedup_matches_reference(spark, at_any_size, min_documents):
    lines = [
        "All rights reserved",
        " ALL RIGHTS RESERVED\r",
        "nine char",
        "ten chars!",
        "ÉCOLE du soir",
        "école du soir",
    ]
    lines += ["École DU soir", "", "\x0b", "😀" * 9, " All rights reserved"]
    rng = random.Random(2)
    samples = [
        [*rng.choices(lines, k=rng.randint(0, 5)), f"own line number {k}"]
        for k in range(150)
    ]
    rows = [(k, "\n".join(doc_lines[k % 2 :])) for k, doc_lines in enumerate(samples)]
    rows += [*make_edge_case_rows(), (None, lines[0]), (999, lines[0])]
    deduplicated = drop_shared_lines(table(spark, rows), min_documents)
    assert collect_sorted_tuples(deduplicated, *deduplicated.columns) == sort_rows(
        reference_line_dedup(rows, min_documents)
    )


def test_handles_empty_input(spark):
    assert drop_shared_lines(table(spark, [])).collect() == []


def test_report_matches_sql_without_python_udfs(spark, data_dir):
    report = shared_line_report(spark, data_dir)
    assert_matches_sql(report, data_dir, SHARED_LINE_REPORT, ["doc_id"])
    assert "Python" not in get_physical_plan(report)
