"""Tests for source mixing: hand-computed targets and sampling properties."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from listingflow.llm.documents import document_key, uniform
from listingflow.llm.jobs import TRAINING_MIX, source_mix_report
from listingflow.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.helpers import read_pandas
from tests.llm.corpora import collect_sorted_tuples, make_edge_case_rows, prose, table


def make_source_rows(**counts):
    sources = [
        None if source == "null" else source
        for source, count in counts.items()
        for _ in range(count)
    ]
    return [(k, prose(k, 10), "aa", source) for k, source in enumerate(sources)]


def assert_near_targets(plan):
    for _, group in plan.groupby("source", dropna=False):
        assert (
            abs((group["size"] * group.copies).sum() - group.target.iloc[0])
            <= group["size"].max() / 2 + 1e-6
        )
        assert group.copies.max() - group.copies.min() <= 1 and group.copies.max() <= 2
        assert set(group.source_size) == {group["size"].sum()}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, at_any_size):
    # Split 3,000 words by weights 3, 1, 2, 3. Z is capped first; its excess pushes é and the null source to their caps.
    plan = plan_mix(
        table(spark, make_source_rows(Z=10, a=80, é=50, null=60)), TRAINING_MIX
    ).toPandas()
    assert dict(zip(plan.source, plan.target)) == pytest.approx(
        {"Z": 200, "a": 600, "é": 1_000, None: 1_200}
    )
    assert_near_targets(plan)


def test_plan_is_independent_of_partitioning_and_row_order(spark, configure):
    rows = make_source_rows(hot=300, cold=40, other=60)
    baseline = collect_sorted_tuples(
        plan_mix(table(spark, rows, 1), TRAINING_MIX), "doc_id", "copies"
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        collect_sorted_tuples(
            plan_mix(table(spark, rows[::-1], 7), TRAINING_MIX), "doc_id", "copies"
        )
        == baseline
    )


def test_sampling_probability_follows_quality_weights(spark):
    documents = table(spark, make_source_rows(web=4_000, unwanted=5)).withColumn(
        "grade", 1 + 3 * (col("doc_id") % 2)
    )
    sampled = (
        plan_mix(documents, MixConfig({"web": 1}, scale=0.1, quality="grade"))
        .where("copies > 0")
        .toPandas()
    )
    assert set(sampled.source) == {"web"} and len(sampled) in (400, 401)
    assert (sampled.doc_id % 2).mean() == pytest.approx(0.79, abs=0.06)


def test_mix_contains_planned_copies_of_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (777, None, "aa", "wordless"),
        *make_source_rows(books=30),
    ]
    documents = table(spark, rows)
    plan = plan_mix(documents, TRAINING_MIX)
    mixed = mix_sources(documents, TRAINING_MIX)
    assert mixed.columns == documents.columns and plan.count() == len(rows) - 1
    assert_near_targets(plan.toPandas())
    planned = Counter(
        (row.doc_id, "size") for row in plan.collect() for _ in range(row.copies)
    )
    assert (
        Counter(collect_sorted_tuples(mixed, "doc_id", "size")) == planned
        and (777, "size") not in planned
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert mix_sources(table(spark, []), TRAINING_MIX).collect() == []
    with pytest.raises(ValueError, match="weights"):
        MixConfig([1, -1])


def test_report_has_expected_sizes_and_targets(spark, data_dir):
    report = (
        source_mix_report(spark, data_dir).toPandas().set_index("doc_id").sort_index()
    )
    sizes = (
        read_pandas(data_dir, "documents")
        .set_index("doc_id")
        .text.map(lambda text: len(text.encode().split()))
    )
    assert report["size"].equals(sizes.sort_index()) and report.taken.equals(
        report["size"] * report.copies
    )
    assert report.groupby("source").target.first().sum() == pytest.approx(
        1.5 * sizes.sum()
    )
    assert_near_targets(report)


def test_selects_smallest_sampling_keys_and_breaks_ties_by_id(spark):
    documents = table(
        spark, [(k, prose(k, 5 + k % 9), "aa", "ab"[k % 2]) for k in range(120)]
    )
    documents = documents.withColumn(
        "q", expr("if(source = 'a', 1 + doc_id % 7, double('inf'))")
    )
    uniform_draws = dict(
        documents.select("doc_id", uniform(lit(0), document_key())).collect()
    )
    expected = {}
    total_words = sum(5 + k % 9 for k in range(120))
    for doc_ids, weight in ((range(0, 120, 2), 2), (range(1, 120, 2), 1)):
        epochs, remaining = divmod(
            1.2 * total_words * weight / 3, sum(5 + k % 9 for k in doc_ids)
        )
        for k in sorted(
            doc_ids,
            key=lambda k: (
                0 if k % 2 else -math.log(uniform_draws[k]) / (1 + k % 7),
                k,
            ),
        ):
            expected[k], remaining = epochs + (
                (5 + k % 9) / 2 < remaining
            ), remaining - (5 + k % 9)
    plan = plan_mix(
        documents, MixConfig({"a": 2, "b": 1}, scale=1.2, max_epochs=2, quality="q")
    )
    assert dict(plan.select("doc_id", "copies").collect()) == expected
