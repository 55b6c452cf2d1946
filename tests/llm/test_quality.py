"""Tests for the quality rules and classifier. All low-quality and toxic examples here are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from listingflow.llm.documents import uniform
from listingflow.llm.jobs import quality_rule_verdicts, quality_scores
from listingflow.llm.quality_classifier import (
    score_documents,
    url_host,
    url_section,
    with_site_scores,
)
from listingflow.llm.quality_rules import (
    CALIBRATION_STEPS,
    CalibrationGuarantee,
    max_allowed_rejections,
    apply_quality_rules,
)
from listingflow.llm.text_shape import RATIO_COLUMNS, compute_text_stats
from listingflow.sources.tables import read_table
from tests.helpers import read_pandas
from tests.llm.corpora import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    prose,
    table,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    metrics = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return *metrics, n_repeat_words, len(words) < 50 or 2 * n_repeat_words > len(words)


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


def make_junk_text(seed):
    return prose(seed).replace(" ", "### ")


@pytest.mark.parametrize(
    ("trials", "rate"), [(0, 0.05), (58, 0.05), (59, 0.05), (400, 0.05), (300, 0.3)]
)
def test_max_allowed_rejections_matches_exact_binomial_tail(trials, rate):
    def binomial_cdf(count):
        return sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(count + 1)
        )

    allowed = max_allowed_rejections(trials, rate, 0.05)
    assert binomial_cdf(allowed) <= 0.05 < binomial_cdf(allowed + 1)


def test_computes_base_metrics_and_falls_back_to_base_rules_with_too_few_labels(spark):
    rng = random.Random(5)
    parts = ["a", "é", "#", " ", " ", "\n", "\r", "b c"]
    rows = [(k, "".join(rng.choices(parts, k=rng.randint(0, 200)))) for k in range(200)]
    rows += [
        *make_edge_case_rows(),
        *((2_000 + k, make_junk_text(k)) for k in range(9)),
    ]
    labels = make_labels_df(
        spark,
        [
            *((2_000 + k, 0) for k in range(9)),
            (1_050, 1),
            (1_050, 0),
            (None, 1),
            (3, None),
        ],
    )
    result = apply_quality_rules(table(spark, rows), labels).rows
    expected = [
        (
            row[0],
            *reference_base_metrics(row[1]),
            not reference_base_metrics(row[1])[-1],
        )
        for row in rows
    ]
    assert collect_sorted_tuples(
        result, "doc_id", *BASE_METRIC_COLUMNS, "kept"
    ) == sort_rows(expected)


def test_stratum_with_junk_like_positives_gets_looser_cutoffs(spark, at_any_size):
    rows = [(k, prose(k), "prose") for k in range(400)] + [
        (k, make_junk_text(k), "prose") for k in range(400, 1_200)
    ]
    rows += [
        (k, make_junk_text(k) if k % 2 else prose(k), "code")
        for k in range(1_200, 1_500)
    ] + [(1_500, make_junk_text(0), "unseen")]
    labels = make_labels_df(
        spark, [(k, int(not 400 <= k < 1_200)) for k in range(1_500)]
    )
    result = apply_quality_rules(
        table(spark, rows), labels, CalibrationGuarantee(min_labels=100)
    )
    certificates = {row.stratum: row for row in result.certificates.collect()}
    assert certificates["code"].step < certificates["prose"].step == CALIBRATION_STEPS
    assert all(
        row.n_rejected <= max_allowed_rejections(row.n_good, 0.05, 0.05 / 3)
        for row in certificates.values()
    )
    rejected = {
        row.doc_id: row.failed_rules for row in result.rows.where("NOT kept").collect()
    }
    assert (
        all("symbols" in rejected[k] for k in range(400, 1_200))
        and 1_500 not in rejected
    )
    assert (
        sum(k < 400 for k in rejected) <= 20 and sum(k >= 1_200 for k in rejected) <= 15
    )


def test_rule_verdicts_match_reference_metrics_and_labels(spark, data_dir, large_dir):
    verdicts = quality_rule_verdicts(spark, data_dir)
    documents = read_pandas(data_dir, "documents")
    expected = [
        (doc_id, *reference_base_metrics(text))
        for doc_id, text in zip(documents.doc_id, documents.text)
    ]
    assert collect_sorted_tuples(verdicts, "doc_id", *BASE_METRIC_COLUMNS) == sort_rows(
        expected
    )
    labels = read_table(spark, data_dir, "labels")
    pooled = apply_quality_rules(
        read_table(spark, data_dir, "documents"),
        labels,
        CalibrationGuarantee(min_labels=200),
    ).rows
    for rows, input_dir in (
        (pooled, data_dir),
        (quality_rule_verdicts(spark, large_dir), large_dir),
    ):
        kept_by_label = (
            rows.where("NOT base_failed")
            .toPandas()
            .merge(read_pandas(input_dir, "labels"))
            .groupby("quality")
            .kept
        )
        assert kept_by_label.mean()[1] > 0.97 and kept_by_label.mean()[0] < 0.2


def test_strata_are_calibrated_independently_or_fall_back_to_base_rules(spark):
    sizes = {"large": 900, "small": 60, None: 500}
    rng = random.Random(2)
    strata = [name for name, size in sizes.items() for _ in range(size)]
    symbol_counts = [
        rng.randint(0, 30) if k % 3 else rng.randint(15, 79) for k in range(len(strata))
    ]
    rows = [
        (k, prose(k).replace(" ", "# ", symbol_counts[k]), name)
        for k, name in enumerate(strata)
    ]
    documents = table(spark, [*rows, (-1, make_junk_text(0), "unlabelled")])
    result = apply_quality_rules(
        documents, make_labels_df(spark, [(k, min(k % 3, 1)) for k in range(len(rows))])
    )
    documents_pdf = documents.select(
        "doc_id", "text", "lang", (uniform(col("doc_id")) >= 1 / 3).alias("tests")
    ).toPandas()
    stats = compute_text_stats(pa.array(list(documents_pdf.text)))

    def get_rejection_mask(step):
        cutoffs = {
            rule: 1 - (1 - cutoff) * step / CALIBRATION_STEPS
            for rule, cutoff in result.proposed_cutoffs.items()
        }
        ratios = {
            rule: stats[numerator] / np.maximum(stats[denominator], 1)
            for rule, (numerator, denominator) in RATIO_COLUMNS.items()
        }
        return np.any(
            [ratios[rule] > cutoffs[rule] + 1e-12 for rule in RATIO_COLUMNS], axis=0
        )

    expected = {}
    for name, group in documents_pdf.groupby("lang", dropna=False):
        positives = group.index[
            group.tests & (group.doc_id % 3 > 0) & (group.doc_id > 0)
        ]
        allowed = max_allowed_rejections(len(positives), 0.05, 0.05 / 2)
        step = sum(
            get_rejection_mask(step)[positives].sum() <= allowed
            for step in range(1, CALIBRATION_STEPS + 1)
        )
        expected |= dict(zip(group.doc_id, ~get_rejection_mask(step)[group.index]))
        assert get_rejection_mask(step)[group.index].any() == (
            name not in ("small", "unlabelled")
        )
    assert dict(result.rows.select("doc_id", "kept").collect()) == expected


def test_site_posteriors_match_pandas_reference(spark):
    rng, rows = np.random.default_rng(1), []
    for host, host_mean in enumerate(rng.normal(size=6)):
        for path, path_mean in enumerate(host_mean + rng.normal(size=3)):
            rows += [
                (f"h{host}", f"p{path}", path_mean + noise)
                for noise in rng.normal(size=rng.integers(1, 20))
            ]
    input_pdf = pd.DataFrame(rows, columns=["host", "path", "quality_log_odds"])
    probability = 1 / (1 + np.exp(-input_pdf.quality_log_odds))
    prior = probability.mean()
    parents = probability.groupby(np.zeros(len(input_pdf)))
    for groups in (
        probability.groupby(input_pdf.host),
        probability.groupby([input_pdf.host, input_pdf.path]),
    ):
        size = groups.transform("size")
        mean = groups.transform("mean")
        noise = ((probability - mean) ** 2).sum() / (len(input_pdf) - groups.ngroups)
        ss_between = ((mean - parents.transform("mean")) ** 2).sum() - (
            groups.ngroups - parents.ngroups
        ) * noise
        prior_strength = max(
            1,
            noise
            / ss_between
            * (len(input_pdf) - (size / parents.transform("size")).sum()),
        )
        prior = (size * mean - probability + prior_strength * prior) / (
            size - 1 + prior_strength
        )
        parents = groups
    odds = (
        np.exp(input_pdf.quality_log_odds)
        * prior
        / (1 - prior)
        * (1 / probability.mean() - 1)
    )
    actual = input_pdf.merge(
        with_site_scores(spark.createDataFrame(input_pdf), ["quality"]).toPandas()
    )
    np.testing.assert_allclose(
        actual[["quality_prior", "quality_score"]].T, [prior, odds / (1 + odds)]
    )


def test_site_prior_influence_scales_with_site_size(spark, at_any_size):
    def make_site_rows(host, path, n_bad, n_good):
        return (
            [(host, path, -3.0)] * n_bad
            + [(host, path, 3.0)] * n_good
            + [(host, path, 0.0)]
        )

    rows = (
        make_site_rows("spam", "", 180, 20)
        + make_site_rows("sparse", None, 1, 0)
        + make_site_rows("alone", "", 0, 0)
        + make_site_rows(None, "", 50, 0)
    )
    rows += (
        make_site_rows("mixed", "ads", 70, 30)
        + make_site_rows("mixed", "news", 10, 90)
        + make_site_rows("fine", "", 20, 180)
    )
    scored = with_site_scores(
        spark.createDataFrame(
            rows, "host string, path string, quality_log_odds double"
        ),
        ["quality"],
    )
    neutral_scores = {
        (row.host, row.path): row.quality_score
        for row in scored.where("quality_log_odds = 0").collect()
    }
    assert (
        scored.count() == len(rows)
        and neutral_scores["alone", ""]
        == pytest.approx(0.5)
        == neutral_scores[None, ""]
    )
    assert (
        neutral_scores["spam", ""]
        < neutral_scores["sparse", ""]
        < 0.5
        < neutral_scores["fine", ""]
    )
    assert (
        neutral_scores["mixed", "ads"] < 0.4 and neutral_scores["mixed", "news"] > 0.7
    )


def test_identical_sites_shrink_to_global_rate(spark):
    rows = [(f"host{k % 10}", "", 3.0 if k // 10 % 2 else -3.0) for k in range(400)]
    scored = with_site_scores(
        spark.createDataFrame(
            rows, "host string, path string, quality_log_odds double"
        ),
        ["quality"],
    )
    assert [row.quality_prior for row in scored.collect()] == pytest.approx([0.5] * 400)


def test_scores_edge_case_rows_with_sites_parsed_from_url(spark):
    rows = [
        *((k, make_junk_text(k) if k % 2 else prose(k)) for k in range(120)),
        *make_edge_case_rows(),
    ]
    url = when(col("doc_id") < 120, "https://WWW.Example.org/news/1?q").when(
        col("doc_id") > 1_005, "not a url"
    )
    labels = make_labels_df(
        spark, [*((k, 1 - k % 2) for k in range(100)), (0, 1), (None, 1), (1_000, None)]
    )
    scored = score_documents(
        table(spark, rows), labels, url_host(url), url_section(url), max_labelled=80
    ).toPandas()
    assert (
        len(scored) == len(rows)
        and scored.quality_score.between(0, 1).all()
        and scored.is_example.sum() == 80
    )
    assert set(zip(scored.host, scored.path)) == {("example.org", "news"), (None, "")}
    held_out = scored[(scored.doc_id < 120) & ~scored.is_example]
    assert list(held_out.quality_score > 0.5) == list(held_out.doc_id % 2 == 0)


def test_classifier_distinguishes_repeated_term_from_single_occurrence(spark):
    rows = [
        (
            k,
            f"{prose(k)} {' '.join(f'grobnik {prose(-k, 3)}' for _ in range(1 + 3 * (k % 2)))}",
        )
        for k in range(80)
    ]
    rows += [(k, prose(k)) for k in range(80, 400)]
    labels = make_labels_df(
        spark, [(k, int(k >= 80 or k % 2 == 0)) for k in range(20, 400)]
    )
    scored = score_documents(
        table(spark, rows), labels, col("source"), col("lang")
    ).where("NOT is_example")
    assert collect_sorted_tuples(
        scored, "doc_id", col("quality_score") > 0.5
    ) == sort_rows((k, k % 2 == 0) for k in range(20))


def test_deduplicates_training_examples(spark):
    def compute_log_odds(n_duplicates):
        rows = [(k, make_junk_text(k) if k % 2 else prose(k)) for k in range(60)] + [
            (100 + k, make_junk_text(1)) for k in range(n_duplicates)
        ]
        labels = make_labels_df(
            spark,
            [(k, int(k < 40 and k % 2 == 0)) for k, _ in rows if not 40 <= k < 60],
        )
        scored = score_documents(table(spark, rows), labels, col("source"), col("lang"))
        return collect_sorted_tuples(
            scored.where("doc_id < 60"), "doc_id", "quality_log_odds"
        )

    assert compute_log_odds(500) == compute_log_odds(0)


def test_handles_empty_input(spark):
    empty_labels = make_labels_df(spark, [])
    site_columns = (col("source"), col("lang"))
    assert apply_quality_rules(table(spark, []), empty_labels).rows.collect() == []
    assert (
        score_documents(table(spark, []), empty_labels, *site_columns).collect() == []
    )
    assert collect_sorted_tuples(
        score_documents(table(spark, [(1, "a")]), empty_labels, *site_columns),
        "quality_score",
    ) == [(0.5,)]


def test_accuracy_on_held_out_labels(spark, data_dir):
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored = score_documents(
        documents,
        labels.where("doc_id % 3 > 0"),
        col("source"),
        col("lang"),
        ["quality", "toxic"],
    )
    held_out = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert (
        not held_out.is_example.any()
        and ((held_out.quality_score > 0.5) == held_out.quality).mean() > 0.96
    )
    assert held_out.toxic_score.rank(pct=True)[held_out.toxic == 1].mean() > 0.7


def test_quality_scores_retain_clean_documents(spark, data_dir):
    scored = (
        quality_scores(spark, data_dir)
        .toPandas()
        .merge(read_pandas(data_dir, "labels"), how="left")
    )
    assert (
        len(scored) == 1_000
        and scored[(scored.quality == 1) & (scored.toxic == 0)].kept.mean() > 0.95
    )
    assert (
        scored[scored.quality == 0].kept.mean() < 0.1
        and scored[scored.toxic == 1].kept.mean() < 0.4
    )
