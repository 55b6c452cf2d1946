"""Tests for the corpus pipeline, stage by stage and end to end."""

from pathlib import Path

import pytest

import corpus_pipeline
from listingflow.llm.token_files import read_token_files
from listingflow.runtime import materialize_columns, ensure_shared_dir
from tests.llm.corpora import (
    HUGE_TEXT,
    collect_sorted_tuples,
    make_edge_case_rows,
    prose,
    table,
)

LEAKED_BENCHMARK_TEXT = prose("benchmark item", 40)
CLEAN_DOCS = [
    (k, prose(k, 120, lang), lang, f"source{k % 4}")
    for k, lang in enumerate(["aa", "bb"] * 20)
]
LONG_DOC = (40, prose("long", 3_000), "aa", "source0")
# Documents that should be dropped, keyed by the stage expected to drop them.
BAD_DOCS_BY_STAGE = {
    "language_id": [
        (50, None),
        (51, "12 34 !!!"),
        (55, "ภาษาไทย " * 30, None),
        (56, "xqzv wjfy pdox " * 9, None),
    ],
    "near_dedup": [(52, CLEAN_DOCS[0][1].upper()), (53, f"{LONG_DOC[1]} ka")],
    "decontamination": [
        (54, f"{prose('before')} {LEAKED_BENCHMARK_TEXT} {prose('after')}")
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    table(
        spark, [*CLEAN_DOCS, LONG_DOC, *sum(BAD_DOCS_BY_STAGE.values(), [])]
    ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(
        [(0, LEAKED_BENCHMARK_TEXT)], "item_id long, text string"
    ).coalesce(1).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages_drop_expected_documents_and_match_full_run(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize_columns(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        if name in BAD_DOCS_BY_STAGE:
            assert collect_sorted_tuples(
                input_docs.exceptAll(docs), "doc_id", "text"
            ) == [row[:2] for row in BAD_DOCS_BY_STAGE[name]]
    assert docs.count() > docs.distinct().count()

    index = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert (
        collect_sorted_tuples(index, "doc_id")
        == collect_sorted_tuples(docs, "doc_id")
        == collect_sorted_tuples(read_token_files(spark, tmp_path), "doc_id")
    )


def test_run_leaves_only_index_files_in_shared_dir(spark, folder, tmp_path):
    shared_dir = Path(ensure_shared_dir(spark))
    existing_files = set(shared_dir.rglob("part-*"))
    index = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert {
        part.as_uri() for part in set(shared_dir.rglob("part-*")) - existing_files
    } == set(index.inputFiles())
    assert index.count() == read_token_files(spark, tmp_path).count() > 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    documents = table(spark, make_edge_case_rows())
    result = materialize_columns(stage(spark, documents, folder))
    if name == "token_files":
        assert result.count() == documents.count()
    else:
        assert result.count() >= 10 and result.subtract(documents).isEmpty()
    assert stage(spark, table(spark, []), folder).collect() == []


def test_stages_do_not_truncate_text_exceeding_block_size(spark, folder):
    docs = table(spark, [(7, HUGE_TEXT)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_columns(stage(spark, docs, folder))
        assert {row.text for row in docs.collect()} == {HUGE_TEXT}
    assert len(HUGE_TEXT) > 4 << 20
    assert corpus_pipeline.write_tokens(spark, docs, folder).first().n_tokens > len(
        HUGE_TEXT.split()
    )
