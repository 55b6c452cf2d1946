"""Tests for the Merkle manifest against a reference tree built level by level in pure Python."""

import hashlib

import pytest
from pyspark.sql.functions import length, lit

from listingflow.llm import merkle
from listingflow.llm.merkle import (
    IncrementalMerkleTree,
    build_manifest,
    compute_root_from_witness,
    verify_documents,
)
from tests.llm.corpora import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    table,
)


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes):
    """Return the root hash and the witness (inclusion proof) for each input node."""
    witnesses, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for witness, pos in zip(witnesses, positions):
            group_start = pos - pos % 16
            witness.append(
                (
                    "".join(nodes[group_start:pos]),
                    "".join(nodes[pos + 1 : group_start + 16]),
                )
            )
        nodes, positions = [
            sha256_hex(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)
        ], [pos // 16 for pos in positions]
    return nodes[0], witnesses


def reference_manifest(rows):
    """Yield each row with its leaf, subroot, root and witness."""
    sources = sorted(
        {row["source"] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)),
    )
    source_groups = [
        [row for row in sorted_rows if row["source"] == source] for source in sources
    ]
    subtrees = [build_merkle_tree(list(map(leaf_of, group))) for group in source_groups]
    root, subroot_witnesses = build_merkle_tree([subroot for subroot, _ in subtrees])
    for group, (subroot, leaf_witnesses), subroot_witness in zip(
        source_groups, subtrees, subroot_witnesses
    ):
        yield from (
            (row, leaf_of(row), subroot, root, witness + subroot_witness)
            for row, witness in zip(group, leaf_witnesses)
        )


def documents(spark, rows):
    return table(spark, rows).withColumns(
        {"n_chars": length("text"), "leaf": lit(1), "position": lit("x")}
    )


def assert_matches_reference(docs):
    expected = [
        (row.doc_id, row.source, *rest)
        for row, *rest in reference_manifest(docs.collect())
    ]
    actual = (
        build_manifest(docs)
        .withColumn("folded", compute_root_from_witness("leaf"))
        .collect()
    )
    assert sort_rows(
        (*row[:5], list(map(tuple, row.witness))) for row in actual
    ) == sort_rows(expected)
    assert all(row.folded == row.root for row in actual)


def test_completed_siblings_extend_pending_witnesses():
    tree = IncrementalMerkleTree(2)
    digests = [sha256_hex(str(k)) for k in range(33)]
    for digest in digests[:3]:
        tree.append(digest)
    assert (
        tree.after[0] == [digests[1] + digests[2], digests[2], ""]
        and tree.after[1] == []
    )
    for digest in digests[3:]:
        tree.append(digest)
    assert tree.after[1] == [sha256_hex(*digests[16:32]), ""] and list(
        map(len, tree.open)
    ) == [1, 2, 0]
    root, expected_witnesses = build_merkle_tree(digests)
    assert tree.close() == root
    assert [
        [tuple(step.values()) for step in witness]
        for witness in tree.witnesses().to_pylist()
    ] == expected_witnesses


def test_handles_source_sizes_at_fanout_boundaries_and_edge_case_rows(spark):
    sizes = {"": 1, "Z": 2, "a": 16, "é": 17, "￿": 256, "😀": 257, None: 530}
    rows = [
        (7 * k - 20, f"text {k}", "aa", source)
        for source, size in sizes.items()
        for k in range(size)
    ]
    assert_matches_reference(
        documents(
            spark,
            [*rows, *make_edge_case_rows(), (5, "long " * 1_000_000, None, "web")],
        )
    )


def test_handles_many_tiers_and_sources_without_broadcast(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(merkle, "_BLOCK_HEIGHT", 1)
    assert_matches_reference(
        documents(
            spark, [(k, "t", "aa", "hot" if k % 2 else f"s{k}") for k in range(600)]
        )
    )


def test_handles_single_row_and_empty_input(spark):
    (row,) = build_manifest(documents(spark, [(3, "é")])).collect()
    assert (
        row.leaf == row.subroot == row.root == sha256_hex("1:33:web2:aa1:12:é")
        and row.witness == []
    )
    assert build_manifest(documents(spark, [])).collect() == []


@pytest.mark.parametrize("forged", [False, True])
def test_modified_and_added_rows_fail_verification_against_stored_manifest(
    spark, tmp_path, forged
):
    rows = [(k, f"Text {k}" if k else None) for k in range(40)]
    build_manifest(documents(spark, rows)).write.parquet(str(tmp_path / "manifest"))
    manifest = spark.read.parquet(str(tmp_path / "manifest"))
    root = manifest.first().root
    modified = documents(spark, [(0, ""), (1, "text 1"), *rows[2:30], (99, "new")])
    if forged:
        manifest = manifest.drop("leaf").join(
            modified.select("doc_id", merkle.leaf_digest().alias("leaf")), "doc_id"
        )
    results = collect_sorted_tuples(
        verify_documents(modified, manifest, root), "doc_id", "verified"
    )
    assert results == sort_rows((k, 2 <= k < 30) for k in (*range(30), 99))
