"""Tests for SimHash fingerprints, anchors and connected components against a brute-force all-pairs reference."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from listingflow.llm import components
from listingflow.llm.anchors import (
    replicate_to_anchors,
    find_skewed_anchors,
    find_spanning_edges,
)
from listingflow.llm.components import component_roots
from listingflow.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    resample_documents,
)
from listingflow.llm.jobs import near_duplicate_report
from listingflow.llm.simhash import drop_near_duplicates, near_duplicate_groups
from listingflow.runtime import materialize_columns
from tests.helpers import get_physical_plan, read_pandas
from tests.llm.corpora import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    prose,
    table,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes.items() if h >> bit & 1) > len(shingles)
    )


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for node, neighbor in edges:
        if groups[node] is not groups[neighbor]:
            groups[node] |= groups[neighbor]
            groups.update(dict.fromkeys(groups[neighbor], groups[node]))
    return {node: min(group) for node, group in groups.items()}


def reference_near_duplicate_pairs(simhashes, distance=3):
    return [
        (a, b)
        for a in simhashes
        for b in simhashes
        if a < b and ((simhashes[a] ^ simhashes[b]) % 2**64).bit_count() <= distance
    ]


def fingerprints(spark, values):
    return spark.createDataFrame([(value,) for value in values], "fingerprint long")


def make_clustered_fingerprints(n_clusters, cluster_size, max_flips):
    rng = random.Random(n_clusters)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_clusters))]
    perturbed = {
        c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, max_flips)))
        for c in centres
        for _ in range(cluster_size)
    }
    return sorted(value - 2**63 for value in perturbed)


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(0, 4_096), (3, 4_096), (3, 2), (4, 4_096)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, configure, distance, tile_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    values = make_clustered_fingerprints(150, 5, 4)
    edges = find_spanning_edges(
        fingerprints(spark, values), distance, tile_rows
    ).collect()
    expected = reference_near_duplicate_pairs(
        {value: value for value in values}, distance
    )
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected)


def test_replicates_to_every_anchor_within_radius_plus_threshold(spark):
    def is_anchor(half):
        return not np.bitwise_xor.reduce(
            [0, *(bit for bit in range(32) if half >> bit & 1)]
        )

    for value in (0, 0x12345678, 0xFFFFFFFE):
        replicas = (
            replicate_to_anchors(fingerprints(spark, [value]), 3)
            .where("anchor % 2 = 0")
            .collect()
        )
        neighbors = {value} | {
            value ^ (1 << a | 1 << b) for a in range(32) for b in range(32)
        }
        assert sorted(row.anchor // 2 for row in replicas) == sorted(
            filter(is_anchor, neighbors)
        )
        assert [
            (row.anchor // 2 ^ value).bit_count() <= 1
            for row in replicas
            if row.at_home
        ] == [True]


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    values = list(range(1 << 11))
    edges = find_spanning_edges(fingerprints(spark, values), 3, tile_rows=512).collect()
    assert set(reference_connected_components(values, edges).values()) == {0} and len(
        edges
    ) < 10 * len(values)


def test_finds_edge_for_rare_fingerprint_half_at_skewed_anchor(spark):
    skewed_values = [
        upper << 32 | 0b110 for upper in random.Random(5).sample(range(1 << 31), 1_200)
    ]
    rare_value = skewed_values[0] ^ (0b11 << 32 | 0b100)
    fingerprints_df = fingerprints(spark, [*skewed_values, rare_value])
    grids = {
        row.anchor: (row.rows, row.columns)
        for row in find_skewed_anchors(fingerprints_df, 3, 1_000).collect()
    }
    assert grids[0] == (1, 2) and all(anchor % 2 == 0 for anchor in grids)
    roots = reference_connected_components(
        [*skewed_values, rare_value],
        find_spanning_edges(fingerprints_df, 3, 1_000).collect(),
    )
    assert roots[rare_value] == roots[skewed_values[0]]


def test_spanning_forest_preserves_components_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 20)
    edges = np.random.default_rng(0).integers(-150, 150, (200, 2))
    forest = [
        row.values()
        for batch in components.spanning_forest(np.split(edges, 25))
        for row in batch.to_pylist()
    ]
    assert reference_connected_components(
        range(-150, 150), forest
    ) == reference_connected_components(range(-150, 150), edges.tolist())


def test_finds_components_of_chain_and_large_star_graphs(spark, at_any_size):
    shuffled = random.Random(4).sample(range(100, 130), 30)
    edges = [
        *zip(range(12), range(1, 13)),
        *zip(shuffled, shuffled[1:]),
        *((999, k) for k in range(500, 900)),
        (50, 50),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = component_roots(spark.createDataFrame(edges, "node long, other long")).rows
    assert sorted(map(tuple, roots.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_edge_case_rows_get_expected_fingerprints_and_groups(spark, at_any_size):
    rows = [*make_edge_case_rows(), (None, prose("twice").upper())]
    groups = near_duplicate_groups(table(spark, rows)).collect()
    simhashes = [simhash(row[1]) for row in rows]
    member_ids = [
        [
            row[0]
            for row, other in zip(rows, simhashes)
            if other == value and row[0] is not None
        ]
        for value in simhashes
    ]
    expected = [
        (row[0], value, min(group, default=None))
        for row, value, group in zip(rows, simhashes, member_ids)
    ]
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ) == sort_rows(expected)


def test_keeps_one_row_per_duplicate_group(spark, at_any_size):
    long_text = prose("long", 3_000)
    rows = [
        (5, long_text),
        (5, long_text),
        (9, long_text + " ka"),
        (None, long_text),
        (None, prose(1)),
        (7, prose(2)),
        (7, prose(3)),
    ]
    documents = table(spark, [*rows, (12, None), (11, " ")])
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "text", "copies") == sort_rows(
        (*r, "copies") for r in [rows[0], *rows[4:], (11, " ")]
    )


def test_resampling_shuffles_text_only_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents = materialize_columns(table(spark, make_edge_case_rows()))
    copy_counts = materialize_columns(
        documents.select(
            document_key().alias(DOCUMENT_KEY_COLUMN), lit(1).alias("copies")
        )
    )
    assert (
        get_physical_plan(resample_documents(documents, copy_counts)).count("Exchange")
        == 2
    )


def test_drops_small_duplicate_set_without_shuffling_text(spark):
    documents = materialize_columns(
        table(spark, [(k, prose(k % 20)) for k in range(23)])
    )
    deduplicated = drop_near_duplicates(documents)
    assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated)
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(20))


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_report_matches_reference(spark, tiny_dir):
    documents = read_pandas(tiny_dir, "documents")
    simhashes = dict(zip(documents.doc_id, map(simhash, documents.text)))
    component_ids = reference_connected_components(
        simhashes, reference_near_duplicate_pairs(simhashes)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in simhashes.items()
    ]
    assert collect_sorted_tuples(
        near_duplicate_report(spark, tiny_dir), "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)
