"""Merkle manifest of a corpus: a single root hash, plus a witness (inclusion proof) for each row.

Every row is a leaf. The leaves of each source, sorted by id, form a 16-ary Merkle tree, and the roots of those
trees (subroots) form another such tree. Digests are SHA-256 in lowercase hex.

Witnesses are built incrementally. Nodes are appended from left to right; each open subtree keeps a partial witness
that is extended as later siblings are completed. Tasks do this for aligned blocks of 256 nodes, and the block roots
become the input nodes of the next tier. As a result, no task holds more than a batch of blocks regardless of source
size, and the complete witnesses, which are larger than most texts, are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    lit,
    octet_length,
    sha2,
    struct,
)

from listingflow.llm.blocks import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_ids,
    chunk_slices,
    to_struct_array,
)
from listingflow.operators.joins import Lookup
from listingflow.operators.ordering import POSITION, rank_rows
from listingflow.runtime import materialize, repartition_if_small

ARITY = 16
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# One step per level from the leaf up, holding the concatenated digests of the left and of the right siblings.
WITNESS_TYPE = "array<struct<before:string,after:string>>"

_BLOCK_HEIGHT = 2
_WITNESS_BATCH_SIZE = 2_048


class IncrementalMerkleTree:
    """An append-only Merkle tree. ``before`` and ``after`` hold each node's left and right sibling digests, by level."""

    def __init__(self, height: int):
        self.height = height
        self.open, self.before, self.after = (
            [[] for _ in range(height + 1)] for _ in range(3)
        )

    def append(self, digest: str, level: int = 0) -> None:
        """Append the digest of a completed subtree and extend the witnesses of its open siblings."""
        siblings = self.open[level]
        after = self.after[level]
        for i in range(-len(siblings), 0):
            after[i] += digest
        self.before[level].append("".join(siblings))
        after.append("")
        siblings.append(digest)
        if len(siblings) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        children, self.open[level] = self.open[level], []
        self.append(hashlib.sha256("".join(children).encode()).hexdigest(), level + 1)

    def close(self) -> str:
        """Hash any incomplete sibling groups, including single nodes, and return the root."""
        for level in range(self.height):
            if self.open[level]:
                self._complete(level)
        (root,) = self.open[self.height]
        return root

    def witnesses(self) -> pa.ListArray:
        """Return the witness of every appended node, up to the root. The tree must be closed."""
        sides = {"before": self.before, "after": self.after}
        steps = to_struct_array(
            **{
                name: pa.array(sum(levels, []), pa.string())
                for name, levels in sides.items()
            }
        )
        nodes = np.arange(len(self.before[0]))
        level_offsets = lengths_to_offsets(list(map(len, self.before)))
        ancestors = level_offsets[: self.height] + nodes[:, None] // ARITY ** np.arange(
            self.height
        )
        return to_list_array(
            steps.take(ancestors.ravel()), self.height * np.append(nodes, len(nodes))
        )


def _build_block_tree(digests: Sequence[str], tier_size: int) -> IncrementalMerkleTree:
    """Build the tree for one block. It has full height unless the block holds all ``tier_size`` nodes of its tier."""
    tree = IncrementalMerkleTree(
        sum(ARITY**level < tier_size for level in range(_BLOCK_HEIGHT))
    )
    for digest in digests:
        tree.append(digest)
    return tree


def _block_roots(digests: pa.Array, sizes: pa.Array) -> pa.Array:
    return pa.array(
        [
            _build_block_tree(block.as_py(), size.as_py()).close()
            for block, size in zip(digests, sizes)
        ],
        pa.string(),
    )


def _build_tiers(nodes: DataFrame, max_tree_size: int) -> list[DataFrame]:
    """Return one DataFrame of blocks and their roots per tier, bottom-up until every tree fits in a single block.

    ``nodes`` must have ``tree``, ``size`` (at most ``max_tree_size``), ``position``, ``digest`` and ``payload`` columns.
    """
    block_size, tiers = ARITY**_BLOCK_HEIGHT, []
    while not tiers or block_size ** len(tiers) < max_tree_size:
        by_block = nodes.groupBy(
            "tree", "size", expr(f"{POSITION} DIV {block_size}").alias("block")
        )
        blocks = by_block.agg(
            collect_list(struct(POSITION, "digest", "payload")).alias("nodes")
        )
        sorted_nodes = array_sort(
            "nodes", lambda left, right: (left[POSITION] - right[POSITION]).cast("int")
        )
        root = arrow_udf(_block_roots, "string")("nodes.digest", "size")
        tiers.append(
            materialize(
                blocks.withColumn("nodes", sorted_nodes).withColumn("digest", root)
            )
        )
        size = expr(f"(size + {block_size - 1}) DIV {block_size}").alias("size")
        nodes = tiers[-1].select(
            "tree",
            size,
            col("block").alias(POSITION),
            "digest",
            lit(0).alias("payload"),
        )
    return tiers


def _node_witnesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each block into one row per node, with the node's partial witness up to the block root."""
    for batch in batches:
        for chunk in chunk_slices(
            lengths_to_offsets(batch["nodes"].value_lengths().to_numpy()),
            _WITNESS_BATCH_SIZE,
        ):
            blocks, witnesses = batch[chunk], []
            for nodes, size in zip(blocks["nodes"], blocks["size"].to_pylist()):
                tree = _build_block_tree(nodes.values.field("digest").to_pylist(), size)
                tree.close()
                witnesses.append(tree.witnesses())
            rows = blocks.drop_columns(["nodes", "size"]).take(
                offsets_to_row_ids(lengths_to_offsets(list(map(len, witnesses))))
            )
            rows = rows.append_column("node", blocks["nodes"].flatten())
            yield rows.append_column("inside", pa.concat_arrays(witnesses))


def _build_witnesses(tiers: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """Return the leaves with full witnesses. ``roots`` has the witness of each ``tree`` and any columns to propagate."""
    parents = roots.withColumn(POSITION, lit(0).cast("long"))
    for tier in reversed(tiers):
        block_witnesses = parents.select(*roots.columns, col(POSITION).alias("block"))
        blocks = tier.drop("digest").join(
            block_witnesses.hint("merge"), ["tree", "block"]
        )
        empty_witness = array().cast(WITNESS_TYPE).alias("inside")
        schema = blocks.select(
            *roots.columns, get("nodes", 0).alias("node"), empty_witness
        ).schema
        nodes = blocks.select(*roots.columns, "size", "nodes").mapInArrow(
            _node_witnesses, schema
        )
        parents = nodes.withColumn("witness", concat("inside", "witness")).select(
            *roots.columns, "node.*"
        )
    return parents


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Hash the fields of a row, encoding each as '-' if null and as '<byte length>:<text>' otherwise."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = (
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_witness(
    leaf: Column | str, witness: Column | str = "witness"
) -> Column:
    """Recompute the root from a leaf and its witness. It matches the manifest's root only if both are valid."""
    return aggregate(
        witness,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root``, ``witness`` and the ``carry`` columns per row.

    Nulls hash differently from empty values, and texts are hashed byte for byte without truncation. Sources are sorted
    by their UTF-8 bytes, nulls first. Within a source, rows are sorted by id, nulls first, with ties broken by
    leaf digest; duplicate rows each get a leaf. A single leaf is its own subroot, and a single subroot is the root.
    An empty input produces no rows and therefore no root. Other columns are ignored.
    """
    carry_columns = [column.alias(name) for name, column in (carry or {}).items()]
    source_bytes = coalesce(
        concat(lit("="), col("source").cast("string")), lit("")
    ).cast("binary")
    leaves = repartition_if_small(documents, "doc_id").select(
        source_bytes.alias("source"),
        "doc_id",
        leaf_digest(fields).alias("digest"),
        struct("doc_id", "source", *carry_columns).alias("payload"),
    )
    ranked = rank_rows(materialize(leaves), "source", "doc_id", "digest").rows
    # Use the position of a source's first leaf as its tree id, which preserves the source order.
    sources = Lookup.of(
        ranked.groupBy("source").agg(
            F.min(POSITION).alias("tree"), count("*").alias("size")
        )
    )
    leaf_nodes = sources.attach(ranked, ["source"]).withColumn(
        POSITION, col(POSITION) - col("tree")
    )
    lower_tiers = _build_tiers(
        leaf_nodes, sources.rows.agg(F.max("size")).first()[0] or 0
    )

    subroots = rank_rows(
        lower_tiers[-1].select("digest", col("tree").alias("payload")), "payload"
    )
    upper_tiers = _build_tiers(
        subroots.rows.withColumns({"tree": lit(0), "size": lit(subroots.count)}),
        subroots.count,
    )
    root = upper_tiers[-1].select(
        "tree", col("digest").alias("root"), array().cast(WITNESS_TYPE).alias("witness")
    )
    source_roots = _build_witnesses(upper_tiers, root).selectExpr(
        "payload AS tree", "digest AS subroot", "root", "witness"
    )
    return _build_witnesses(lower_tiers, source_roots).selectExpr(
        "payload.*", "digest AS leaf", "subroot", "root", "witness"
    )


def verify_documents(
    documents: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = LEAF_FIELDS,
) -> DataFrame:
    """Check each row for inclusion in the corpus with this ``root``, returning ``doc_id``, ``leaf`` and ``verified``.

    Only the root is trusted: a row passes if the manifest has a witness that links its leaf to the root. Modified rows,
    added rows and forged entries all fail. Nulls and duplicates are handled as in :func:`build_manifest`.
    """
    valid_leaves = (
        manifest.filter(compute_root_from_witness("leaf") == root)
        .select("leaf", lit(True).alias("verified"))
        .distinct()
    )
    leaves = materialize(documents.select("doc_id", leaf_digest(fields).alias("leaf")))
    return (
        Lookup.of(valid_leaves)
        .attach(leaves, ["leaf"])
        .selectExpr("doc_id", "leaf", "verified IS NOT NULL AS verified")
    )
