"""Cluster near-duplicate documents with a chosen-path set similarity join.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. The representatives descend a forest of chosen-path trees, a few levels per shuffle. Singleton nodes are dropped,
   small nodes become leaves, and only large nodes are split further.
3. Most trees produce the same leaves, so leaves with the same smallest document id (the *pivot*) are merged into a
   candidate pool. Each text is then shuffled once per pool rather than once per leaf.
4. Each pool is compared pairwise on full shingle sets, in blocks of bounded size. A block emits at most one edge per
   document instead of every matching pair.
5. A few *hub* documents are replicated to every block of their pool. Documents connected to the pool's main hub need
   not be compared with each other, which keeps the cost linear for very large clusters of near duplicates. Only the
   other documents are then compared against the remaining blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from menagerie.llm.batches import (
    mark_group_starts,
    map_batches,
    map_groups,
    map_partitions,
    sizes_to_offsets,
    sizes_to_segment_ids,
)
from menagerie.llm.chosen_path import (
    SIGNATURE_SIZE,
    ChosenPathForest,
    compute_minhash_signatures,
)
from menagerie.llm.corpus import select_id_and_text, exclude_documents
from menagerie.llm.words import TokenizedTexts, build_shingle_sets
from menagerie.operators.graph import connected_components
from menagerie.operators.ranking import first_per_group
from menagerie.operators.sets import join_lookup, union_by_name
from menagerie.sources.workspace import materialize

# A block is full once it holds ``block_size`` documents or this many bytes of text.
_BLOCK_BYTES = 3 << 20
_BLOCK_MEMBERS_PER_HUB = 24
_LINKS_PER_TASK = 1_000_000
_SHINGLES_PER_PRODUCT = 8192


@dataclass(frozen=True)
class NearDuplicateSearch:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent. There are
    no false positives. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. The leaf, block and step settings only tune how the work is divided.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.99999
    leaf_size: int = 256
    block_size: int = 384
    levels_per_step: int = 4
    steps: int = 2

    def forest(self) -> ChosenPathForest:
        return ChosenPathForest(
            self.min_percent / 100, self.recall, self.levels_per_step * self.steps
        )

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return build_shingle_sets(
            TokenizedTexts.of(pc.ascii_lower(texts)), self.shingle_words
        )


def group_near_duplicates(
    docs: DataFrame, search: NearDuplicateSearch = NearDuplicateSearch()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Each cluster is a connected component of the similarity graph. Its id is its smallest ``doc_id``, and that document
    is kept. Matching is case-insensitive for ASCII letters. A text shorter than one shingle forms a single shingle.

    Null and empty texts match nothing. Rows with a null id also match nothing; they are kept and have no component.
    Rows that share an id are treated as one document with the edges of all their texts. Extra columns are ignored, and
    empty input produces empty output.
    """
    docs = select_id_and_text(docs)
    sketches = materialize(_compute_sketches(docs, search))
    valid_sketches = sketches.dropna()
    groups = valid_sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("linked_to"), F.count("*").alias("copies")
    )
    exact_duplicates = join_lookup(
        valid_sketches, materialize(groups.filter(col("copies") > 1)), ["fingerprint"]
    )
    leaves = _find_shared_leaves(
        first_per_group(valid_sketches, ["fingerprint"], ["doc_id"]), search
    )

    edges = _find_duplicate_edges(docs, leaves, search).union(
        materialize(exact_duplicates.select("doc_id", "linked_to"))
    )
    roots = connected_components(_contract_edges(edges)).withColumnRenamed(
        "node", "doc_id"
    )
    clustered = sketches.join(roots, "doc_id", "left")
    component_id = coalesce("root", "doc_id").alias("component_id")
    return clustered.select(
        "doc_id", "n_shingles", component_id, isnull("root").alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, search: NearDuplicateSearch = NearDuplicateSearch()
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``group_near_duplicates``, preserving all columns."""
    return exclude_documents(
        docs, group_near_duplicates(docs, search).filter(~col("kept"))
    )


def _compute_sketches(docs: DataFrame, search: NearDuplicateSearch) -> DataFrame:
    """Compute each shingle set's size, MinHash signature and 128-bit ``fingerprint`` (null for an empty set)."""

    def sketch_batch(batch: pa.RecordBatch) -> Mapping:
        shingles, sizes = search.sets_of(batch["text"])
        shingle_sets = np.split(shingles, sizes_to_offsets(sizes)[1:-1])
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None
                for s in shingle_sets
            ],
            "signature": [
                signature.tobytes()
                for signature in compute_minhash_signatures(shingles, sizes)
            ],
        }

    return map_batches(
        docs,
        sketch_batch,
        "doc_id bigint, n_shingles bigint, fingerprint binary, signature binary",
    )


def _find_shared_leaves(sketches: DataFrame, search: NearDuplicateSearch) -> DataFrame:
    """Return each ``doc_id`` with the ``pivot`` of every leaf it shares with another document."""
    forest = search.forest()

    def descend(batch: pa.RecordBatch) -> Mapping:
        signatures = np.frombuffer(
            b"".join(batch["signature"].to_pylist()), np.uint16
        ).reshape(-1, SIGNATURE_SIZE)
        doc_idx = pc.list_parent_indices(batch["nodes"]).to_numpy()
        nodes = batch["nodes"].flatten().to_numpy()
        doc_idx, nodes = forest.descend(
            signatures, doc_idx, nodes, search.levels_per_step
        )
        return {"node": nodes, "doc_id": batch["doc_id"].take(doc_idx)}

    frontier = sketches.withColumn("nodes", lit(forest.roots()))
    leaves = []
    for steps_left in reversed(range(search.steps)):
        members = map_batches(
            frontier.select("doc_id", "signature", "nodes"),
            descend,
            "node bigint, doc_id bigint",
        )
        nodes = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("pivot")
        )
        # Use a sort-merge join: shared nodes, like the candidates downstream, grow with the corpus and can't be broadcast.
        shared = materialize(
            join_lookup(members, nodes.filter(col("size") > 1).hint("merge"), ["node"])
        )
        should_split = (col("size") > search.leaf_size) & lit(steps_left > 0)
        leaves.append(shared.filter(~should_split))
        if shared.filter(should_split).isEmpty():
            break
        large_nodes = (
            shared.filter(should_split)
            .groupBy("doc_id")
            .agg(collect_set("node").alias("nodes"))
        )
        frontier = sketches.join(large_nodes, "doc_id")
    return union_by_name(leaves)


def _find_duplicate_edges(
    docs: DataFrame, leaves: DataFrame, search: NearDuplicateSearch
) -> DataFrame:
    """Return ``(doc_id, linked_to)`` edges that connect all near duplicates within each candidate pool."""
    doc_pools = leaves.groupBy("doc_id").agg(collect_set("pivot").alias("pivots"))
    block_fraction = octet_length("text") / _BLOCK_BYTES + 1 / search.block_size
    candidates = materialize(
        docs.join(doc_pools.hint("merge"), "doc_id").withColumn("load", block_fraction)
    )
    members = candidates.select(
        "doc_id", "text", "load", explode("pivots").alias("pivot")
    )
    large_pools = materialize(
        _count_blocks(members, "n_blocks").filter(col("n_blocks") > 1)
    )

    is_sampled_hub = (
        pmod(xxhash64("pivot", "doc_id"), col("n_blocks") * _BLOCK_MEMBERS_PER_HUB) == 0
    )
    pooled_docs = join_lookup(members, large_pools, ["pivot"], "left").fillna(
        {"n_blocks": 1}
    )
    pooled_docs = pooled_docs.withColumn(
        "is_hub", is_sampled_hub | (col("doc_id") == col("pivot"))
    )
    block_ids = when(col("is_hub"), _all_block_ids("n_blocks")).otherwise(
        array(_assign_block_id("n_blocks"))
    )
    block_edges = _compare(
        pooled_docs.withColumn("block", explode(block_ids)), ["block"], search
    )
    if large_pools.isEmpty():
        return block_edges.drop("pivot")

    in_degrees = (
        join_lookup(block_edges, large_pools, ["pivot"])
        .groupBy("pivot", "linked_to")
        .count()
    )
    main_hubs = materialize(
        in_degrees.groupBy("pivot").agg(max_by("linked_to", "count").alias("main_hub"))
    )
    connected = join_lookup(block_edges, main_hubs, ["pivot"]).filter(
        col("linked_to") == col("main_hub")
    )
    connected = (
        connected.select("pivot", "doc_id")
        .union(main_hubs)
        .distinct()
        .withColumn("is_apart", lit(False))
    )
    large_pool_docs = join_lookup(members, large_pools, ["pivot"]).join(
        connected, ["pivot", "doc_id"], "left"
    )
    large_pool_docs = materialize(
        large_pool_docs.fillna({"is_apart": True})
    ).withColumn("is_hub", lit(False))
    large_pool_docs = join_lookup(
        large_pool_docs,
        materialize(_count_blocks(large_pool_docs.filter("is_apart"), "n_parties")),
        ["pivot"],
    )
    unconnected_docs = large_pool_docs.filter("is_apart").withColumn(
        "party", _assign_block_id("n_parties")
    )
    block_docs = large_pool_docs.withColumn("block", _assign_block_id("n_blocks"))
    cross_block_inputs = [
        unconnected_docs.withColumn("block", explode(_all_block_ids("n_blocks"))),
        block_docs.withColumn("party", explode(_all_block_ids("n_parties"))),
    ]
    return block_edges.union(
        _compare(union_by_name(cross_block_inputs), ["block", "party"], search)
    ).drop("pivot")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into star graphs, preserving connected components.

    This saves most iterations of the global connected components algorithm.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
        ids, endpoints = np.unique(
            np.hstack([np.stack(batch.columns) for batch in batches]),
            return_inverse=True,
        )
        yield {
            "doc_id": ids,
            "linked_to": ids[_label_components(len(ids), *endpoints.reshape(2, -1))],
        }

    partitioned_edges = edges.repartition(edges.count() // _LINKS_PER_TASK + 1)
    return map_partitions(
        partitioned_edges, contract_partition, "doc_id bigint, linked_to bigint"
    )


def _count_blocks(members: DataFrame, name: str) -> DataFrame:
    return members.groupBy("pivot").agg(ceil(F.sum("load")).alias(name))


def _assign_block_id(count: str) -> Column:
    return pmod(xxhash64("doc_id"), count)


def _all_block_ids(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _compare(
    members: DataFrame, tile_within_pool: list[str], search: NearDuplicateSearch
) -> DataFrame:
    """Compare all pairs within each tile and emit an edge from each document to the root of its component.

    The root is the component's first document, ordering hubs first and then by ``doc_id``. Self-loops are omitted.
    """

    def compare_tiles(batch: pa.RecordBatch) -> Mapping:
        batch = batch.sort_by(
            [("tile", "ascending"), ("is_hub", "descending"), ("doc_id", "ascending")]
        )
        shingles, sizes = search.sets_of(batch["text"])
        offsets = sizes_to_offsets(sizes)
        roots = np.arange(batch.num_rows)
        for start, end in pairwise(
            [
                *np.flatnonzero(mark_group_starts(batch["tile"].to_numpy())),
                batch.num_rows,
            ]
        ):
            intersections = _intersection_sizes(
                shingles[offsets[start] : offsets[end]], sizes[start:end]
            )
            unions = np.add.outer(sizes[start:end], sizes[start:end]) - intersections
            edges = np.nonzero(
                np.triu(
                    100 * intersections >= search.min_percent * np.maximum(unions, 1), 1
                )
            )
            roots[start:end] = start + _label_components(end - start, *edges)
        ids = batch["doc_id"].to_numpy()
        non_root = ids[roots] != ids
        return {
            "pivot": batch["pivot"].filter(non_root),
            "doc_id": ids[non_root],
            "linked_to": ids[roots][non_root],
        }

    tiles = members.select(
        xxhash64("pivot", *tile_within_pool).alias("tile"),
        "pivot",
        "is_hub",
        "doc_id",
        "text",
    )
    return materialize(
        map_groups(
            tiles,
            "tile",
            compare_tiles,
            "pivot bigint, doc_id bigint, linked_to bigint",
        )
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying the incidence matrix by its transpose in chunks."""
    order = np.argsort(shingles)
    is_group_start = mark_group_starts(shingles[order])
    is_shared = ~(is_group_start & np.roll(is_group_start, -1))
    row = sizes_to_segment_ids(sizes)[order[is_shared]]
    column = np.cumsum(is_group_start[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in pairwise(
        [
            *np.flatnonzero(mark_group_starts(column // _SHINGLES_PER_PRODUCT)),
            len(column),
        ]
    ):
        incidence = np.zeros(
            (len(sizes), column[end - 1] - column[start] + 1), np.float32
        )
        incidence[row[start:end], column[start:end] - column[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component, given the edges ``(src, dst)``."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
