"""Graph traversals. Each iteration is written to shared storage to truncate lineage and limit recomputation."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from menagerie.operators.sets import join_lookup
from menagerie.sources.tables import AppendTable
from menagerie.sources.workspace import materialize, get_scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``root``, the smallest node in its component.

    ``edges`` has two columns of the same type. Roots have no output row. The algorithm alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which converge
    in few iterations even on long chains. Neighbourhoods are aggregated with ``min`` and never collected.
    """
    src, dst = edges.columns
    edges = edges.filter(col(src) != col(dst))
    edges = materialize(
        edges.select(
            greatest(src, dst).alias("high"), least(src, dst).alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return join_lookup(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        join_lookup(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.min("end") == 0) & (F.count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


def breadth_first_search(
    start_nodes: DataFrame, nodes: DataFrame, scope: Sequence[str], node: str
) -> DataFrame:
    """Return all nodes reachable from each start node, with the shortest path length as ``depth``.

    ``nodes`` has one row per ``scope`` and ``node``, with its adjacency list for that scope in the ``links`` array.
    Additional columns in ``start_nodes`` identify independent searches. ``is_known`` indicates whether a reached node
    has a row in ``nodes``.
    """
    search_keys = [name for name in start_nodes.columns if name != node]
    visited = AppendTable(
        get_scratch_folder(start_nodes.sparkSession) / uuid.uuid4().hex,
        start_nodes.schema.toNullable().toDDL(),
    )
    frontier = start_nodes.distinct()
    for depth in count():
        visited.append(frontier, depth)
        if not visited.has_batch(depth):
            break
        # Unlike an outer join, an inner join lets Spark broadcast a small frontier and avoid shuffling the nodes.
        neighbours = (
            visited.read_batch(depth)
            .join(nodes, [*scope, node])
            .select(*search_keys, explode("links").alias(node))
        )
        frontier = neighbours.distinct().join(
            visited.read(), [*search_keys, node], "left_anti"
        )
    known_nodes = nodes.select(*scope, node, lit(True).alias("is_known"))
    reached = (
        visited.read_with_batch_id()
        .join(known_nodes, [*scope, node], "left")
        .fillna({"is_known": False})
    )
    return reached.select(
        *start_nodes.columns, col("batch_id").cast("int").alias("depth"), "is_known"
    )
