"""Compute link counts and connected components from per-tile links without materialising all pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from trendspark.llm.tasks import Columns, map_batches
from trendspark.operators.skew import look_up
from trendspark.session import checkpoint_columns, temporary_tables

EDGES_PER_CONTRACTION = 1_000_000
EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})
LINK_SUMMARY_SCHEMA = EDGE_SCHEMA.append(pa.field("links", pa.int64()))


def summarise_links(
    nodes: np.ndarray, copy_counts: np.ndarray, source: np.ndarray, target: np.ndarray
) -> Columns:
    """Aggregate a tile's links, given as indices into its distinct ``nodes``, into one row per linked node.

    Each link adds the number of rows its target represents to its source's link count. ``root`` is a representative of
    the node's connected component, so the output has the same connectivity as the input.
    """
    link_counts = np.bincount(source, copy_counts[target], len(nodes)).astype(np.int64)
    is_linked = link_counts > 0
    is_linked[target] = True
    return {
        "node": nodes[is_linked],
        "root": nodes[_find_roots(source, target, len(nodes))[is_linked]],
        "links": link_counts[is_linked],
    }


def assign_components(points: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Return ``(twin, n_links, component_id)`` for each point.

    A point ``(twin, node, first_id, copies)`` represents ``copies`` rows that link to each other and share the same
    neighbours. ``link_summaries`` is a materialised table of :func:`summarise_links` rows.
    """
    link_counts = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    with_roots = (
        points.select("twin", "node", "first_id", "copies")
        .join(link_counts, "node", "left")
        .join(connected_components(link_summaries), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return look_up(with_roots, component_ids, "root").select(
        "twin", n_links.alias("n_links"), "component_id"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest node in its component, given materialised undirected ``(node, root)`` edges.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star forest, which converges
    quickly even for long chains. Each step is an aggregation and a join, so no task collects all neighbours of a
    high-degree node. Between iterations, each task contracts the edges in its own partition.
    """
    spark = edges.sparkSession
    edges = edges.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, edges.count() // EDGES_PER_CONTRACTION
    )
    with temporary_tables(spark) as materialise:
        while True:
            edges = materialise(
                map_batches(
                    edges.distinct().coalesce(num_partitions),
                    _contract_edges,
                    EDGE_SCHEMA,
                )
            )
            if _is_star_forest(edges):
                return checkpoint_columns(edges)
            edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return look_up(edges, min_neighbours, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return look_up(edges, min_neighbours, "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, has_root)")
    return (
        endpoints.groupBy("end")
        .agg((F.max("has_root") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for first_batch in batches:
        buffer = [first_batch]
        num_edges = len(first_batch)
        while (
            num_edges < EDGES_PER_CONTRACTION
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            num_edges += len(batch)
        edges = pa.Table.from_batches(buffer)
        nodes, endpoints = np.unique(
            np.concatenate([edges["node"], edges["root"]]), return_inverse=True
        )
        roots = nodes[
            _find_roots(endpoints[:num_edges], endpoints[num_edges:], len(nodes))
        ]
        yield {"node": nodes[nodes != roots], "root": roots[nodes != roots]}


def _find_roots(source: np.ndarray, target: np.ndarray, count: int) -> np.ndarray:
    """Return the smallest reachable node index for each of ``count`` nodes."""
    roots = np.arange(count)
    while len(source):
        np.minimum.at(roots, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[source] != roots[target]
        source = roots[source[is_unmerged]]
        target = roots[target[is_unmerged]]
    return roots
