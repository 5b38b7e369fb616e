"""Connected components by iterative contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from leanseason.operators.execution import checkpointed, checkpoint_with_metric
from leanseason.operators.groups import SHARE_ROWS, join_salted

# Contraction stops once the remaining edge count is at most this fraction of SHARE_ROWS, the target rows per task.
_REMNANT = 1 / 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative of its ``component``, given edges (``a``, ``b``) without self-loops.

    Each iteration labels every node with its minimum neighbour and merges nodes with the same label, until few
    edges remain. The first iteration compares ids, which immediately collapses any star centred on its smallest id.
    Later iterations compare hashes, which removes a constant fraction of the nodes on average, so even a long chain
    needs only O(log n) iterations. Skew from high-degree nodes and common labels is spread across tasks.
    The final iterations would need as many stages as the first for very few edges, so a single task finishes
    with union-find instead.
    """
    label_mappings = []
    edges, edge_count = checkpoint_with_metric(edges.select("a", "b"), count("*"))
    while edge_count > (SHARE_ROWS * _REMNANT if label_mappings else 0):
        labels, node_count = checkpoint_with_metric(
            _find_min_neighbours(edges, passes_done=len(label_mappings)), count("*")
        )
        edges, edge_count = checkpoint_with_metric(
            _renamed(edges, edge_count, labels), count("*")
        )
        label_mappings.append((labels, node_count))
    if edge_count:
        components = checkpointed(_union_find_components(edges))
    else:
        components = (label_mappings.pop()[0] if label_mappings else edges).toDF(
            "node", "component"
        )
    for labels, node_count in reversed(label_mappings):
        joined = _left_join_lookup(
            labels, node_count, components.withColumnRenamed("node", "name"), "name"
        )
        components = joined.select(
            "node", coalesce("component", "name").alias("component")
        )
    return components


def _union_find_components(edges: DataFrame) -> DataFrame:
    """Compute connected components with union-find in a single task. The edges must fit in memory."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}
        edge_table = pa.Table.from_batches(list(batches))

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        for a, b in zip(edge_table["a"].to_pylist(), edge_table["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
        columns = (
            pa.array(ids, edge_table["a"].type)
            for ids in (list(parents), list(map(find_root, parents)))
        )
        yield pa.record_batch(list(columns), names=["node", "component"])

    return edges.coalesce(1).mapInArrow(
        union_find, edges.toDF("node", "component").schema
    )


def _find_min_neighbours(edges: DataFrame, passes_done: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return xxhash64(lit(passes_done), column) if passes_done else col(column)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", sort_key("offer")).alias("name")
    )


def _renamed(edges: DataFrame, size: int, names: DataFrame) -> DataFrame:
    labelled = edges
    for endpoint in ("a", "b"):
        labelled = _left_join_lookup(
            labelled, size, names.toDF(endpoint, f"name_{endpoint}"), endpoint
        )
    cross_edges = labelled.filter(col("name_a") != col("name_b"))
    return (
        cross_edges.select(least("name_a", "name_b"), greatest("name_a", "name_b"))
        .toDF("a", "b")
        .distinct()
    )


def _left_join_lookup(
    rows: DataFrame, size: int, lookup: DataFrame, key: str
) -> DataFrame:
    """Left join to ``lookup``, skipping skew detection and salting if the row count ``size`` fits in one task."""
    if size <= SHARE_ROWS:
        return rows.join(lookup, key, "left")
    return join_salted(rows, lookup, [key], "left", share_rows=SHARE_ROWS)
