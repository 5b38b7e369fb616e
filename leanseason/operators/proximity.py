"""Exact single-linkage clustering of geographic locations, without an all-pairs comparison.

Space is divided into a grid of cubes whose diagonal equals the distance threshold, so all points in a cube share a
cluster and only edges *between* neighbouring cubes have to be found. Using 3D coordinates avoids special cases
for the poles and the date line. One edge per pair of cubes is enough, so dense cubes are not compared point by
point. They are subdivided into smaller cells until their bounding boxes determine the result.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    radians,
    shiftright,
    sin,
    struct,
)

from leanseason.operators.components import connected_components
from leanseason.operators.execution import checkpointed, checkpoint_with_metric

EARTH_RADIUS_KM = 6371

# Two cells are compared point by point if that takes at most this many comparisons; otherwise they are subdivided.
MAX_COMPARISONS = 1024

# Coordinates are integers, scaled so that a cube's side is 2 ** _CUBE_BITS.
_CUBE_BITS = 34
_SPLIT_BITS = 2
_MAX_DISTANCE_SQUARED = 3.0 * 4.0**_CUBE_BITS
_AXES = ("x", "y", "z")

# An edge can span two cubes in each direction. Using only half of the offsets visits each pair of cubes once.
_FORWARD_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def cluster_by_proximity(
    locations: DataFrame,
    id_col: str,
    max_distance_km: float,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Cluster locations by ``latitude`` and ``longitude``, transitively linking those within ``max_distance_km``.

    Returns each location's id, its ``cluster_id`` (the smallest id in the cluster) and ``cluster_size``.
    """
    positions = checkpointed(
        locations.select(id_col, _grid_position(max_distance_km).alias("at"))
    )
    members = positions.withColumn("box", _grid_cell("at", _CUBE_BITS))
    cubes = members.groupBy("box").agg(
        F.min(id_col).alias("node"), count("*").alias("places")
    )
    points = checkpointed(
        members.select("box", "at").distinct().join(cubes, "box").select("node", "at")
    )
    components = connected_components(_find_cube_edges(points, max_comparisons))
    joined = cubes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    clusters = joined.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.sum("places").alias("cluster_size")
    )
    labelled = joined.join(clusters, "component")
    return members.join(labelled, "box").select(id_col, "cluster_id", "cluster_size")


def _grid_position(max_distance_km: float) -> Column:
    chord = 2 * math.sin(max_distance_km / EARTH_RADIUS_KM / 2)
    scale = math.sqrt(_MAX_DISTANCE_SQUARED) / chord
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return struct(
        *(
            floor(value * scale).alias(axis)
            for axis, value in zip(_AXES, unit_vector, strict=True)
        )
    )


def _grid_cell(position_col: str, bits: int) -> Column:
    return struct(
        *(shiftright(f"{position_col}.{axis}", bits).alias(axis) for axis in _AXES)
    )


def _find_cube_edges(points: DataFrame, max_comparisons: int) -> DataFrame:
    """Return the cube pairs (``a``, ``b``) that have a pair of points within the distance threshold."""
    edges, unresolved = [], None
    needs_split = ~col("sparse") & ~col("certain")
    for bits in range(_CUBE_BITS, -1, -_SPLIT_BITS):
        cell_points = points.withColumn("box", _grid_cell("at", bits))
        cell_bounds = _compute_cell_bounds(cell_points)
        pairs = (
            _join_neighbour_cells(cell_bounds)
            if unresolved is None
            else _subdivide_pairs(unresolved, cell_bounds)
        )
        candidates, split_count = checkpoint_with_metric(
            _prune_pairs(pairs, max_comparisons), count_if(needs_split)
        )
        confirmed = candidates.filter("certain").select("a", "b")
        unconfirmed = candidates.join(confirmed.distinct(), ["a", "b"], "left_anti")
        edges += [confirmed, _compare_points(unconfirmed.filter("sparse"), cell_points)]
        if not split_count:
            break
        unresolved = unconfirmed.filter("NOT sparse")
    return reduce(DataFrame.union, edges).distinct()


def _compute_cell_bounds(cell_points: DataFrame) -> DataFrame:
    """Return each cell (``box``) with its cube, point count, a sample point and the bounding box of its points."""
    bounds = [
        f(f"at.{axis}").alias(f"{f.__name__}_{axis}")
        for axis in _AXES
        for f in (F.min, F.max)
    ]
    summary = struct(
        "box", "node", count("*").alias("size"), F.min("at").alias("sample"), *bounds
    )
    return cell_points.groupBy("box", "node").agg(summary.alias("outline")).drop("node")


def _join_neighbour_cells(cell_bounds: DataFrame) -> DataFrame:
    offsets_sql = ", ".join(f"array{offset}" for offset in _FORWARD_OFFSETS)
    neighbour_cell = struct(
        *(
            (col("box")[axis] + col("step")[i]).alias(axis)
            for i, axis in enumerate(_AXES)
        )
    )
    exploded = cell_bounds.withColumn("step", explode(expr(f"array({offsets_sql})")))
    return exploded.select(
        neighbour_cell.alias("box"), col("outline").alias("one")
    ).join(cell_bounds.toDF("box", "other"), "box")


def _subdivide_pairs(unresolved: DataFrame, cell_bounds: DataFrame) -> DataFrame:
    """Expand each unresolved pair of cells into the pairs of their non-empty subcells."""
    subcells = cell_bounds.select(_grid_cell("box", _SPLIT_BITS), "outline")
    return unresolved.join(subcells.toDF("box_a", "one"), "box_a").join(
        subcells.toDF("box_b", "other"), "box_b"
    )


def _prune_pairs(pairs: DataFrame, max_comparisons: int) -> DataFrame:
    """Drop pairs whose bounding boxes are too far apart, and flag those with sample points in range as ``certain``."""
    left, right = col("one"), col("other")
    gaps = [
        greatest(
            left[f"min_{axis}"] - right[f"max_{axis}"],
            right[f"min_{axis}"] - left[f"max_{axis}"],
            lit(0),
        )
        for axis in _AXES
    ]
    return pairs.filter(_within_distance(gaps)).select(
        left["node"].alias("a"),
        right["node"].alias("b"),
        left["box"].alias("box_a"),
        right["box"].alias("box_b"),
        _within_distance(
            [left["sample"][axis] - right["sample"][axis] for axis in _AXES]
        ).alias("certain"),
        (left["size"] <= max_comparisons / right["size"]).alias("sparse"),
    )


def _compare_points(pairs: DataFrame, cell_points: DataFrame) -> DataFrame:
    points = cell_points.select("box", "at")
    point_pairs = pairs.join(points.toDF("box_a", "at_a"), "box_a").join(
        points.toDF("box_b", "at_b"), "box_b"
    )
    offsets = [col("at_a")[axis] - col("at_b")[axis] for axis in _AXES]
    return point_pairs.filter(_within_distance(offsets)).select("a", "b")


def _within_distance(offsets: list[Column]) -> Column:
    return sum(F.pow(offset, 2) for offset in offsets) <= _MAX_DISTANCE_SQUARED
