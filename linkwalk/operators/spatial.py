"""Build radius graphs from 2D points using a grid-based spatial join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.numbers import is_finite
from linkwalk.graph import Graph
from linkwalk.operators.skew import Lookup
from linkwalk.runtime.session import TASK_ROWS

# The cell itself and half of its neighbours; the other half are covered by symmetry.
_NEIGHBOUR_CELL_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
_CELL_COLUMNS = ["cell_x", "cell_y"]


def has_finite_coordinates() -> Column:
    """Return a predicate that is true when both ``x`` and ``y`` are finite."""
    return is_finite(F.col("x")) & is_finite(F.col("y"))


def get_rejected_points(points: DataFrame) -> DataFrame:
    """Return the points without finite coordinates, with a rejection ``reason``."""
    return points.where(~has_finite_coordinates()).withColumn(
        "reason", F.lit("bad_coordinates")
    )


def radius_graph(points: DataFrame, radius: float) -> Graph:
    """Build an undirected graph connecting points (``id``, ``x``, ``y``) at most ``radius`` apart.

    Edges have weight 1 and a ``distance`` column. Only points in the same or adjacent grid cells are
    compared. The cell size is close to the radius, so the cost is proportional to the number of edges
    found. Dense cells are split into tiles to distribute their comparisons across tasks.
    """
    if not 0 < radius < math.inf:
        raise ValueError(f"radius must be positive and finite, not {radius}")
    # Dividing by a power of two is exact, so cell assignment is correct even for very large coordinates.
    cell_size = 2.0 ** math.ceil(math.log2(radius))
    valid_points = points.where(has_finite_coordinates())
    cell_points = valid_points.select(
        "id", "x", "y", *(_cell_index(axis, cell_size) for axis in "xy")
    )
    candidates = _replicate_to_neighbour_cells(cell_points)

    tile_size = max(1, math.isqrt(TASK_ROWS.get(points.sparkSession)) // 2)
    tile_counts = candidates.groupBy(*_CELL_COLUMNS).agg(
        F.ceil(F.count_if("at_home") / tile_size).alias("n_rows"),
        F.ceil(F.count("*") / tile_size).alias("n_columns"),
    )
    dense_cells = Lookup(tile_counts.where(F.col("n_columns") > 1), _CELL_COLUMNS)
    cell_points = _replicate_to_tiles(
        dense_cells.join(cell_points, how="left"), pick="row", cover="column"
    )
    candidates = _replicate_to_tiles(
        dense_cells.join(candidates, how="left"), pick="column", cover="row"
    )

    other_points = candidates.withColumnsRenamed(
        {name: f"other_{name}" for name in ("id", "x", "y")}
    )
    dx = F.col("x") - F.col("other_x")
    dy = F.col("y") - F.col("other_y")
    edges = (
        cell_points.join(other_points.hint("merge"), [*_CELL_COLUMNS, "row", "column"])
        .where(~F.col("at_home") | (F.col("id") < F.col("other_id")))
        .select(
            F.least("id", "other_id").alias("src"),
            F.greatest("id", "other_id").alias("dst"),
            F.lit(1.0).alias("weight"),
            F.sqrt(dx * dx + dy * dy).alias("distance"),
        )
        .where(F.col("distance") <= radius)
    )
    return Graph(edges, valid_points, directed=False, all_listed=True)


def _cell_index(axis: str, cell_size: float) -> Column:
    """Return the cell index as a double, since it may exceed the range of a long."""
    scaled = F.col(axis) / cell_size
    return (
        F.when(F.abs(scaled) < 2.0**52, F.floor(scaled))
        .otherwise(scaled)
        .alias(f"cell_{axis}")
    )


def _replicate_to_neighbour_cells(points: DataFrame) -> DataFrame:
    offsets = F.array(
        *(
            F.struct(F.lit(x).alias("dx"), F.lit(y).alias("dy"))
            for x, y in _NEIGHBOUR_CELL_OFFSETS
        )
    )
    replicated = points.select("*", F.inline(offsets))
    for axis in "xy":
        cell = F.col(f"cell_{axis}")
        offset = F.col(f"d{axis}")
        # Very large doubles are spaced more than 1 apart, so skip neighbour indices they cannot represent.
        replicated = replicated.where(
            (offset == 0) | ((cell + offset) - cell == offset)
        )
        replicated = replicated.withColumn(f"cell_{axis}", cell + offset)
    return replicated.withColumn(
        "at_home", (F.col("dx") == 0) & (F.col("dy") == 0)
    ).drop("dx", "dy")


def _replicate_to_tiles(points: DataFrame, pick: str, cover: str) -> DataFrame:
    """Hash points along the ``pick`` axis and replicate along ``cover``, so each pair shares one tile."""
    n_buckets, n_replicas = (
        F.greatest(f"n_{axis}s", F.lit(1)) for axis in (pick, cover)
    )
    return (
        points.withColumn(pick, F.pmod(F.xxhash64("id"), n_buckets))
        .withColumn(cover, F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .drop("n_rows", "n_columns")
    )
