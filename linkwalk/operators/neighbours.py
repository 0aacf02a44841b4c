"""Build an exact k-nearest-neighbour graph of 2D points, regardless of spatial skew.

Points are partitioned by rank, first along x and then along y, into cells of equal count. Each point
first searches its own cell, which gives an upper bound on its search radius. Only if that radius
crosses the cell boundary does it traverse a bounding box tree to find the other cells in range.
Box and point distances are rounded the same way, so floating-point error cannot drop a neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.graph import Graph
from linkwalk.operators.ordering import leaders, with_positions
from linkwalk.operators.skew import Lookup, skew_aware_join, ensure_min_partitions
from linkwalk.operators.spatial import has_finite_coordinates
from linkwalk.runtime.lineage import discard, keep_and_measure, materialize

_COORDINATE_COLUMNS = ["x", "y"]
_CELL_COLUMNS = ["slab", "row"]
_NEIGHBOUR_COLUMNS = ["square", "id"]
# Each node of the bounding box tree has up to 2**_FANOUT_BITS children along each axis.
_FANOUT_BITS = 2


def neighbour_graph(points: DataFrame, k: int, cell_points: int = 1024) -> Graph:
    """Build the directed ``k``-nearest-neighbour graph of points (``id``, ``x``, ``y``), breaking ties by id.

    Edges have weight 1, a 1-based ``position`` and a ``distance``. Points without finite coordinates
    are dropped. Points with identical coordinates share one query, and only the first ``k + 1`` of
    them are neighbour candidates, so further duplicates add no search cost.

    Args:
        cell_points: Maximum number of points per cell. Points within a cell are compared pairwise.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    valid_points = points.where(has_finite_coordinates())
    coords = valid_points.select(
        "id",
        *(
            (F.col(axis).cast("double") + 0.0).alias(axis)
            for axis in _COORDINATE_COLUMNS
        ),
    )
    # Search for k + 1 neighbours because the results may include the query point itself.
    cells, side = _partition_into_cells(
        leaders(coords, k + 1, ["id"], _COORDINATE_COLUMNS), max(cell_points, 4 * k + 8)
    )
    query_points = F.filter("points", lambda point: point["asks"]).alias("asking")
    local_batches = cells.select(
        F.struct(*_CELL_COLUMNS, "box").alias("home"), query_points, "points"
    )
    local_knn = materialize(_search(ensure_min_partitions(local_batches), k + 1))

    squared_radius = F.coalesce(F.get("nearest", k)["square"], F.lit(math.inf)).alias(
        "reach"
    )
    margins = [
        F.col(axis) - F.col(f"box.{axis}_{bound}")
        for axis in _COORDINATE_COLUMNS
        for bound in ("low", "high")
    ]
    queries = local_knn.select(
        *_COORDINATE_COLUMNS,
        "home.box",
        F.col("home").dropFields("box").alias("home"),
        squared_radius,
    )
    boundary_queries = queries.where(
        F.least(*(margin * margin for margin in margins)) <= F.col("reach")
    ).drop("box")
    probes = _join_cells_in_range(boundary_queries, cells, side).where(
        F.struct(*_CELL_COLUMNS) != F.col("home")
    )
    probe_batches = probes.groupBy(*_CELL_COLUMNS, "home").agg(
        F.collect_list(F.struct(*_COORDINATE_COLUMNS)).alias("asking")
    )
    candidates = _search(
        probe_batches.join(cells.hint("merge"), _CELL_COLUMNS), k + 1
    ).select(*_COORDINATE_COLUMNS, F.inline("nearest"))
    top_candidates = leaders(candidates, k + 1, _NEIGHBOUR_COLUMNS, _COORDINATE_COLUMNS)
    cross_cell_knn = top_candidates.groupBy(*_COORDINATE_COLUMNS).agg(
        F.collect_list(F.struct(*_NEIGHBOUR_COLUMNS)).alias("nearest")
    )

    nearest = F.slice(
        F.sort_array(F.flatten(F.collect_list("nearest"))), 1, k + 1
    ).alias("nearest")
    merged_knn = materialize(
        local_knn.drop("home")
        .unionByName(cross_cell_knn)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(nearest)
    )
    discard(cells, local_knn)
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["id"] != F.col("id")), 1, k
    )
    pairs = skew_aware_join(coords, merged_knn, _COORDINATE_COLUMNS).select(
        "id", F.posexplode(neighbours).alias("at", "other")
    )
    edges = pairs.selectExpr(
        "id AS src",
        "other.id AS dst",
        "1D AS weight",
        "at + 1 AS position",
        "sqrt(other.square) AS distance",
    )
    return Graph(edges, valid_points, all_listed=True)


def _partition_into_cells(
    targets: DataFrame, cell_points: int
) -> tuple[DataFrame, int]:
    """Return each cell's ``points`` (sorted by id) and bounding ``box``, and the cell count per axis."""
    flagged = targets.select(
        "id", *_COORDINATE_COLUMNS, (F.col("position") == 1).alias("asks")
    )
    points_df, metrics = keep_and_measure(
        flagged, F.count("*").alias("n"), keep=materialize
    )
    side = max(1, math.ceil(math.sqrt(metrics["n"] / cell_points)))
    bucket = F.expr(f"(position - 1) * {side} div group_size")
    for name, order, by in (
        ("slab", ["x", "y", "id"], []),
        ("row", ["y", "x", "id"], ["slab"]),
    ):
        points_df = (
            with_positions(points_df, order, by)
            .withColumn(name, bucket)
            .drop("position", "group_size")
        )
    points = F.sort_array(
        F.collect_list(F.struct("id", *_COORDINATE_COLUMNS, "asks"))
    ).alias("points")
    return (
        materialize(
            points_df.groupBy(*_CELL_COLUMNS).agg(
                points, _bounding_box("x", "x", "y", "y")
            )
        ),
        side,
    )


def _bounding_box(x_low: str, x_high: str, y_low: str, y_high: str) -> Column:
    bounds = {
        "x_low": F.min(x_low),
        "x_high": F.max(x_high),
        "y_low": F.min(y_low),
        "y_high": F.max(y_high),
    }
    return F.struct(*(bound.alias(name) for name, bound in bounds.items())).alias("box")


def _join_cells_in_range(queries: DataFrame, cells: DataFrame, side: int) -> DataFrame:
    """Join each query to every cell whose bounding box is within its squared search radius, ``reach``."""
    dx, dy = (
        F.expr(f"greatest(box.{axis}_low - {axis}, {axis} - box.{axis}_high, 0D)")
        for axis in _COORDINATE_COLUMNS
    )
    enclosing_box = _bounding_box("box.x_low", "box.x_high", "box.y_low", "box.y_high")
    probes = queries.withColumns(dict.fromkeys(_CELL_COLUMNS, F.lit(0).cast("long")))
    for shift in reversed(range(0, (side - 1).bit_length(), _FANOUT_BITS)):
        boxes = cells.groupBy(*_parent_cell_columns(shift)).agg(enclosing_box)
        children = F.collect_list(F.struct(*_CELL_COLUMNS, "box")).alias("inner")
        parents = Lookup(
            boxes.groupBy(*_parent_cell_columns(_FANOUT_BITS)).agg(children),
            _CELL_COLUMNS,
        )
        joined = parents.join(probes if parents.is_small else materialize(probes))
        probes = joined.select(*queries.columns, F.inline("inner")).where(
            dx * dx + dy * dy <= F.col("reach")
        )
        probes = probes.drop("box")
    return probes


def _parent_cell_columns(bits: int) -> list[Column]:
    return [F.shiftright(name, bits).alias(name) for name in _CELL_COLUMNS]


def _search(meetings: DataFrame, k: int) -> DataFrame:
    """For each query point in ``asking``, return its ``home`` cell and the ``nearest`` of that row's ``points``."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_cell, queries, points in zip(*batch.columns, strict=True):
                x, y, candidate_x, candidate_y = (
                    point_list.values.field(axis).to_numpy()
                    for point_list in (queries, points)
                    for axis in _COORDINATE_COLUMNS
                )
                with np.errstate(over="ignore"):
                    squared_distances = np.square(x[:, None] - candidate_x) + np.square(
                        y[:, None] - candidate_y
                    )
                indices = _k_smallest_indices(
                    squared_distances, min(k, len(candidate_x))
                )
                nearest_squared = np.take_along_axis(squared_distances, indices, 1)
                ids = points.values.field("id")
                neighbours = pa.StructArray.from_arrays(
                    [nearest_squared.ravel(), ids.take(indices.ravel())],
                    _NEIGHBOUR_COLUMNS,
                )
                offsets = pa.array(np.arange(len(x) + 1) * indices.shape[1], pa.int32())
                nearest = pa.ListArray.from_arrays(offsets, neighbours)
                yield pa.record_batch(
                    {
                        "x": x,
                        "y": y,
                        "home": pa.repeat(source_cell, len(x)),
                        "nearest": nearest,
                    }
                )

    projected = meetings.select("home", "asking", "points")
    (_, cell_type), (_, id_type) = projected.selectExpr("home", "points[0].id").dtypes
    schema = f"x double, y double, home {cell_type}, nearest array<struct<square: double, id: {id_type}>>"
    return projected.mapInArrow(search_batches, schema)


def _k_smallest_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values, ordered by value and then index."""
    thresholds = np.partition(values, k - 1, axis=1)[:, k - 1, None]
    rows, columns = np.nonzero(values <= thresholds)
    sorted_columns = columns[np.lexsort((values[rows, columns], rows))]
    return sorted_columns[
        np.searchsorted(rows, np.arange(len(values)))[:, None] + np.arange(k)
    ]
