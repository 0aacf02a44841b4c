"""Convert dense adjacency matrices, stored as one matrix row per DataFrame row, to sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.numbers import is_amount
from linkwalk.graph import Graph
from linkwalk.operators.skew import Lookup


def graph_from_adjacency(
    df: DataFrame, key: str = "matrix_id"
) -> tuple[Graph, DataFrame]:
    """Return graphs built from the valid matrices and a rejection ``reason`` for each invalid one.

    Each non-zero cell becomes an edge from its row to its column; use ``reverse_edges`` for the
    opposite direction. Every row becomes a vertex, including all-zero rows. The reason is the first
    match among ``bad_row_numbers`` (not 0 to n-1 exactly once each), ``not_square`` and ``bad_cell``
    (null, negative or non-finite).

    Args:
        df: Matrix rows in any order, with ``key``, ``row_no`` and the array column ``cells``.
    """
    invalid_matrices = Lookup(_find_invalid_matrices(df, key), [key])
    valid_df = invalid_matrices.join(df, how="left_anti")
    cells = valid_df.select(
        key, "row_no", F.posexplode("cells").alias("column", "weight")
    )
    edges = cells.where(F.col("weight") != 0).select(
        key,
        F.col("row_no").alias("src"),
        F.col("column").cast("long").alias("dst"),
        "weight",
    )
    vertices = valid_df.select(key, F.col("row_no").alias("id"))
    return Graph(edges, vertices, by=(key,), all_listed=True), invalid_matrices.table


def _find_invalid_matrices(df: DataFrame, key: str) -> DataFrame:
    row_stats = df.select(
        key,
        "row_no",
        F.coalesce(F.array_size("cells"), F.lit(-1)).alias("width"),
        F.forall("cells", is_amount).alias("usable"),
    )
    n = F.count("*")
    has_valid_indices = (
        (F.count_distinct("row_no") == n)
        & (F.min("row_no") == 0)
        & (F.max("row_no") < n)
    )
    is_square = (F.min("width") == n) & (F.max("width") == n)
    reason = (
        F.when(~has_valid_indices, "bad_row_numbers")
        .when(~is_square, "not_square")
        .when(~F.bool_and("usable"), "bad_cell")
    )
    return (
        row_stats.groupBy(key)
        .agg(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
