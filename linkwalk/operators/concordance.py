"""Exact Kendall rank correlation with ties, without enumerating pairs or sorting in a single task.

Discordant pairs are the inversions between two orderings. Both orderings are split into equal-sized
buckets, which form a grid. Pairs within a grid row are counted by that row's task, and pairs in
different rows of the same column by that column's task. Whether any other pair is discordant
depends only on its two grid cells, so the procedure is repeated on the much smaller set of cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.operators.ordering import with_positions
from linkwalk.runtime.lineage import keep_and_measure, materialize
from linkwalk.runtime.session import HOT_KEY_ROWS

# Pair counts overflow a long at a few billion rows.
_COUNT_TYPE = "decimal(38, 0)"


def kendall_tau(rows: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows``, the ``concordant`` and ``discordant`` pair counts, and ``tau_b`` per group.

    Rows with a null in column ``a`` or ``b`` are ignored, and groups with no remaining rows are omitted.
    ``tau_b`` is null if either column is constant.
    """
    group_key = F.struct(*by, F.lit(0).alias("_all")).alias("group")
    points = rows.select(
        group_key, F.col(a).alias("a"), F.col(b).alias("b"), F.lit(1).alias("n")
    )
    cells, n_cells = _merged(points.where("a IS NOT NULL AND b IS NOT NULL"))

    def count_pairs_by(name: str, *columns: str) -> DataFrame:
        n = F.sum("n").cast(_COUNT_TYPE)
        return (
            cells.groupBy("group", *columns)
            .agg((n * (n - 1) / 2).cast(_COUNT_TYPE).alias(name))
            .drop(*columns)
        )

    partial_counts = [
        cells.select("group", F.col("n").alias("n_rows")),
        count_pairs_by("all"),
        count_pairs_by("tied_a", "a"),
        count_pairs_by("tied_b", "b"),
        count_pairs_by("tied_both", "a", "b"),
        *_partial_discordant_counts(cells, n_cells),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_counts
    )
    totals = combined.groupBy("group").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )
    untied_a, untied_b = (F.col("all") - F.col(name) for name in ("tied_a", "tied_b"))
    concordant = untied_a - F.col("tied_b") + F.col("tied_both") - F.col("discordant")
    denominator = F.sqrt(untied_a.cast("double") * untied_b.cast("double"))
    tau_b = F.try_divide(
        (concordant - F.col("discordant")).cast("double"), denominator
    ).alias("tau_b")
    count_columns = ["n_rows", concordant.alias("concordant"), "discordant"]
    return totals.select("group.*", *count_columns, tau_b).drop("_all")


def count_weighted_inversions(values: np.ndarray, weights: np.ndarray) -> int:
    """Sum ``weights[i] * weights[j]`` over all ``i < j`` with ``values[i] > values[j]``.

    Runs an MSD radix sort on the ranks, counting each pair at the highest bit where its ranks differ.
    """
    ranks = np.unique(values, return_inverse=True)[1]
    inversion_weights = np.zeros_like(weights)
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        prefixes = ranks >> (bit + 1)
        is_set = ranks >> bit & 1
        preceding_weight = np.cumsum(weights * is_set) - weights * is_set
        inversion_weights += (
            preceding_weight - preceding_weight[np.searchsorted(prefixes, prefixes)]
        ) * (1 - is_set)
        order = np.argsort(ranks >> bit, kind="stable")
        ranks = ranks[order]
        weights = weights[order]
        inversion_weights = inversion_weights[order]
    return math.sumprod(weights.tolist(), inversion_weights.tolist())


def _merged(points: DataFrame) -> tuple[DataFrame, int]:
    cells = points.groupBy("group", "a", "b").agg(F.sum("n").alias("n"))
    cells, metrics = keep_and_measure(
        cells, F.count("*").alias("n_cells"), keep=materialize
    )
    return cells, metrics["n_cells"]


def _partial_discordant_counts(cells: DataFrame, n_cells: int) -> Iterator[DataFrame]:
    """Yield partial ``discordant`` counts that sum to the total for each group of weighted cells."""
    hot_key_threshold = HOT_KEY_ROWS.get(cells.sparkSession)
    while n_cells > hot_key_threshold:
        # A bucket size of 2 * sqrt(n_cells) gives a grid with at most a quarter as many cells.
        bucket_size = max(hot_key_threshold, 2 * math.isqrt(n_cells) + 2)
        ranked_by_a = with_positions(cells, ["a", "b"], ["group"]).withColumn(
            "row", _position_bucket(bucket_size)
        )
        ranked_by_b = with_positions(
            ranked_by_a.drop("position", "group_size"), ["b", "a"], ["group"]
        )
        grid = materialize(
            ranked_by_b.withColumn("column", _position_bucket(bucket_size))
        )
        yield _count_within(grid, ["row"], "a", "b")
        grid = grid.where(F.col("group_size") > bucket_size)
        yield _count_within(grid, ["column"], "position", "row")
        cells, n_cells = _merged(
            grid.selectExpr("group", "row AS a", "column AS b", "n")
        )
    yield _count_within(cells, [], "a", "b")


def _position_bucket(side: int) -> Column:
    return F.expr(f"(position - 1) div {side}")


def _count_within(
    cells: DataFrame, stripe: list[str], first: str, second: str
) -> DataFrame:
    """Count weighted pairs that are strictly discordant in ``first`` and ``second``, per group and ``stripe``."""

    def count_discordant(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(first, "ascending"), (second, "ascending")])
        total = count_weighted_inversions(rows[second].to_numpy(), rows["n"].to_numpy())
        return pa.table(
            {
                "group": rows["group"][:1],
                "discordant": pa.array([total], pa.decimal128(38)),
            }
        )

    schema = cells.select(
        "group", F.lit(None).cast(_COUNT_TYPE).alias("discordant")
    ).schema
    projected = cells.select("group", *stripe, first, second, "n")
    return projected.groupBy("group", *stripe).applyInArrow(count_discordant, schema)
