"""Find where the cumulative weight in key order reaches a target, using histograms instead of a sort.

The input is a narrow, materialized DataFrame with a non-null 64-bit ``key`` and a non-negative
integer ``weight``. Each pass shuffles one partial aggregate per bin and task, never the input rows.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.llm.columns import let, long_array

MAX_KEY = 2**63 - 1
_PROBES_PER_PASS = 4096
#: Up to this many targets, a pass collects no more rows than for one. Use ``subdivide`` for finer splits.
MAX_SPLITTERS = _PROBES_PER_PASS // 8


@dataclass(frozen=True)
class HistogramBin:
    """Statistics for the rows between two adjacent boundaries, with exact totals of all preceding rows."""

    low: int
    high: int
    rows: int
    weight: int
    rows_below: int
    weight_below: int


def rank_among(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries less than or equal to ``key``, using binary search."""
    boundary_array = long_array(boundaries)
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(rank: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, rank + step - 1) <= key, rank + step
        ).otherwise(rank)

    return F.aggregate(long_array(steps).cast("array<int>"), F.lit(0), advance)


def subdivide(
    partition: Column,
    key: Column,
    lows: Sequence[int],
    highs: Sequence[int],
    n_splits: int,
) -> Column:
    """Assign subpartition ids in key order by splitting each partition's key range into equal widths."""

    def get_subpartition_id(partition_id: Column) -> Column:
        low, high = (
            long_array(bounds)[partition_id].cast("decimal(20, 0)")
            for bounds in (lows, highs)
        )
        offset = F.greatest(F.least(key, high), low) - low
        return partition_id * n_splits + F.call_function(
            "div", offset * n_splits, high - low + 1
        ).cast("int")

    return partition if n_splits == 1 else let(partition, get_subpartition_id)


def count_cells(df: DataFrame, boundaries: Sequence[int] = ()) -> list[HistogramBin]:
    """Return the non-empty bins defined by sorted boundaries, or the grand totals if none are given."""
    totals_df = df.groupBy(rank_among(F.col("key"), boundaries).alias("cell")).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("weight")
    )
    bins, rows_below, weight_below = [], 0, 0
    for _, low, high, rows, weight in sorted(totals_df.collect()):
        bins.append(HistogramBin(low, high, rows, weight, rows_below, weight_below))
        rows_below += rows
        weight_below += weight
    return bins


def find_target_bins(
    df: DataFrame,
    root_bin: HistogramBin,
    targets: Sequence[int],
    is_converged: Callable[[HistogramBin], bool] = lambda cell: False,
) -> list[HistogramBin]:
    """Find a bin for each target such that ``weight_below <= target < weight_below + weight``.

    Starting from ``root_bin``, which covers all rows, each pass refines the bins that contain a
    target until each one satisfies ``is_converged`` or holds a single key.
    """
    target_bins = [root_bin] * len(targets)
    while bins_to_split := {
        cell for cell in target_bins if cell.low < cell.high and not is_converged(cell)
    }:
        boundaries = {
            edge
            for cell in target_bins
            for edge in (cell.low, cell.high + 1)
            if edge <= MAX_KEY
        }
        for cell in bins_to_split:
            boundaries.update(
                _probes_inside(cell, max(8, _PROBES_PER_PASS // len(bins_to_split)))
            )
        bins = count_cells(df, sorted(boundaries))
        weight_offsets = [cell.weight_below for cell in bins]
        target_bins = [
            bins[bisect_right(weight_offsets, target) - 1] for target in targets
        ]
    return target_bins


def _probes_inside(cell: HistogramBin, max_probes: int) -> range:
    """Return split points at multiples of a power of two, so keys sharing a bit prefix are split last."""
    step = 1 << ((cell.high - cell.low) // max_probes).bit_length()
    return range((cell.low // step + 1) * step, cell.high + 1, step)
