"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993)."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwalk.llm.columns import (
    unique_column_name,
    let,
    long_array,
    seeded_row_hash,
    text_or_empty,
)
from linkwalk.llm.histogram import (
    MAX_KEY,
    MAX_SPLITTERS,
    HistogramBin,
    count_cells,
    find_target_bins,
    rank_among,
    subdivide,
)
from linkwalk.runtime.lineage import discard, keep_and_measure, materialize

#: Per-record overhead in bytes, excluding the text.
RECORD_BYTES = 16
_ID_BITS = 24
_TIE_BITS = 40


@dataclass(frozen=True)
class _Splitters:
    """Range partition boundaries, each paired with the number of preceding rows.

    Attributes:
        between_keys: Boundaries expressed as sort keys.
        within_keys: Boundaries expressed as ``_fine_key`` values for ``heavy_keys``.
    """

    between_keys: Sequence[tuple[int, int]] = ()
    within_keys: Sequence[tuple[int, int]] = ()
    heavy_keys: Sequence[int] = ()

    @property
    def rows_before(self) -> list[int]:
        return sorted(
            [0, *(n_rows for _, n_rows in (*self.between_keys, *self.within_keys))]
        )

    def part_of(self, key: Column, tiebreaker: Column) -> Column:
        partition_id = rank_among(key, [boundary for boundary, _ in self.between_keys])
        if fine_boundaries := [boundary for boundary, _ in self.within_keys]:
            partition_id += let(
                _fine_key(key, tiebreaker, self.heavy_keys),
                lambda fine_key: rank_among(fine_key, fine_boundaries),
            )
        return partition_id


def content_key() -> Column:
    """Return a pseudorandom sort key (text hash, then id hash) that keeps identical texts adjacent."""
    text_hash = F.shiftleft(F.xxhash64(text_or_empty()), _ID_BITS)
    return text_hash.bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS)
    )


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
    part_bytes: int = 128 << 20,
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (a contiguous, zero-based index per shard).

    Shards are consecutive key ranges. Their boundaries are computed from exact byte counts on a narrow
    projection of keys and sizes, so full documents are shuffled only once. Large shards are split into
    partitions the same way, so no task sorts much more than ``part_bytes``. Beyond a few hundred
    partitions, each is subdivided into equal-width key ranges whose cumulative counts stay in a
    DataFrame, so the amount collected to the driver does not grow with the input.

    A null text has size 16. Ties on the key are broken by a hash of ``doc_id`` and text, which is also
    used to split keys whose total size exceeds the tolerance. Rows with the same key, id and text get
    consecutive slots in one shard. With fewer distinct rows than shards, some shards are empty.

    Args:
        key: Integer sort key; null is treated as 0. With the default, ``content_key``, identical
            texts share a shard unless their total size exceeds both the tolerance and the
            largest document, in which case they are split by id.
        tolerance: Maximum deviation from the mean shard size, as a fraction of the mean. If the
            largest document, including its duplicates, is bigger, its size is the bound instead.
    """
    if n_shards < 1 or part_bytes < 1 or tolerance < 0:
        raise ValueError(
            "n_shards and part_bytes must be positive, and tolerance not negative"
        )
    order_col, tie_col, part_col, offset_col = (
        unique_column_name(docs, name) for name in ("order", "tie", "part", "first")
    )
    keyed_docs = docs.withColumns(
        {
            order_col: (
                content_key() if key is None else F.coalesce(key.cast("long"), F.lit(0))
            ),
            tie_col: F.shiftrightunsigned(seeded_row_hash(), 64 - _TIE_BITS),
            "size": F.octet_length(text_or_empty()).cast("long") + RECORD_BYTES,
        }
    )
    key_sizes, metrics = keep_and_measure(
        keyed_docs.select(
            F.col(order_col).alias("key"),
            F.col(tie_col).alias("tie"),
            F.col("size").alias("weight"),
        ),
        F.sum("weight").alias("total"),
        F.max("weight").alias("largest"),
        keep=materialize,
    )
    shard_bytes = (metrics["total"] or 0) / n_shards
    tasks_per_shard = max(1, math.ceil(shard_bytes / part_bytes))
    parts_per_shard = min(tasks_per_shard, max(1, MAX_SPLITTERS // n_shards))
    n_subparts = math.ceil(tasks_per_shard / parts_per_shard)
    n_parts = n_shards * parts_per_shard
    tolerance_bytes = min(tolerance * shard_bytes, n_subparts * part_bytes / 4)

    def is_within_tolerance(cell: HistogramBin) -> bool:
        is_single_text = key is None and cell.low >> _ID_BITS == cell.high >> _ID_BITS
        return cell.weight <= tolerance_bytes or (
            is_single_text and cell.weight <= metrics["largest"]
        )

    splitters = _find_splitters(
        key_sizes, n_parts, tolerance_bytes, is_within_tolerance
    )
    if n_subparts == 1:
        rows_before = splitters.rows_before
        first_slots = [
            n_rows - rows_before[i - i % parts_per_shard]
            for i, n_rows in enumerate(rows_before)
        ]
        partitioned = keyed_docs.withColumn(
            part_col, splitters.part_of(F.col(order_col), F.col(tie_col))
        )
        partitioned = partitioned.repartitionById(n_parts, part_col).withColumn(
            offset_col, long_array(first_slots)[F.col(part_col)]
        )
    else:
        get_subpartition_id = _subdivide_parts(
            key_sizes, splitters, n_parts, n_subparts
        )
        slot_offsets = _compute_slot_offsets(
            key_sizes,
            get_subpartition_id(F.col("key"), F.col("tie")),
            parts_per_shard * n_subparts,
        )
        join_inputs = keyed_docs.withColumn(
            part_col, get_subpartition_id(F.col(order_col), F.col(tie_col))
        ), slot_offsets.toDF(part_col, offset_col)
        partitioned, slot_offsets = (
            df.repartitionById(n_parts * n_subparts, part_col) for df in join_inputs
        )
        partitioned = partitioned.join(slot_offsets.hint("shuffle_hash"), part_col)
    discard(key_sizes)

    shard = F.floor(F.col(part_col) / (parts_per_shard * n_subparts)).cast("int")
    row_index = (
        F.row_number().over(
            Window.partitionBy(part_col).orderBy(order_col, tie_col, "doc_id", "size")
        )
        - 1
    )
    return partitioned.withColumns(
        {"shard": shard, "slot": F.col(offset_col) + row_index}
    ).drop(order_col, tie_col, part_col, offset_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write ``shard_documents`` output to a new directory, one Parquet file per partition, sorted by slot."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _find_splitters(
    key_sizes: DataFrame,
    n_parts: int,
    tolerance_bytes: float,
    is_within_tolerance: Callable[[HistogramBin], bool],
) -> _Splitters:
    """Find partition boundaries by key, then by tiebreaker within heavy keys that must be split."""
    totals = count_cells(key_sizes)
    if not totals:
        return _Splitters()
    targets = [
        totals[0].weight * partition_id // n_parts for partition_id in range(1, n_parts)
    ]
    key_boundaries = []
    unresolved_targets = []
    heavy_keys = set()
    for target, cell in zip(
        targets,
        find_target_bins(key_sizes, *totals, targets, is_within_tolerance),
        strict=True,
    ):
        if is_within_tolerance(cell) or cell.rows == 1:
            key_boundaries.append(_nearest_bin_edge(cell, target))
        else:
            unresolved_targets.append(target)
            heavy_keys.add(cell.low)
    if not heavy_keys:
        return _Splitters(key_boundaries)
    fine_key_sizes = key_sizes.withColumn(
        "key", _fine_key(F.col("key"), F.col("tie"), sorted(heavy_keys))
    )
    bins = find_target_bins(
        fine_key_sizes,
        *count_cells(fine_key_sizes),
        unresolved_targets,
        lambda cell: cell.weight <= tolerance_bytes,
    )
    return _Splitters(
        key_boundaries,
        list(map(_nearest_bin_edge, bins, unresolved_targets)),
        sorted(heavy_keys),
    )


def _subdivide_parts(
    key_sizes: DataFrame, splitters: _Splitters, n_parts: int, n_subparts: int
) -> Callable[[Column, Column], Column]:
    """Return a partitioner that subdivides each partition by key, or by tiebreaker if it has one key."""
    bound_aggs = [agg_fn(name) for name in ("key", "tie") for agg_fn in (F.min, F.max)]
    bounds = key_sizes.groupBy(splitters.part_of(F.col("key"), F.col("tie"))).agg(
        *bound_aggs
    )
    use_tiebreaker, lows, highs = ([0] * n_parts for _ in range(3))
    for partition_id, low, high, *tie_bounds in bounds.collect():
        use_tiebreaker[partition_id], lows[partition_id], highs[partition_id] = (
            (1, *tie_bounds) if low == high else (0, low, high)
        )

    def get_subpartition_id(key: Column, tiebreaker: Column) -> Column:
        def subdivide_partition(partition_id: Column) -> Column:
            split_key = F.when(
                long_array(use_tiebreaker)[partition_id] > 0, tiebreaker
            ).otherwise(key)
            return subdivide(partition_id, split_key, lows, highs, n_subparts)

        return let(splitters.part_of(key, tiebreaker), subdivide_partition)

    return get_subpartition_id


def _compute_slot_offsets(
    key_sizes: DataFrame, subpartition_id: Column, subparts_per_shard: int
) -> DataFrame:
    """Count the rows that precede each subpartition within its shard."""
    shard_window = Window.partitionBy(
        F.floor(F.col("piece") / subparts_per_shard)
    ).orderBy("piece")
    counts = key_sizes.groupBy(subpartition_id.alias("piece")).count()
    return materialize(
        counts.withColumn("count", F.sum("count").over(shard_window) - F.col("count"))
    )


def _nearest_bin_edge(cell: HistogramBin, target: int) -> tuple[int, int]:
    """Return the bin edge nearest the target as (first key above the edge, row count below it)."""
    if 2 * (target - cell.weight_below) < cell.weight or cell.high == MAX_KEY:
        return cell.low, cell.rows_below
    return cell.high + 1, cell.rows_below + cell.rows


def _fine_key(key: Column, tiebreaker: Column, heavy_keys: Sequence[int]) -> Column:
    """Build an order-preserving key that splits heavy keys by tiebreaker and collapses the ranges between them."""
    edges = [
        edge
        for heavy_key in heavy_keys
        for edge in (heavy_key, heavy_key + 1)
        if edge <= MAX_KEY
    ]
    range_index = rank_among(key, edges).cast("long")
    return let(
        range_index,
        lambda index: F.shiftleft(index, _TIE_BITS) + index % 2 * tiebreaker,
    )
