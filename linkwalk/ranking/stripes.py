"""Stored links partitioned by target, so a step shuffles at most one sum per vertex and remote stripe.

Vertex blocks are assigned round-robin to a few stripes, and each stripe's blocks to a group of tasks. A task
holds the incoming links of its own blocks. It reads one stripe's vectors from the previous step's checkpoint,
a block at a time, and aggregates their contributions. Only cross-stripe partial sums are shuffled, so
their number does not grow with the task count, and the state is never shuffled.

The trade-off is that every task in a group rereads the stripe. Blocks, tasks, task groups and stripes
are all bounded in size; a larger graph has more of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.ranking.links import Links, create_bucketed_session
from linkwalk.ranking.tiles import (
    BlockLayout,
    BlockResult,
    Vectors,
    _decode_array,
    _encode_byte_planes,
    _to_binary_array,
    _block_index,
    _bundle_key,
    _dictionary_encode,
    _decode_byte_planes,
    _read_ids,
    _materialize_by_key,
    _find_partition_keys,
    _row,
    _state_schema,
    _decode_vectors,
)
from linkwalk.runtime.lineage import checkpoint, discard, keep_in_parts, get_table_parts
from linkwalk.runtime.session import TILE_ROWS, rebind_to_session
from linkwalk.sources.buckets import BucketSpec
from linkwalk.sources.snapshots import Snapshot

# Limits the links and partial sums that a task holds.
_BLOCKS_PER_TASK = 8
# Limits how many times a stripe's vectors are read per target stripe.
_TASKS_PER_STRIPE = 8
# With more stripes, a vertex receives about as many partial sums as it would with adjacency lists.
_MAX_STRIPES = 8


class BlockAssignment(NamedTuple):
    """Round-robin assignment of blocks to stripes, then to each stripe's ``tasks`` (partition keys)."""

    n_blocks: int
    n_stripes: int
    tasks: list[int]

    @classmethod
    def of(cls, spark: SparkSession, n_rows: int) -> BlockAssignment | None:
        """Return the assignment for ``n_rows`` vertices plus links, or None if too large to benefit."""
        n_blocks = n_rows / TILE_ROWS.get(spark)
        cores = spark.sparkContext.defaultParallelism
        n_stripes = max(2, math.ceil(n_blocks / _BLOCKS_PER_TASK / _TASKS_PER_STRIPE))
        if n_stripes > _MAX_STRIPES:
            return None
        desired_tasks = math.ceil(max(cores, n_blocks / _BLOCKS_PER_TASK) / n_stripes)
        tasks = _find_partition_keys(
            spark, min(max(2, desired_tasks), _TASKS_PER_STRIPE)
        )
        n_tasks = n_stripes * len(tasks)
        return cls(n_tasks * math.ceil(n_blocks / n_tasks), n_stripes, tasks)

    @property
    def tables(self) -> dict[tuple[int, int], str]:
        """The link table name for each (source stripe, target stripe) pair."""
        return {
            (a, b): f"stripe_{a}_to_{b}"
            for a, b in product(range(self.n_stripes), repeat=2)
        }

    @property
    def buckets(self) -> dict[str, BucketSpec]:
        """The bucket spec for each link table."""
        return dict.fromkeys(
            self.tables.values(), BucketSpec(len(self.tasks), ["_task"])
        )

    def stripe(self, rows: DataFrame, number: int, block: str = "block") -> DataFrame:
        """Filter ``rows`` to the blocks of one stripe."""
        return rows.where(F.col(block) % self.n_stripes == number)

    def to_tasks(self, rows: DataFrame, block: str = "block") -> DataFrame:
        """Add each block's ``_task`` key to one stripe's rows and repartition by it."""
        task_key = _bundle_key(F.expr(f"int({block} div {self.n_stripes})"), self.tasks)
        return rows.withColumn("_task", task_key).repartition(len(self.tasks), "_task")


@dataclass(frozen=True)
class StripedLayout(BlockLayout):
    """The layout of a stored graph. Its state is materialized in parts, one per stripe.

    Attributes:
        pieces: A link table per (source stripe, target stripe), with a row per ``_task`` and source ``block``.
            Its arrays have an entry per target block: ``_to``, ``_size``, and the links' indices and values.
        fixed: The state vectors that stay constant across steps. Co-located with their task and read once.
    """

    pieces: Mapping[tuple[int, int], DataFrame]
    grid: BlockAssignment
    fixed: DataFrame | None = None

    @property
    def n_blocks(self) -> int:
        return self.grid.n_blocks

    def start(
        self, rows: DataFrame, mutable_cols: Sequence[str]
    ) -> tuple[StripedLayout, DataFrame]:
        """Pack ``rows``, returning a layout with the fixed columns and a materialized state of ``mutable_cols``."""
        packed = checkpoint(self.pack(rows).drop("figures"))
        fixed, _ = keep_in_parts(
            [
                self.grid.to_tasks(part)
                for part in self.split(packed.drop(*mutable_cols))
            ]
        )
        state, _ = keep_in_parts(self.split(packed.select("block", *mutable_cols)))
        discard(packed)
        return replace(self, fixed=fixed), state

    def split(self, state: DataFrame) -> list[DataFrame]:
        """Split ``state`` into one DataFrame per stripe."""
        return [
            self.grid.stripe(state, stripe) for stripe in range(self.grid.n_stripes)
        ]

    def with_fixed(self, state: DataFrame) -> DataFrame:
        """Join the fixed vectors onto ``state``."""
        return state.join(self.fixed.drop("_task"), "block")

    def unpack(self, state: DataFrame, names: Sequence[str]) -> DataFrame:
        return super().unpack(
            state if set(names) <= set(state.columns) else self.with_fixed(state), names
        )

    def step(
        self,
        state: DataFrame,
        names: Sequence[str],
        amounts: Mapping[str, str],
        update: Callable[[Vectors, Vectors], BlockResult],
        merge: np.ufunc = np.add,
        message_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> list[DataFrame]:
        """Run one step like ``TiledLayout.step``, returning a DataFrame per stripe for ``keep_in_parts``.

        Args:
            merge: Aggregates a vertex's incoming messages, starting from 0.
            message_fn: Maps each vector in ``amounts`` to the values its vertices send.
        """
        fixed_cols = [name for name in names if name in self.fixed.columns]
        mutable_cols = [name for name in names if name not in fixed_cols]

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            inflows = _InflowAccumulator(amounts, merge, message_fn)
            for row in _iter_rows(batches):
                inflows.follow(row)
            yield from inflows.letters()

        def update_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            inflows = _InflowAccumulator(amounts, merge, message_fn)
            state_rows = []
            for row in _iter_rows(batches):
                if row["_to"][0].is_valid:
                    inflows.follow(row)
                elif row["_length"][0].is_valid:
                    inflows.read(row)
                else:
                    state_rows.append(row)
            for row in state_rows:
                old = _decode_vectors(row, names)
                new, metrics = update(
                    old, inflows.of(row["block"][0].as_py(), len(old[names[0]]))
                )
                yield from _row(
                    row, ({name: new[name] for name in mutable_cols}, metrics)
                ).to_batches()

        # The state has one row per block, so this limit drops nothing. It resets the optimizer's size
        # estimate, which the joins would square at every step until it grows large enough to stall planning.
        vectors = [
            df.select("block", *mutable_cols).coalesce(1).limit(self.n_blocks)
            for df in get_table_parts(state)
        ]
        columns = ["_task", "block", *_piece_columns(amounts.values())]
        sum_fields = (
            f"_{part}_{name} binary" for name in amounts for part in ("reached", "sums")
        )
        message_schema = ", ".join(["block int, _length int", *sum_fields])

        def join_vectors(source: int, rows: DataFrame) -> DataFrame:
            return vectors[source].join(rows.hint("shuffle_replicate_nl"), "block")

        def update_stripe(target: int) -> DataFrame:
            link_tables = [
                self.pieces[source, target].select(*columns)
                for source in range(len(vectors))
            ]
            remote = (
                join_vectors(source, rows)
                for source, rows in enumerate(link_tables)
                if source != target
            )
            sums = self.grid.to_tasks(
                reduce(DataFrame.union, remote).mapInArrow(
                    compute_partial_sums, message_schema
                )
            )
            local = link_tables[target]
            fixed = get_table_parts(self.fixed)[target].select(
                "_task", "block", *fixed_cols
            )
            rows = reduce(
                lambda a, b: a.unionByName(b, allowMissingColumns=True),
                [sums, fixed],
                local,
            )
            # All three inputs already have this partitioning, so this adds no shuffle.
            partitioned = rows.repartition(len(self.grid.tasks), "_task")
            return join_vectors(target, partitioned).mapInArrow(
                update_blocks, _state_schema(mutable_cols)
            )

        return [update_stripe(target) for target in range(len(vectors))]


@contextmanager
def striped_tables(
    links: Links,
    vertices: DataFrame,
    grid: BlockAssignment,
    values: Mapping[str, Column],
) -> Iterator[dict[str, DataFrame]]:
    """Yield the snapshot tables that ``open_stripes`` needs.

    Save them inside the ``with`` block, bucketed according to ``BlockAssignment.buckets``.

    Args:
        vertices: The ``id`` of every vertex, which must be an integer or a string.
        values: The values to store for each link, as expressions over its values in ``links``.
    """
    n_blocks = grid.n_blocks
    n_stripes = grid.n_stripes
    names = list(values)
    session = create_bucketed_session(links.session, n_blocks)
    # Group size is already bounded, and with any lower limit Spark checks the batch size after every row.
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 2**31 - 1)
    vertex_blocks = rebind_to_session(
        vertices.select(_block_index("id", n_blocks).alias("block"), "id"), session
    )
    blocks = vertex_blocks.repartitionById(n_blocks, "block").groupBy("block")
    ids = checkpoint(
        blocks.agg(F.sort_array(F.array_distinct(F.collect_list("id"))).alias("ids"))
    )

    indices = ids.selectExpr("block", "posexplode(ids) AS (number, id)")
    indices = indices.selectExpr("id", f"bigint(number) * {n_blocks} + block AS source")
    dst = F.col("dst").cast(vertices.schema["id"].dataType)
    # Group by source stripe and target block, which also splits up targets with a high in-degree.
    group_key = (
        (_block_index(dst, n_blocks) * n_stripes + F.col("source") % n_stripes)
        .cast("int")
        .alias("group")
    )
    value_cols = (value.cast("double").alias(name) for name, value in values.items())
    indexed_links = links.follow(rebind_to_session(indices, links.session))
    arcs = indexed_links.select(group_key, "source", dst.alias("dst"), *value_cols)
    replicated_ids = ids.select(
        "*", F.explode(F.lit(list(range(n_stripes)))).alias("stripe")
    )
    replicated_ids = replicated_ids.selectExpr(
        f"block * {n_stripes} + stripe AS group", "block", "ids"
    )
    grouped_arcs, grouped_ids = (
        rebind_to_session(rows, session)
        .repartitionById(n_blocks * n_stripes, "group")
        .groupBy("group")
        for rows in (arcs, replicated_ids)
    )
    columns = _piece_columns(names)
    schema = ", ".join(
        ["block int, _to int, _size int", *(f"{name} binary" for name in columns[2:])]
    )
    cogrouped = grouped_arcs.cogroup(grouped_ids)
    pieces = checkpoint(
        cogrouped.applyInArrow(
            lambda in_arcs, block: _pieces(in_arcs, block, n_blocks, names), schema
        )
    )

    tables = {"block_ids": ids}
    for (source, target), name in grid.tables.items():
        stripe_pieces = grid.to_tasks(
            grid.stripe(grid.stripe(pieces, source), target, "_to"), "_to"
        )
        rows = stripe_pieces.groupBy("_task", "block").agg(
            F.collect_list(F.struct(*columns)).alias("pieces")
        )
        tables[name] = rows.selectExpr(
            "_task", "block", *(f"pieces.{c} AS {c}" for c in columns)
        )
    try:
        yield tables
    finally:
        discard(ids, pieces)


@contextmanager
def open_stripes(
    snapshot: Snapshot, grid: BlockAssignment, values: Sequence[str]
) -> Iterator[StripedLayout]:
    """Load stored stripes with the selected ``values``, cached on the executors until the ``with`` block exits."""
    session = create_bucketed_session(snapshot.spark, grid.n_blocks)
    # Rows contain arrays, so a task should receive only a few rows per batch.
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 1 << 20)
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", 1)
    session.conf.set("spark.sql.inMemoryColumnarStorage.batchSize", 1)
    ids = _materialize_by_key(
        snapshot.table("block_ids", session), "block", grid.n_blocks
    )
    columns = ["_task", "block", *_piece_columns(values)]
    link_tables = {
        pair: snapshot.table(name, session).select(*columns)
        for pair, name in grid.tables.items()
    }
    try:
        yield StripedLayout(
            ids, {pair: table.persist() for pair, table in link_tables.items()}, grid
        )
    finally:
        for table in link_tables.values():
            table.unpersist()


class _InflowAccumulator:
    """Accumulates incoming contributions for the blocks of one task."""

    def __init__(
        self,
        amounts: Mapping[str, str],
        merge: np.ufunc,
        message_fn: Callable[[np.ndarray], np.ndarray],
    ):
        self._amounts = amounts
        self._merge = merge
        self._sent = message_fn
        self._blocks: dict[int, Vectors] = {}

    def of(self, block: int, size: int) -> Vectors:
        if block not in self._blocks:
            self._blocks[block] = {name: np.zeros(size) for name in self._amounts}
        return self._blocks[block]

    def follow(self, row: pa.RecordBatch) -> None:
        """Propagate a source block's vectors along the links in the same row."""
        vectors = {
            name: self._sent(vector)
            for name, vector in _decode_vectors(row, self._amounts).items()
        }
        pieces = {
            name: row[name].flatten() for name in _piece_columns(self._amounts.values())
        }
        for i, block in enumerate(pieces["_to"].to_pylist()):
            inflows = self.of(block, pieces["_size"][i].as_py())
            endpoints = (
                _decode_array(pieces[col][i], np.int32).astype(np.intp)
                for col in ("_sources", "_targets")
            )
            sources, targets = endpoints
            for name, value in self._amounts.items():
                values = _decode_array(pieces[f"_values_{value}"][i])
                codes = pieces[f"_codes_{value}"][i]
                contributions = vectors[name].take(sources)
                contributions *= (
                    values.take(codes)
                    if len(codes := _decode_array(codes, np.uint16))
                    else values
                )
                self._merge.at(inflows[name], targets, contributions)

    def letters(self) -> Iterator[pa.RecordBatch]:
        """Yield one message per block, encoding each vector as a non-zero bitmap plus the non-zero sums."""
        for block, inflows in self._blocks.items():
            row = {"block": pa.array([block], pa.int32())}
            for name, inflow in inflows.items():
                row["_length"] = pa.array([len(inflow)], pa.int32())
                row[f"_reached_{name}"] = _to_binary_array(
                    np.packbits(nonzero_mask := inflow != 0)
                )
                row[f"_sums_{name}"] = _encode_byte_planes(
                    inflow.compress(nonzero_mask)
                )
            yield pa.record_batch(row)

    def read(self, message: pa.RecordBatch) -> None:
        """Merge one message of partial sums produced by another task's ``letters``."""
        for name, inflow in self.of(
            message["block"][0].as_py(), message["_length"][0].as_py()
        ).items():
            nonzero_mask = np.unpackbits(
                _decode_array(message[f"_reached_{name}"][0], np.uint8)
            ).view(bool)
            self._merge.at(
                inflow,
                np.flatnonzero(nonzero_mask),
                _decode_byte_planes(message[f"_sums_{name}"][0]),
            )


def _pieces(
    arcs: pa.Table, block: pa.Table, n_blocks: int, values: Sequence[str]
) -> pa.Table:
    """Encode a block's incoming links as one row per source block, sorted by target within each row."""
    if not len(arcs):
        return pa.table({})
    ids, (sources, source_blocks) = _read_ids(block), np.divmod(
        arcs["source"].to_numpy(), n_blocks
    )
    targets = pc.index_in(arcs["dst"], ids).to_numpy()
    order = np.argsort(
        (source_blocks * len(ids) + targets) * (sources.max() + 1) + sources
    )
    link_values = {name: arcs[name].to_numpy() for name in values}
    rows = []
    for indices in np.split(order, np.flatnonzero(np.diff(source_blocks[order])) + 1):
        header = [source_blocks[indices[0]], block["block"][0].as_py(), len(ids)]
        arrays = [sources[indices].astype(np.int32), targets[indices]]
        arrays += [
            part
            for name in values
            for part in _dictionary_encode(link_values[name][indices])
        ]
        cells = [
            *(pa.array([field], pa.int32()) for field in header),
            *map(_to_binary_array, arrays),
        ]
        rows.append(pa.table(cells, ["block", *_piece_columns(values)]))
    return pa.concat_tables(rows)


def _piece_columns(values: Iterable[str]) -> list[str]:
    encoded_cols = (
        f"_{part}_{name}"
        for name in dict.fromkeys(values)
        for part in ("values", "codes")
    )
    return ["_to", "_size", "_sources", "_targets", *encoded_cols]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
