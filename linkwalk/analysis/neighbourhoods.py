"""Blocked array layout for symmetric arcs, which avoids row-level shuffles and sorts in Louvain iterations.

Vertices are range-partitioned into blocks by their 64-bit hash, together with their incoming arcs. Since
every arc has a reverse, each block can determine locally which of its vertices another block needs, and
both order them identically. Each iteration therefore sends only their community ids and community volumes.
Block size is bounded, so the number of blocks grows with the graph.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.ranking.links import create_bucketed_session
from linkwalk.runtime.lineage import checkpoint, discard
from linkwalk.runtime.session import TILE_ROWS, rebind_to_session

_STATE_SCHEMA = "block int, strength binary, community binary, held binary, merit decimal(38, 0), n_restless bigint"
_MESSAGE_SCHEMA = "block int, sender int, community binary, volume binary"
_VERTEX_ARRAYS = ("ids", "strength", "told", "cuts")
_ARC_ARRAYS = ("loop", "degree", "slots", "weight")
_XXHASH_PRIMES = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5],
    "u8",
)


@dataclass(frozen=True)
class BlockedGraph:
    """A block-partitioned graph. Its iteration state has one row per ``block``, with an array of communities.

    Attributes:
        vertices: Each block's sorted ``ids``, their ``strength`` and a routing table: ``told`` holds the
            indices of the vertices to send, and ``cuts`` holds each destination block's offsets into ``told``.
        arcs: Each block's ``ids`` with their self-loop weight (``loop``) and ``degree``, plus each arc's
            ``weight`` and index (``slots``) into the block's distinct source ids (``heard``). Each vertex's
            first arc is a zero-weight self-loop, so that it also receives its own community.
    """

    vertices: DataFrame
    arcs: DataFrame
    n_blocks: int

    def pack(self, membership: DataFrame) -> DataFrame:
        """Build the per-block state from ``id`` and ``community`` rows."""

        def pack_block(block: pa.Table, rows: pa.Table) -> pa.Table:
            community = (
                rows["community"]
                .take(pc.index_in(_deserialize_arrays(block, "ids"), rows["id"]))
                .to_numpy()
            )
            return _build_state(block, community, community, 0, 0)

        rows = rebind_to_session(
            membership.select("id", "community"), self.arcs.sparkSession
        )
        return self._meet(
            self.vertices,
            rows.withColumn("block", _block_id("id", self.n_blocks)),
            pack_block,
            _STATE_SCHEMA,
        )

    def held(self, state: DataFrame) -> DataFrame:
        """Return each ``id`` with its ``community`` from before the latest iteration."""

        def unpack_block(block: pa.Table, block_state: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "id": _deserialize_arrays(block, "ids"),
                    "community": _deserialize_arrays(block_state, "held"),
                }
            )

        return self._meet(
            self.vertices,
            state.select("block", "held"),
            unpack_block,
            "id long, community long",
        )

    def move(
        self, state: DataFrame, iteration: int, penalty: float, downhill_percent: int
    ) -> DataFrame:
        """Run one iteration and return the new state, with pre-move scores (``merit``) and proposed move counts (``n_restless``).

        Args:
            iteration: Iteration number, hashed with each vertex to produce its pseudorandom draw.
            penalty: Expected weight between a vertex and a community, per unit of strength times volume.
            downhill_percent: Probability, in percent, of accepting a move to a smaller community.
        """

        def update_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            return _choose_moves(
                block, messages.sort_by("sender"), iteration, penalty, downhill_percent
            )

        return self._meet(
            self.arcs.drop("heard"), self._news(state), update_block, _STATE_SCHEMA
        )

    def between(self, membership: DataFrame) -> DataFrame:
        """Return the arcs with ``src_community`` and ``dst_community``, including a self-loop for every vertex."""

        def unpack_arcs(block: pa.Table, messages: pa.Table) -> pa.Table:
            degree, src_idx, weight = (
                _deserialize_arrays(block, name)
                for name in ("degree", "slots", "weight")
            )
            offsets = np.cumsum(degree) - degree
            weight[offsets] = _deserialize_arrays(block, "loop")
            values_by_suffix = {
                "": _deserialize_arrays(block, "heard"),
                "_community": _deserialize_arrays(
                    messages.sort_by("sender"), "community"
                ),
            }
            columns = {
                f"src{suffix}": values[src_idx]
                for suffix, values in values_by_suffix.items()
            }
            columns |= {
                f"dst{suffix}": values[src_idx[offsets]].repeat(degree)
                for suffix, values in values_by_suffix.items()
            }
            return pa.table(columns | {"weight": weight})

        schema = (
            "src long, src_community long, dst long, dst_community long, weight long"
        )
        return self._meet(
            self.arcs, self._news(self.pack(membership)), unpack_arcs, schema
        )

    def _news(self, state: DataFrame) -> DataFrame:
        """Build the messages that give each block its neighbouring vertices' communities and their volumes.

        Each community's volume is aggregated from per-block partial sums in the block that owns its id.
        """
        n_blocks = self.n_blocks

        def emit_partial_volumes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_state in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                community_ids, _, partial_sums = _add_up(
                    _deserialize_arrays(block_state, "community"),
                    _deserialize_arrays(block_state, "strength"),
                )
                offsets = np.searchsorted(
                    _block_ids_from_hashes(community_ids, n_blocks), range(n_blocks + 1)
                )
                yield from _build_messages(
                    block_state, offsets, community_ids, partial_sums
                ).to_batches()

        def sum_volumes(partials: pa.Table) -> pa.Table:
            partials = partials.sort_by("sender")
            offsets = np.zeros(n_blocks + 1, np.int64)
            _, inverse, volumes = _add_up(
                _deserialize_arrays(partials, "community"),
                _deserialize_arrays(partials, "volume"),
            )
            offsets[partials["sender"].to_numpy() + 1] = (
                pc.binary_length(partials["volume"]).to_numpy() // 8
            )
            return _build_messages(
                partials, np.cumsum(offsets), inverse[:0], volumes[inverse]
            )

        def send_to_neighbours(block: pa.Table, messages: pa.Table) -> pa.Table:
            messages = messages.sort_by("sender")
            send_idx = _deserialize_arrays(block, "told")
            community = _deserialize_arrays(messages, "community")
            volume = _deserialize_arrays(messages, "volume")[
                np.unique(community, return_inverse=True)[1]
            ]
            return _build_messages(
                block,
                _deserialize_arrays(block, "cuts"),
                community[send_idx],
                volume[send_idx],
            )

        partials = state.select("block", "community", "strength").mapInArrow(
            emit_partial_volumes, _MESSAGE_SCHEMA
        )
        totals = (
            partials.repartitionById(n_blocks, "block")
            .groupBy("block")
            .applyInArrow(sum_volumes, _MESSAGE_SCHEMA)
        )
        local_communities = state.selectExpr(
            "block", "-1 AS sender", "community", "X'' AS volume"
        )
        return self._meet(
            self.vertices,
            local_communities.union(totals),
            send_to_neighbours,
            _MESSAGE_SCHEMA,
        )

    def _meet(
        self, blocks: DataFrame, rows: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        cogrouped = blocks.groupBy("block").cogroup(
            rows.repartitionById(self.n_blocks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(func, schema)


@contextmanager
def neighbourhoods(arcs: DataFrame, n_arcs: int) -> Iterator[BlockedGraph]:
    """Yield a ``BlockedGraph`` and release its checkpoints on exit. Each vertex's arcs must fit in one tile.

    Args:
        arcs: Hashed ``src`` and ``dst`` with an integer ``weight``, one row per vertex pair and direction.
    """
    spark = arcs.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # A Louvain iteration needs about twice as much memory per arc as a ranking step does per link.
    n_blocks = cores * math.ceil(2 * n_arcs / TILE_ROWS.get(spark) / cores)
    session = create_bucketed_session(spark, n_blocks)
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 2**31 - 1)
    rows = rebind_to_session(arcs.select("src", "dst", "weight"), session)
    schema = ", ".join(
        [
            "block int",
            *(f"{n} binary" for n in (*_VERTEX_ARRAYS, *_ARC_ARRAYS, "heard")),
        ]
    )
    packed = rows.repartitionById(n_blocks, _block_id("dst", n_blocks)).mapInArrow(
        lambda batches: _build_blocks(list(batches), n_blocks), schema
    )
    blocks = checkpoint(
        packed.repartitionById(n_blocks, "block").sortWithinPartitions("block")
    )
    vertex_blocks = checkpoint(blocks.drop(*_ARC_ARRAYS, "heard"))
    arc_blocks = checkpoint(blocks.drop("told", "cuts"))
    discard(blocks)
    try:
        yield BlockedGraph(vertex_blocks, arc_blocks, n_blocks)
    finally:
        discard(vertex_blocks, arc_blocks)


def _build_blocks(
    batches: list[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    if not batches:
        return
    src, dst, weight = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    ids, dst_idx, strength = _add_up(dst, weight)
    loop_weight = np.zeros_like(ids)
    is_non_loop = src != dst
    loop_weight[dst_idx[~is_non_loop]] = weight[~is_non_loop]
    src_ids, src_idx = np.unique(np.append(ids, src[is_non_loop]), return_inverse=True)
    dst_idx = np.append(np.arange(len(ids)), dst_idx[is_non_loop])
    order = _stable_argsort(dst_idx)
    src_blocks = _block_ids_from_hashes(src_ids, n_blocks)
    routing_keys = np.sort(src_blocks[src_idx] << 32 | dst_idx)
    routing_keys = routing_keys[_group_starts(routing_keys)]
    arrays = {"ids": ids, "strength": strength, "told": routing_keys & 0xFFFFFFFF}
    arrays |= {
        "cuts": np.searchsorted(routing_keys >> 32, range(n_blocks + 1)),
        "loop": loop_weight,
    }
    arrays |= {"degree": np.bincount(dst_idx), "slots": src_idx[order]}
    arrays |= {
        "weight": np.append(np.zeros_like(ids), weight[is_non_loop])[order],
        "heard": src_ids,
    }
    yield from pa.table(
        _row(pa.array([src_blocks[src_idx[0]]], pa.int32()), arrays)
    ).to_batches()


def _choose_moves(
    block: pa.Table,
    messages: pa.Table,
    iteration: int,
    penalty: float,
    downhill_percent: int,
) -> pa.Table:
    ids, strength, loop_weight, degree, src_idx, weight = (
        _deserialize_arrays(block, n) for n in ("ids", "strength", *_ARC_ARRAYS)
    )
    communities = _deserialize_arrays(messages, "community")
    volumes = _deserialize_arrays(messages, "volume")
    current_idx = src_idx[np.cumsum(degree) - degree]
    community_codes = pa.array(communities).dictionary_encode().indices.to_numpy()
    group_keys = np.arange(len(ids)).repeat(degree) << 32 | community_codes[src_idx]
    order = np.argsort(group_keys, kind="stable")
    offsets = _group_starts(group_keys[order])
    candidate_weight = np.add.reduceat(weight[order], offsets)
    first_arc_idx = order[offsets]
    vertex_idx = group_keys[first_arc_idx] >> 32
    candidate_idx = src_idx[first_arc_idx]

    is_current = candidate_idx == current_idx[vertex_idx]
    vertex_strength = strength[vertex_idx]
    scores = candidate_weight - penalty * vertex_strength * (
        volumes[candidate_idx] - vertex_strength * is_current
    )
    best = _argmax_per_group(vertex_idx, scores)
    best = best[_argmax_per_group(vertex_idx[best], is_current[best])]
    for tiebreaker in (volumes, communities):
        best = best[
            _argmax_per_group(vertex_idx[best], tiebreaker[candidate_idx[best]])
        ]
    proposed = communities[candidate_idx[best]]
    current = communities[current_idx]
    volume_diff = volumes[candidate_idx[best]] - volumes[current_idx]
    should_move = (
        (volume_diff > 0)
        | ((volume_diff == 0) & (proposed > current))
        | (rehash(ids, iteration) % 100 < downhill_percent)
    )
    total_score = _rounded_sum(scores[is_current] + loop_weight)
    return _build_state(
        block,
        np.where(should_move, proposed, current),
        current,
        total_score,
        np.count_nonzero(proposed != current),
    )


def rehash(hashes: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64(key, salt)`` from ``xxhash64(key)`` and a 32-bit integer salt."""
    prime1, prime2, prime3, prime5 = _XXHASH_PRIMES
    acc = (hashes.view("u8") + prime5 + 4) ^ (np.atleast_1d(salt).astype("u8") * prime1)
    acc = (acc << 23 | acc >> 41) * prime2 + prime3
    acc = (acc ^ acc >> 33) * prime2
    acc = (acc ^ acc >> 29) * prime3
    return (acc ^ acc >> 32).view(np.int64)


def _rounded_sum(values: np.ndarray) -> int:
    """Round each value to an integer and return the exact sum, even if it exceeds 64 bits."""
    frac_part, int_part = np.modf(values)
    high, low = np.divmod(int_part + np.trunc(2 * frac_part), 2.0**32)
    return (int(high.astype(np.int64).sum()) << 32) + int(low.astype(np.int64).sum())


def _argmax_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of each group's maximum, including ties. Group ids must be sorted and contiguous from 0."""
    return np.flatnonzero(
        values == np.maximum.reduceat(values, _group_starts(group_ids))[group_ids]
    )


def _group_starts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))


def _stable_argsort(indices: np.ndarray) -> np.ndarray:
    return np.sort(indices << 32 | np.arange(len(indices))) & 0xFFFFFFFF


def _add_up(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum values by key, returning the sorted unique keys, the inverse indices and the per-key totals."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.zeros_like(unique_keys)
    np.add.at(totals, inverse, values)
    return unique_keys, inverse, totals


def _block_id(hash_col: str, n_blocks: int) -> Column:
    return F.shiftright((F.shiftright(hash_col, 32) + 2**31) * n_blocks, 32).cast("int")


def _block_ids_from_hashes(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    """Map vertex hashes to block ids. This is the NumPy equivalent of ``_block_id``."""
    return ((hashes >> 32) + 2**31) * n_blocks >> 32


def _build_state(
    block: pa.Table,
    community: np.ndarray,
    prev_community: np.ndarray,
    score: int,
    n_proposed_moves: int,
) -> pa.Table:
    row = _row(
        block["block"],
        {
            "strength": _deserialize_arrays(block, "strength"),
            "community": community,
            "held": prev_community,
        },
    )
    metrics = {
        "merit": pa.array([Decimal(score)], pa.decimal128(38)),
        "n_restless": [n_proposed_moves],
    }
    return pa.table(row | metrics)


def _build_messages(
    sender: pa.Table, offsets: np.ndarray, community: np.ndarray, volume: np.ndarray
) -> pa.Table:
    """Build one message row for each destination block with a non-empty range in ``offsets``."""
    dst_blocks = np.flatnonzero(np.diff(offsets))
    columns = {
        "block": pa.array(dst_blocks, pa.int32()),
        "sender": pa.repeat(sender["block"][0], len(dst_blocks)),
    }
    for name, array in {"community": community, "volume": volume}.items():
        columns[name] = pa.array(
            [array[offsets[i] : offsets[i + 1]].tobytes() for i in dst_blocks],
            pa.binary(),
        )
    return pa.table(columns)


def _row(block_id: pa.Array, arrays: Mapping[str, np.ndarray]) -> dict[str, pa.Array]:
    return {
        "block": block_id,
        **{name: pa.array([array.tobytes()]) for name, array in arrays.items()},
    }


def _deserialize_arrays(table: pa.Table, col_name: str) -> np.ndarray:
    """Deserialize a binary column into int64 arrays and concatenate them in row order."""
    return np.concatenate(
        [np.frombuffer(cell.as_buffer(), np.int64) for cell in table[col_name]]
    )
