"""Store edges as indexed arrays, so an iteration over a large graph shuffles vectors instead of rows.

Vertices are hash-partitioned into blocks, and a vertex's index is its position in its block's sorted
ids. A block's outgoing edges form one tile, or several if a high-degree vertex skews the block. Each
task processes a bundle of tiles and pre-aggregates their contributions by target. The mapping from a
bundle's partial sums to each block's vertices is computed once, so iterations never hash, join or
shuffle vertex ids.

More sending tasks means more partial sums per target, so the layout uses the fewest bundles that keep
all cores busy. A bundle's edges stream through its task in pieces, one per target block. Blocks, tiles
and bundles are bounded in size, so only their number grows with the graph.

Edge rows are shuffled only once, into their tiles. Merging duplicate edges, filtering to a subgraph
and summing each vertex's weights are all done on the arrays.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.ranking.links import create_bucketed_session
from linkwalk.runtime.lineage import checkpoint, discard, keep_and_measure
from linkwalk.runtime.session import TILE_ROWS, rebind_to_session

#: Named vectors, each with one value per vertex in a block.
Vectors = dict[str, np.ndarray]
#: A block's updated vectors, and rows of metrics for Spark to aggregate.
BlockResult = tuple[Vectors, Sequence[Sequence[float]]]

# Limits how many vectors a sending task holds in memory.
_TILES_PER_BUNDLE = 8


@dataclass(frozen=True)
class BlockLayout(ABC):
    """Vertices partitioned into blocks. A state has one row per ``block`` and one binary column per vector.

    Attributes:
        ids: The sorted ``ids`` of each block.
    """

    ids: DataFrame

    @property
    @abstractmethod
    def n_blocks(self) -> int:
        """The number of blocks the vertices are partitioned into."""

    @property
    def session(self) -> SparkSession:
        """The session to use for state DataFrames when iterating over these blocks."""
        return self.ids.sparkSession

    def pack(self, df: DataFrame) -> DataFrame:
        """Pack one row per ``id`` into a state with one vector per value column, filling nulls with 0."""
        names = df.drop("id").columns

        def pack_block(block: pa.Table, block_rows: pa.Table) -> pa.Table:
            ordered = block_rows.take(pc.index_in(_read_ids(block), block_rows["id"]))
            return _row(
                block,
                ({name: ordered[name].fill_null(0).to_numpy() for name in names}, []),
            )

        double_cols = [F.col(name).cast("double") for name in names]
        keyed_df = df.select(
            _block_index("id", self.n_blocks).alias("block"), "id", *double_cols
        )
        cogrouped = self.ids.groupBy("block").cogroup(
            self._by_block(keyed_df).groupBy("block")
        )
        return cogrouped.applyInArrow(pack_block, _state_schema(names))

    def unpack(self, state: DataFrame, names: Sequence[str]) -> DataFrame:
        """Unpack the named state vectors into one row per ``id``."""

        def unpack_block(block: pa.Table, block_state: pa.Table) -> pa.Table:
            return pa.table(
                {"id": _read_ids(block), **_decode_vectors(block_state, names)}
            )

        id_type = self.ids.schema["ids"].dataType.elementType.simpleString()
        grouped_state = self._by_block(
            state.select("block", *names).dropna(subset="block")
        ).groupBy("block")
        schema = ", ".join([f"id {id_type}", *(f"{name} double" for name in names)])
        return (
            self.ids.groupBy("block")
            .cogroup(grouped_state)
            .applyInArrow(unpack_block, schema)
        )

    def stacked(self, states: Sequence[DataFrame]) -> DataFrame:
        """Union and checkpoint several states, co-located by block, for ``merge_stacked_states``."""
        indexed_states = (
            state.withColumn("at", F.lit(i)) for i, state in enumerate(states)
        )
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), indexed_states
        )
        return _materialize_by_key(
            union_df.dropna(subset="block"), "block", self.n_blocks
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.n_blocks, "block")


@dataclass(frozen=True)
class TiledLayout(BlockLayout):
    """A graph partitioned into vertex blocks and edge tiles.

    After a step, each block's state is in its ``_home`` partition (the bundle of its first tile), with a
    replica that has a null ``block`` for each additional tile. The next step can then send and receive
    without shuffling the state.

    Attributes:
        tiles: The edges from each ``_bundle`` to each ``block``, sorted by target: source indices, edge
            values, and a bitmap marking where each new target starts. If the values are normalized,
            an extra row per ``tile`` holds the totals to divide them by.
        routes: The vertex indices (``targets``) of the incoming partial sums, keyed by home bundle,
            block and sending bundle.
        n_shards: The number of tiles in each block.
        bundles: The partition keys of the bundles. Tiles are assigned to them round-robin.
    """

    tiles: DataFrame
    routes: DataFrame
    n_shards: list[int]
    bundles: list[int]

    @property
    def n_blocks(self) -> int:
        return len(self.n_shards)

    def step(
        self,
        state: DataFrame,
        names: Sequence[str],
        weight_by_vector: Mapping[str, str],
        update: Callable[[Vectors, Vectors], BlockResult],
    ) -> DataFrame:
        """Propagate vectors along the weighted edges, then ``update`` each block from its inflows.

        Args:
            names: The state vectors to carry forward.
            weight_by_vector: Maps each vector to propagate to the edge value it is multiplied by.
            update: Computes a block's new vectors from its current ones and each propagated vector's inflow.
        """
        state = state if "_home" in state.columns else self._at_home(state)
        n_tiles = sum(self.n_shards)
        n_bundles = len(self.bundles)

        def send_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _compute_partial_sums(batches, weight_by_vector, n_tiles, n_bundles)

        def aggregate_messages(routes: pa.Table, messages: pa.Table) -> pa.Table:
            targets = dict(
                zip(routes["_bundle"].to_pylist(), routes["targets"], strict=True)
            )
            (_, state_index), *incoming = sorted(
                (key, i) for i, key in enumerate(messages["_bundle"].to_pylist())
            )
            vectors = _decode_vectors(messages, names, state_index)
            inflows = {name: np.zeros(len(vectors[name])) for name in weight_by_vector}
            for bundle, i in incoming:
                indices = _decode_array(targets[bundle], np.int32).astype(np.intp)
                for name, inflow in inflows.items():
                    np.add.at(inflow, indices, _decode_byte_planes(messages[name][i]))
            return _row(messages, update(vectors, inflows))

        value_cols = [
            name
            for name in self.tiles.columns
            if name.partition("_")[2] in weight_by_vector.values()
        ]
        pieces = self.tiles.select(
            "_bundle", "block", "tile", "sources", "breaks", *value_cols
        )
        replicas = state.selectExpr("_home AS _bundle", "tile", *weight_by_vector)
        # Both sides of each union are co-partitioned, so neither is shuffled. Rows with a null block sort first.
        inputs = pieces.unionByName(replicas, allowMissingColumns=True)
        schema = ", ".join(
            ["block int, _bundle int", *(f"{name} binary" for name in weight_by_vector)]
        )
        sums = (
            inputs.sortWithinPartitions("_bundle", "block")
            .groupBy("_bundle")
            .applyInArrow(send_messages, schema)
        )
        block_state = state.selectExpr(
            "_home", "block", "-1 AS _bundle", *names
        ).dropna(subset="block")
        messages = block_state.unionByName(
            _repartition_by_home_bundle(sums, self.n_shards, self.bundles),
            allowMissingColumns=True,
        )
        cogrouped = self.routes.groupBy("_home", "block").cogroup(
            messages.groupBy("_home", "block")
        )
        return self._at_home(
            cogrouped.applyInArrow(aggregate_messages, _state_schema(names))
        )

    def _at_home(self, state: DataFrame) -> DataFrame:
        replicas = state.select("*", _explode_tiles(F.col("block"), self.n_shards))
        if max(self.n_shards) > 1:
            is_first = F.col("tile") == _first_tile(F.col("block"), self.n_shards)
            replicas = replicas.withColumns(
                {name: F.when(is_first, F.col(name)) for name in ("block", "figures")}
            )
        keyed_df = replicas.withColumn(
            "_home", _bundle_key(F.col("tile"), self.bundles)
        )
        return keyed_df.repartition(len(self.bundles), "_home")


def merge_stacked_states(
    stacked: DataFrame,
    merge: Callable[[list[Vectors]], BlockResult],
    names: Sequence[str],
) -> DataFrame:
    """Apply ``merge`` to each block's stacked states, in order, and return a state with the named vectors."""
    vector_cols = stacked.drop("block", "at", "figures").columns

    def merge_block(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows["at"].to_numpy()).tolist()
        states = [
            _decode_vectors(
                rows, [name for name in vector_cols if rows[name][i].is_valid], i
            )
            for i in order
        ]
        return _row(rows, merge(states))

    return stacked.groupBy("block").applyInArrow(merge_block, _state_schema(names))


class IndexedGraph(NamedTuple):
    """A graph indexed and partitioned by ``build_tiled_graph``.

    Attributes:
        totals: A state with ``in_<value>`` and ``out_<value>``: the sums over each vertex's edges.
        has_repeats: Whether the vertex list contained duplicate ids.
    """

    layout: TiledLayout
    totals: DataFrame
    has_repeats: bool

    def vertices(self) -> DataFrame:
        """Return one row per ``id`` with its totals."""
        return self.layout.unpack(
            self.totals, self.totals.drop("block", "figures").columns
        )


@contextmanager
def tiled_links(numbered: IndexedGraph) -> Iterator[TiledLayout]:
    """Persist the tiles within a ``with`` block and release them on exit. States can still be unpacked later."""
    tiles = numbered.layout.tiles.persist()
    routes = numbered.layout.routes.persist()
    try:
        yield numbered.layout
    finally:
        discard(tiles.unpersist(), routes.unpersist(), numbered.totals)


def build_tiled_graph(
    edges: DataFrame,
    vertices: DataFrame,
    n_rows: int,
    only_listed: bool = False,
    as_shares: bool = True,
) -> IndexedGraph:
    """Index a graph and partition it into a ``TiledLayout``.

    Args:
        edges: ``src``, ``dst`` and one ``values_<name>`` column per edge value. Duplicate edges are merged
            by summing their values. Every edge also has an implicit ``degree`` value of 1. Scanned twice.
        vertices: The ``id`` of each explicitly listed vertex, of the same type as ``src`` and ``dst``.
        n_rows: The approximate number of vertices plus edges.
        only_listed: Drop edges with an endpoint that is not in ``vertices``.
        as_shares: Make steps normalize each value by its source vertex's total. A total of 0 gives 0.
    """
    spark = edges.sparkSession
    id_type = vertices.schema["id"].dataType.simpleString()
    value_names = [
        name.removeprefix("values_") for name in edges.drop("src", "dst").columns
    ]
    cores = spark.sparkContext.defaultParallelism
    tile_rows = TILE_ROWS.get(spark)
    n_blocks = cores * math.ceil(n_rows / tile_rows / cores)
    total_names = [*dict.fromkeys(["degree", *value_names])]
    session = create_bucketed_session(spark, n_blocks)
    # Tile size is already bounded, and any lower limit makes Spark check the batch size after every row.
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 2**31 - 1)
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", False)
    edges, src_block = rebind_to_session(edges, session), _block_index("src", n_blocks)

    edge_counts = dict(edges.groupBy(src_block).count().collect())
    n_shards = [
        max(1, round(edge_counts.get(block, 0) * n_blocks / n_rows))
        for block in range(n_blocks)
    ]
    n_keys = {"block": n_blocks, "tile": sum(n_shards)}

    def repartition_by(df: DataFrame, key: str) -> DataFrame:
        return df.repartitionById(n_keys[key], key)

    def format_binary_fields(*names: str) -> str:
        return ", ".join(f"{name} binary" for name in names)

    tile = _first_tile(src_block, n_shards) + F.pmod(
        F.hash("src", "dst"), F.lit(n_shards)[src_block]
    )
    tiled_edges = edges.repartitionById(n_keys["tile"], tile).withColumn(
        "block", _block_index("dst", n_blocks)
    )
    schema = f"tile int, {format_binary_fields('pairs', *(f'values_{name}' for name in value_names))}"
    schema += f", named array<struct<block int, side string, ids array<{id_type}>>>"
    staged_tiles = checkpoint(
        tiled_edges.mapInArrow(
            lambda batches: _merge_links(list(batches), n_shards), schema
        )
    )
    # Rows hold whole arrays from here on, so limit each Arrow batch to a few of them.
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 1 << 20)

    endpoints = repartition_by(
        staged_tiles.select("tile", F.inline("named")), "block"
    ).groupBy("block")
    keyed_vertices = rebind_to_session(
        vertices.select(_block_index("id", n_blocks).alias("block"), "id"), session
    )
    index_df = endpoints.cogroup(
        repartition_by(keyed_vertices, "block").groupBy("block")
    ).applyInArrow(
        lambda key, block_endpoints, block_vertices: _index_block_ids(
            key[0], block_endpoints, block_vertices, only_listed
        ),
        f"block int, ids array<{id_type}>, has_repeats boolean,"
        " found array<struct<tile int, side string, numbers binary>>",
    )
    index_df, metrics = keep_and_measure(
        index_df, F.count_if("has_repeats").alias("n_repeating")
    )
    ids = _materialize_by_key(
        index_df.select("block", "ids").where("size(ids) > 0"), "block", n_blocks
    )

    endpoint_indices = repartition_by(
        index_df.select("block", F.inline("found")), "tile"
    ).groupBy("tile")
    edge_cols = ["sources", *(f"values_{name}" for name in value_names)]
    array_fields = format_binary_fields(
        "numbers", *(f"totals_{name}" for name in total_names), *edge_cols
    )
    cogrouped = (
        repartition_by(staged_tiles.drop("named"), "tile")
        .groupBy("tile")
        .cogroup(endpoint_indices)
    )
    parts = cogrouped.applyInArrow(
        _finalize_tile, f"tile int, block int, side string, {array_fields}"
    )
    n_bundles = cores * math.ceil(n_keys["tile"] / _TILES_PER_BUNDLE / cores)
    bundles = _find_partition_keys(session, n_bundles)
    parts = repartition_by(
        parts.withColumn("_bundle", _bundle_key(F.col("tile"), bundles)), "block"
    )
    parts = checkpoint(parts.sortWithinPartitions("block", "_bundle"))
    discard(staged_tiles, index_df)

    partial_totals = parts.drop(*edge_cols).groupBy("block")
    total_cols = [f"{side}_{name}" for side in ("in", "out") for name in total_names]
    totals = checkpoint(
        ids.groupBy("block")
        .cogroup(partial_totals)
        .applyInArrow(_add_up, _state_schema(total_cols))
    )

    encoded_cols = (
        f"{prefix}_{name}" for name in value_names for prefix in ("values", "codes")
    )
    schema = f"block int, _bundle int, {format_binary_fields('targets', 'sources', 'breaks', *encoded_cols)}"
    incoming = parts.where("side = 'in'").groupBy("block", "_bundle")
    pieces = checkpoint(
        incoming.applyInArrow(
            lambda group: _build_piece(group, n_keys["tile"], n_bundles), schema
        )
    )
    tiles = pieces.drop("targets").withColumn("tile", F.lit(None).cast("int"))
    if as_shares:
        divisors = totals.selectExpr(
            "block", "X'' AS sources", *(f"out_{n} AS totals_{n}" for n in total_names)
        )
        tiles = tiles.unionByName(
            _replicate_state_to_tiles(divisors, n_shards, bundles),
            allowMissingColumns=True,
        )
    tiles = checkpoint(tiles.repartition(n_bundles, "_bundle"))
    routes = _repartition_by_home_bundle(
        pieces.select("block", "_bundle", "targets"), n_shards, bundles
    )
    routes = checkpoint(routes.sortWithinPartitions("_home", "block"))
    discard(parts, pieces)
    return IndexedGraph(
        TiledLayout(ids, tiles, routes, n_shards, bundles),
        totals,
        metrics["n_repeating"] > 0,
    )


def _merge_links(
    batches: list[pa.RecordBatch], n_shards: list[int]
) -> Iterator[pa.RecordBatch]:
    """Merge a tile's duplicate edges into ``pairs`` of target and source positions in the ``named`` ids."""
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    tile = TaskContext.get().partitionId()
    sources, targets = (
        edges[endpoint].combine_chunks().dictionary_encode()
        for endpoint in ("src", "dst")
    )
    target_blocks = np.empty(len(targets.dictionary), np.int32)
    target_blocks[targets.indices.to_numpy()] = edges["block"].to_numpy()
    block_order = np.argsort(target_blocks, kind="stable")
    target_positions = np.empty(len(block_order), np.int64)
    target_positions[block_order] = np.arange(len(block_order))

    pairs = (
        target_positions[targets.indices.to_numpy()] << 32 | sources.indices.to_numpy()
    )
    order = np.argsort(pairs)
    pairs = pairs[order]
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    row = {
        "tile": pa.array([tile], pa.int32()),
        "pairs": _to_binary_array(pairs[starts]),
    }
    for name in _names_with_prefix(edges, "values"):
        row[f"values_{name}"] = _to_binary_array(
            np.add.reduceat(edges[f"values_{name}"].to_numpy()[order], starts)
        )
    src_block = np.repeat(np.arange(len(n_shards)), n_shards)[tile]
    part_keys, offsets = _parts(target_blocks, src_block, len(sources.dictionary))
    ids = pa.concat_arrays([targets.dictionary.take(block_order), sources.dictionary])
    row["named"] = _to_nested_array(
        part_keys | {"ids": pa.ListArray.from_arrays(offsets, ids)}
    )
    yield from pa.table(row).to_batches()


def _index_block_ids(
    block: pa.Scalar, endpoints: pa.Table, vertices: pa.Table, only_listed: bool
) -> pa.Table:
    """Return a block's sorted ``ids`` and the indices of each tile's endpoints, with -1 for unmatched ids."""
    vertex_ids = pc.unique(vertices["id"])
    endpoint_ids = _read_ids(endpoints)
    ids = (
        vertex_ids
        if only_listed
        else pc.unique(pa.chunked_array([vertex_ids, endpoint_ids]))
    ).sort()
    indices = pc.index_in(endpoint_ids, ids).fill_null(-1).to_numpy()
    offsets = np.append(0, np.cumsum(pc.list_value_length(endpoints["ids"]).to_numpy()))
    part_keys = {name: endpoints[name].combine_chunks() for name in ("tile", "side")}
    row = {
        "block": pa.repeat(block, 1),
        "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
    }
    row["has_repeats"] = [len(vertex_ids) < len(vertices)]
    return pa.table(
        row
        | {
            "found": _to_nested_array(
                part_keys | {"numbers": _to_binary_array(indices, offsets)}
            )
        }
    )


def _finalize_tile(draft: pa.Table, found: pa.Table) -> pa.Table:
    """Drop a tile's unmatched edges, split the rest by target ``block`` and compute partial vertex totals."""
    found = found.sort_by([("side", "ascending"), ("block", "ascending")])
    *target_chunks, source_indices = (
        _decode_array(cell, np.int32) for cell in found["numbers"]
    )
    *blocks, src_block = found["block"].to_pylist()
    target_indices = np.concatenate(target_chunks)
    target_blocks = np.repeat(blocks, [len(chunk) for chunk in target_chunks])
    pairs = _decode_array(draft["pairs"][0], np.int64)
    sources = source_indices[pairs & 0xFFFFFFFF]
    target_positions = pairs >> 32
    if not (
        valid_mask := (sources >= 0) & (target_indices[target_positions] >= 0)
    ).any():
        return pa.table({})
    sources = sources[valid_mask]
    target_positions = target_positions[valid_mask]
    is_new_target = np.diff(target_positions, prepend=target_positions[0]) > 0
    unique_targets = np.append(target_positions[0], target_positions[is_new_target])
    unique_sources = np.flatnonzero(np.bincount(sources))
    parts, offsets = _parts(
        target_blocks[unique_targets], src_block, len(unique_sources)
    )
    parts["numbers"] = _to_binary_array(
        np.append(target_indices[unique_targets], unique_sources).astype(np.int32),
        offsets,
    )

    values = {
        name: _decode_array(draft[f"values_{name}"][0])[valid_mask]
        for name in _names_with_prefix(draft, "values")
    }
    target_positions = np.cumsum(is_new_target)
    for name, value in ({"degree": np.ones(len(sources))} | values).items():
        totals = np.append(
            np.bincount(target_positions, value),
            np.bincount(sources, value)[unique_sources],
        )
        parts[f"totals_{name}"] = _to_binary_array(totals, offsets)
    edge_offsets = np.searchsorted(target_positions, offsets)
    parts["sources"] = _to_binary_array(sources, edge_offsets)
    parts |= {
        f"values_{name}": _to_binary_array(value, edge_offsets)
        for name, value in values.items()
    }
    return pa.table({"tile": pa.repeat(draft["tile"][0], len(offsets) - 1), **parts})


def _build_piece(parts: pa.Table, n_tiles: int, n_bundles: int) -> pa.Table:
    """Pack a bundle's edges to one block into a row. Source indices match ``_interleave_vectors``."""
    parts, tiles_per_bundle = parts.sort_by("tile"), math.ceil(n_tiles / n_bundles)

    def decode_column(name: str, dtype: type = np.float64) -> np.ndarray:
        return np.concatenate([_decode_array(cell, dtype) for cell in parts[name]])

    targets = (
        decode_column("numbers", np.int32)
        .astype(np.int64)
        .repeat(decode_column("totals_degree").astype(np.intp))
    )
    sorted_keys = np.sort(targets << 32 | np.arange(len(targets)))
    targets = (sorted_keys >> 32).astype(np.int32)
    order = sorted_keys & 0xFFFFFFFF
    is_new_target = np.diff(targets, prepend=targets[0]) > 0
    edge_counts = pc.binary_length(parts["sources"]).to_numpy() // 4
    tile_positions = (parts["tile"].to_numpy() // n_bundles).repeat(edge_counts)
    arrays = {
        "targets": np.append(targets[0], targets[is_new_target]),
        "breaks": np.packbits(is_new_target),
    }
    arrays["sources"] = (
        decode_column("sources", np.int32) * tiles_per_bundle + tile_positions
    )[order]
    for name in _names_with_prefix(parts, "values"):
        arrays[f"values_{name}"], arrays[f"codes_{name}"] = _dictionary_encode(
            decode_column(f"values_{name}")[order]
        )
    row = {name: _to_binary_array(array) for name, array in arrays.items()}
    return pa.table(
        {"block": parts["block"][:1], "_bundle": parts["_bundle"][:1], **row}
    )


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
    weight_by_vector: Mapping[str, str],
    n_tiles: int,
    n_bundles: int,
) -> Iterator[pa.RecordBatch]:
    """Yield per-target sums for each piece in a bundle. Tile vectors and totals must precede the pieces."""
    tile_vectors: dict[str, dict[int, np.ndarray]] = {}
    vectors: Vectors = {}
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        if (tile := row["tile"][0].as_py()) is not None:
            for name in (
                *weight_by_vector,
                *(
                    f"totals_{weight_name}"
                    for weight_name in _names_with_prefix(row, "totals")
                ),
            ):
                if row[name][0].is_valid:
                    tile_vectors.setdefault(name, {})[tile // n_bundles] = (
                        _decode_array(row[name][0])
                    )
            continue
        if not vectors:
            tiles_per_bundle = math.ceil(n_tiles / n_bundles)
            vectors = _normalize_amounts(
                {
                    name: _interleave_vectors(tile_vectors.pop(name), tiles_per_bundle)
                    for name in list(tile_vectors)
                },
                weight_by_vector,
            )
        sources = _decode_array(row["sources"][0], np.int32).astype(np.intp)
        target_positions = np.unpackbits(
            _decode_array(row["breaks"][0], np.uint8), count=len(sources)
        ).astype(np.intp)
        np.cumsum(target_positions, out=target_positions)
        weights = {
            weight_name: _link_values(row, weight_name, sources, vectors)
            for weight_name in set(weight_by_vector.values())
        }
        sums = {"block": row["block"], "_bundle": row["_bundle"]}
        for name, weight_name in weight_by_vector.items():
            contributions = vectors[name].take(sources)
            contributions *= weights[weight_name]
            sums[name] = _encode_byte_planes(
                np.bincount(target_positions, contributions)
            )
        yield pa.record_batch(sums)


def _interleave_vectors(
    vectors: Mapping[int, np.ndarray], tiles_per_bundle: int
) -> np.ndarray:
    """Interleave a bundle's tile vectors into one vector, padding shorter ones with zeros."""
    matrix = np.zeros((max(map(len, vectors.values())), tiles_per_bundle))
    for tile_position, vector in vectors.items():
        matrix[: len(vector), tile_position] = vector
    return matrix.ravel()


def _normalize_amounts(
    vectors: Vectors, weight_by_vector: Mapping[str, str]
) -> Vectors:
    """Divide vectors by their weight totals. If that could overflow, keep the totals to divide per edge."""
    for weight_name in set(weight_by_vector.values()):
        if (totals := vectors.get(f"totals_{weight_name}")) is not None:
            in_safe_range = np.all((totals == 0) | ((totals > 1e-30) & (totals < 1e30)))
            totals[totals == 0] = np.inf
            if in_safe_range:
                del vectors[f"totals_{weight_name}"]
                for name in (
                    name
                    for name in weight_by_vector
                    if weight_by_vector[name] == weight_name
                ):
                    vectors[name] /= totals
    return vectors


def _add_up(block: pa.Table, parts: pa.Table) -> pa.Table:
    names = _names_with_prefix(parts, "totals")
    parts = parts.sort_by("tile")
    totals = {
        f"{side}_{name}": np.zeros(len(_read_ids(block)))
        for side in ("in", "out")
        for name in names
    }
    for i, side in enumerate(parts["side"].to_pylist()):
        indices = _decode_array(parts["numbers"][i], np.int32).astype(np.intp)
        for name in names:
            np.add.at(
                totals[f"{side}_{name}"],
                indices,
                _decode_array(parts[f"totals_{name}"][i]),
            )
    return _row(block, (totals, []))


def _parts(
    target_blocks: np.ndarray, src_block: int, n_sources: int
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return the ``block``/``side`` keys and offsets of a tile's parts: targets by block, then sources."""
    sizes = np.bincount(target_blocks)
    blocks = np.flatnonzero(sizes)
    part_keys = {
        "block": pa.array([*blocks, src_block], pa.int32()),
        "side": pa.array(["in"] * len(blocks) + ["out"]),
    }
    return part_keys, np.cumsum([0, *sizes[blocks], n_sources]).astype(np.int32)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and uint16 codes, or the raw values and no codes if cardinality is too high."""
    encoded = pa.array(values).dictionary_encode()
    if len(encoded.dictionary) > 1 << 16:
        return values, np.empty(0, np.uint16)
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.uint16)


def _link_values(
    piece: pa.RecordBatch, name: str, sources: np.ndarray, vectors: Vectors
) -> np.ndarray | float:
    values = 1.0
    if name in _names_with_prefix(piece, "values"):
        values = _decode_array(piece[f"values_{name}"][0])
        codes = _decode_array(piece[f"codes_{name}"][0], np.uint16)
        values = values.take(codes) if len(codes) else values
    return (
        values / vectors[f"totals_{name}"].take(sources)
        if f"totals_{name}" in vectors
        else values
    )


def _names_with_prefix(table: pa.Table | pa.RecordBatch, prefix: str) -> list[str]:
    return [
        name.partition("_")[2]
        for name in table.column_names
        if name.startswith(f"{prefix}_")
    ]


def _to_nested_array(columns: Mapping[str, pa.Array]) -> pa.Array:
    """Pack the columns into a single list-of-structs value."""
    rows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays([0, len(rows)], rows)


def _materialize_by_key(df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Checkpoint with one partition per key, so grouping by that key needs no shuffle or sort."""
    return checkpoint(df.repartitionById(n_keys, key).sortWithinPartitions(key))


def _block_index(vertex: Column | str, n_blocks: int) -> Column:
    return F.pmod(F.hash(vertex), F.lit(n_blocks))


def _first_tile(block: Column, n_shards: list[int]) -> Column:
    return _numbers(np.cumsum([0, *n_shards]))[block]


def _numbers(values: Sequence[int]) -> Column:
    """Build an array literal with one JVM call instead of several per element."""
    return F.expr(f"array({', '.join(map(str, values))})")


def _explode_tiles(block: Column, n_shards: list[int]) -> Column:
    if max(n_shards) == 1:
        return block.alias("tile")
    start = _first_tile(block, n_shards)
    end = _first_tile(block + 1, n_shards)
    return F.explode(F.sequence(start, end - 1)).alias("tile")


def _find_partition_keys(session: SparkSession, n_partitions: int) -> list[int]:
    """Find one key that hashes to each partition, because a union only preserves hash partitioning."""
    keys = session.range(64 * n_partitions, numPartitions=1).selectExpr(
        "int(id) AS key"
    )
    return sorted(
        key
        for _, key in keys.groupBy(_block_index("key", n_partitions))
        .min("key")
        .collect()
    )


def _bundle_key(tile: Column, bundles: list[int]) -> Column:
    return _numbers(bundles)[tile % len(bundles)]


def _repartition_by_home_bundle(
    df: DataFrame, n_shards: list[int], bundles: list[int]
) -> DataFrame:
    home_bundle = _bundle_key(_first_tile(F.col("block"), n_shards), bundles)
    return df.withColumn("_home", home_bundle).repartition(len(bundles), "_home")


def _replicate_state_to_tiles(
    state: DataFrame, n_shards: list[int], bundles: list[int]
) -> DataFrame:
    """Replicate each block's vectors once per ``tile`` and add the tile's ``_bundle`` key."""
    replicas = state.select("*", _explode_tiles(F.col("block"), n_shards)).drop("block")
    return replicas.withColumn("_bundle", _bundle_key(F.col("tile"), bundles))


def _state_schema(names: Sequence[str]) -> str:
    return ", ".join(
        [
            "block int",
            *(f"{name} binary" for name in names),
            "figures array<array<double>>",
        ]
    )


def _row(group: pa.Table, result: BlockResult) -> pa.Table:
    vectors, metrics = result
    metrics = pa.array(
        [[list(map(float, row)) for row in metrics]], pa.list_(pa.list_(pa.float64()))
    )
    packed = {name: _to_binary_array(vector) for name, vector in vectors.items()}
    return pa.table({"block": group["block"][:1], **packed, "figures": metrics})


def _read_ids(table: pa.Table) -> pa.Array:
    return table["ids"].combine_chunks().flatten()


def _decode_vectors(
    table: pa.Table, names: Sequence[str], row_index: int = 0
) -> Vectors:
    return {name: _decode_array(table[name][row_index]) for name in names}


def _decode_array(cell: pa.BinaryScalar, dtype: type = np.float64) -> np.ndarray:
    return np.frombuffer(cell.as_buffer(), dtype)


def _encode_byte_planes(doubles: np.ndarray) -> pa.Array:
    """Group the doubles' bytes by position (byte stream split), so the shuffle can compress the exponents."""
    return _to_binary_array(doubles.view(np.uint8).reshape(-1, 8).T.ravel())


def _decode_byte_planes(cell: pa.BinaryScalar) -> np.ndarray:
    return (
        np.stack(list(_decode_array(cell, np.uint8).reshape(8, -1)), axis=1)
        .view(np.float64)
        .ravel()
    )


def _to_binary_array(array: np.ndarray, cuts: np.ndarray | None = None) -> pa.Array:
    """Wrap an array as zero-copy Arrow binary, either as one value or split at the offsets in ``cuts``."""
    offsets = pa.array(
        (np.array([0, len(array)]) if cuts is None else cuts) * array.itemsize,
        pa.int32(),
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(array))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
