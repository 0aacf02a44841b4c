"""K-means clustering of embeddings using exact integer arithmetic and zone map pruning.

Vectors are sorted once along a Hilbert curve and split into blocks, each with a bounding box.
Each iteration uses box-to-centroid distances to prune centroids that cannot be nearest to any
vector in a block, and compares only the rest with its vectors. Iterations shuffle only partial sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.numbers import is_finite
from linkwalk.llm import batches
from linkwalk.llm.hilbert import hilbert_keys
from linkwalk.runtime.lineage import discard, keep_and_measure, materialize

#: Maximum total number of centroid components. Limits the data collected and broadcast.
MAX_COMPONENTS = 1 << 22

_CURVE_BITS = 16
# The squared distance between two vectors with at most this norm fits in a long.
_MAX_NORM = 1.5e9
# Bounding box distances are doubles; this tolerance prevents rounding errors from pruning a tie.
_MARGIN = 1 + 1e-9
_EXACT_SUM_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class Clustering:
    """Final ``centroids``, per-cluster ``inertia`` and assignments (``vec_id``, ``cluster``, ``distance``)."""

    centroids: np.ndarray
    inertia: list[int]
    assignments: DataFrame


@dataclass(frozen=True)
class Blocks:
    """An in-memory batch of blocks: their bounding boxes, sizes and concatenated vectors."""

    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray
    vectors: np.ndarray

    def candidates(self, centroids: np.ndarray) -> np.ndarray:
        """Return a (centroid, block) mask of the pairs that bounding box distances cannot prune."""
        min_distances, max_distances = np.empty((2, len(centroids), len(self.sizes)))
        for cluster_id, centroid in enumerate(centroids):
            above = (self.lows - centroid).astype(float)
            below = (centroid - self.highs).astype(float)
            min_distances[cluster_id] = np.square(
                np.maximum(above, below).clip(min=0)
            ).sum(axis=1)
            max_distances[cluster_id] = np.square(np.minimum(above, below)).sum(axis=1)
        return min_distances <= _MARGIN * max_distances.min(axis=0)

    def assign(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid and squared distance, breaking ties by lowest index."""
        starts = batches.counts_to_offsets(self.sizes)[:-1]
        clusters = np.zeros(len(self.vectors), np.int32)
        min_distances = np.full(len(self.vectors), 2**63 - 1)
        for cluster_id, block_mask in enumerate(self.candidates(centroids)):
            indices = batches.concat_ranges(starts[block_mask], self.sizes[block_mask])
            deltas = self.vectors[indices] - centroids[cluster_id]
            distances = np.einsum("ij,ij->i", deltas, deltas)
            is_closer = distances < min_distances[indices]
            clusters[indices[is_closer]], min_distances[indices[is_closer]] = (
                cluster_id,
                distances[is_closer],
            )
        return clusters, min_distances


@dataclass(frozen=True)
class _Grid:
    """Value range of all components. Blocks store offsets from ``origin`` in the narrowest dtype."""

    dimensions: int
    origin: int
    span: int

    def pack(self, values: np.ndarray) -> bytes:
        return (values - self.origin).astype(np.min_scalar_type(self.span)).tobytes()

    def unpack(self, column: pa.Array) -> np.ndarray:
        stored = batches.raw_bytes(column)[0].view(np.min_scalar_type(self.span))
        return stored.astype(np.int64).reshape(-1, self.dimensions) + self.origin

    def curve_keys(self, vectors: pa.Array) -> pa.Array:
        bits = max(1, self.span.bit_length())
        coordinates = (vectors.flatten().to_numpy() - self.origin) >> max(
            0, bits - _CURVE_BITS
        )
        keys = hilbert_keys(
            coordinates.reshape(-1, self.dimensions), min(bits, _CURVE_BITS)
        )
        return pa.array([key.tobytes() for key in keys], pa.binary())

    def read(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Blocks]]:
        for batch in record_batches:
            for chunk in batches.iter_row_chunks(batch, "vectors"):
                lows, highs, vectors = (
                    self.unpack(chunk[name]) for name in ("low", "high", "vectors")
                )
                yield chunk, Blocks(lows, highs, chunk["size"].to_numpy(), vectors)


def cluster_embeddings(
    embeddings: DataFrame,
    n_clusters: int,
    dimensions: int,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
    block_rows: int = 128,
) -> Clustering:
    """Run Lloyd's algorithm on the ``embedding`` of each ``vec_id``, quantised as ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and updates
    the centroid of each non-empty cluster to the floor of its mean. All sums are exact, so the result
    does not depend on partitioning.

    Embeddings that are null, have the wrong length or contain a null or non-finite component are
    dropped. Duplicate rows are counted separately. Null ids are clustered normally but sampled last,
    and vectors that share an id are sampled in vector sort order. The number of centroids is capped
    at the number of vectors, so an empty table has none. Other columns are ignored. A scaled vector
    with a norm above 1.5e9 raises an error, since its squared distances could overflow a long.

    Args:
        block_rows: Maximum number of vectors per block. Affects only performance.
    """
    if (
        min(n_clusters, dimensions, block_rows) < 1
        or n_clusters * dimensions > MAX_COMPONENTS
    ):
        raise ValueError(
            f"sizes must be positive, and centroids have at most {MAX_COMPONENTS} components"
        )
    vectors_df, grid = _quantise(embeddings, dimensions, scale)
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    sampled_rows = vectors_df.orderBy(sample_key.asc_nulls_last(), "vector").take(
        n_clusters
    )
    centroids = np.array([row.vector for row in sampled_rows], np.int64).reshape(
        -1, dimensions
    )
    blocks_df = _build_zone_maps(vectors_df, grid, block_rows)
    discard(vectors_df)
    for _ in range(rounds):
        prev_centroids, centroids = centroids, _update_centroids(
            blocks_df, grid, centroids
        )
        if np.array_equal(prev_centroids, centroids):
            break

    assignments = materialize(_assign_clusters(blocks_df, grid, centroids))
    discard(blocks_df)
    inertia = dict(
        assignments.groupBy("cluster")
        .agg(F.sum(F.col("distance").cast(_EXACT_SUM_TYPE)))
        .collect()
    )
    return Clustering(
        centroids, [int(inertia.get(i, 0)) for i in range(len(centroids))], assignments
    )


def _quantise(
    embeddings: DataFrame, dimensions: int, scale: int
) -> tuple[DataFrame, _Grid]:
    components = F.col("embedding").cast("array<double>")
    valid_df = embeddings.where(
        (F.size(components) == dimensions) & F.forall(components, is_finite)
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors_df, metrics = keep_and_measure(
        valid_df.select(
            "vec_id",
            F.transform(components, lambda x: F.floor(scale * x)).alias("vector"),
        ),
        F.min(F.array_min("vector")).alias("low"),
        F.max(F.array_max("vector")).alias("high"),
        F.max(F.sqrt(squared_norm)).alias("norm"),
        keep=materialize,
    )
    low, high, norm = (metrics[name] or 0 for name in ("low", "high", "norm"))
    if norm > _MAX_NORM:
        raise ValueError(
            f"a vector has length {norm:.3g} at scale {scale}; choose a smaller scale"
        )
    return vectors_df, _Grid(dimensions, low, high - low)


def _build_zone_maps(vectors_df: DataFrame, grid: _Grid, block_rows: int) -> DataFrame:
    """Pack vectors into blocks in Hilbert order. Partitioning also by id spreads equal vectors across tasks."""

    def pack_blocks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            offsets = np.append(np.arange(0, len(batch), block_rows), len(batch))
            blocks = np.split(
                batch["vector"].flatten().to_numpy().reshape(-1, grid.dimensions),
                offsets[1:-1],
            )
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), batch["vec_id"]
                    ),
                    "size": np.diff(offsets),
                    "low": [grid.pack(block.min(axis=0)) for block in blocks],
                    "high": [grid.pack(block.max(axis=0)) for block in blocks],
                    "vectors": [grid.pack(block) for block in blocks],
                }
            )

    def curve_keys(values: pa.Array) -> pa.Array:
        return grid.curve_keys(values)

    keyed_df = vectors_df.withColumn("key", F.arrow_udf(curve_keys, "binary")("vector"))
    sorted_df = (
        keyed_df.repartitionByRange("key", "vec_id")
        .sortWithinPartitions("key", "vec_id")
        .drop("key")
    )
    ids_ddl = f"ids array<{vectors_df.schema['vec_id'].dataType.simpleString()}>"
    return materialize(
        sorted_df.mapInArrow(
            pack_blocks,
            f"{ids_ddl}, size long, low binary, high binary, vectors binary",
        )
    )


def _update_centroids(
    blocks_df: DataFrame, grid: _Grid, centroids: np.ndarray
) -> np.ndarray:
    """Return the centroids after one iteration. Each task emits one partial sum per centroid component."""
    centroids_bc = blocks_df.sparkSession.sparkContext.broadcast(centroids)
    shape = (len(centroids), grid.dimensions + 1)

    def sum_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for _, blocks in grid.read(record_batches):
            clusters, _ = blocks.assign(centroids_bc.value)
            np.add.at(
                sums,
                clusters,
                np.column_stack([blocks.vectors, np.ones_like(clusters)]),
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})

    partial_df = blocks_df.drop("ids").mapInArrow(
        sum_partition, "cell bigint, total bigint"
    )
    merged = (
        partial_df.groupBy("cell")
        .agg(F.sum(F.col("total").cast(_EXACT_SUM_TYPE)).alias("total"))
        .toArrow()
    )
    centroids_bc.destroy()
    totals = np.zeros(shape, object)
    totals.flat[merged["cell"].to_numpy()] = [
        int(total) for total in merged["total"].to_pylist()
    ]
    non_empty = totals[:, -1] > 0
    new_centroids = centroids.copy()
    new_centroids[non_empty] = totals[non_empty, :-1] // totals[non_empty, -1:]
    return new_centroids


def _assign_clusters(
    blocks_df: DataFrame, grid: _Grid, centroids: np.ndarray
) -> DataFrame:
    centroids_bc = blocks_df.sparkSession.sparkContext.broadcast(centroids)

    def assign(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, blocks in grid.read(record_batches):
            clusters, distances = blocks.assign(centroids_bc.value)
            yield pa.record_batch(
                {
                    "vec_id": chunk["ids"].flatten(),
                    "cluster": clusters,
                    "distance": distances,
                }
            )

    id_type = blocks_df.schema["ids"].dataType.elementType.simpleString()
    return blocks_df.mapInArrow(
        assign, f"vec_id {id_type}, cluster int, distance bigint"
    )
