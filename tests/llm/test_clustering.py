"""Tests for Hilbert curve continuity, bounding-box pruning and agreement with Lloyd's k-means algorithm."""

import hashlib
import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkwalk.llm import queries
from linkwalk.llm.clustering import Blocks, cluster_embeddings
from linkwalk.llm.hilbert import hilbert_keys
from tests import brute_force as plain
from tests.compare import assert_rows
from tests.llm.corpus import table, write_corpus


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_clusters(rows, k=8, dimensions=64, seed=3):
    """Return the centroids and each valid vector's (id, cluster, squared distance), using Python integers."""
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector, *_ in rows
        if len(vector or []) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        quantized, key=lambda row: (row[0] is None, digest(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in shuffled[:k]]

    def find_nearest(vector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(10):
        labels = [find_nearest(vector)[1] for _, vector in quantized]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized, labels, strict=True)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members, strict=True)
            ]
    return centroids, [
        (vec_id, *find_nearest(vector)[::-1]) for vec_id, vector in quantized
    ]


def sort_by_curve_key(cells, bits):
    keys = hilbert_keys(cells, bits)
    return cells[sorted(range(len(cells)), key=lambda i: keys[i].tobytes())]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    path = sort_by_curve_key(
        np.array(list(product(range(2**bits), repeat=dimensions))), bits
    )
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_bounding_boxes_prune_most_centroids_but_keep_nearest():
    rng = np.random.default_rng(0)
    centroids = rng.integers(100, 900, (8, 6))
    vectors = sort_by_curve_key(
        centroids.repeat(512, axis=0) + rng.integers(-40, 40, (4096, 6)), 10
    )
    chunks = vectors.reshape(-1, 32, 6)
    blocks = Blocks(
        chunks.min(axis=1), chunks.max(axis=1), np.full(len(chunks), 32), vectors
    )
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    labels, min_distances = blocks.assign(centroids)
    assert (labels == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()
    assert blocks.candidates(centroids).mean() < 0.3


@pytest.mark.parametrize("tables", ["odd", "supplied"])
def test_embedding_clusters_query_matches_reference(
    spark, corpus, supplied, tmp_path, tables
):
    rows = corpus["embeddings"]
    edge_cases = [
        (400, None),
        (401, []),
        (402, [0.5] * 65),
        (None, [-0.0] * 64),
        rows[3],
        (4, [-1e-9] * 64),
    ]
    edge_cases += [
        (410 + n, [x] + [0.0] * 63)
        for n, x in enumerate((None, math.nan, math.inf, 1e6))
    ]
    folder = (
        supplied
        if tables == "supplied"
        else write_corpus(tmp_path, embeddings=rows + edge_cases)
    )
    centroids, assignments = reference_clusters(plain.table(folder, "embeddings"))
    inertia = [
        sum(distance for _, label, distance in assignments if label == cluster)
        for cluster in range(8)
    ]
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in assignments
    ]
    assert_rows(queries.embedding_clusters(spark, folder), expected)


@pytest.mark.parametrize("n_rows", [1, 3, 90])
def test_handles_ties_duplicates_empty_clusters_and_column_name_collisions(
    spark, n_rows
):
    rows = [
        (n, [n % 4 - 2.0, n % 5 * 0.5] if n % 3 == 2 else [1.0, 1.0])
        for n in range(n_rows)
    ]
    colliding_cols = {
        name: F.lit("kept") for name in ("vector", "key", "cluster", "distance")
    }
    result = cluster_embeddings(
        table(spark, "embeddings", rows).withColumns(colliding_cols), 6, 2, block_rows=4
    )
    centroids, assignments = reference_clusters(rows, 6, 2, seed=0)
    assert result.centroids.tolist() == centroids
    assert_rows(result.assignments, assignments)


def test_raises_when_distances_overflow_long(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_embeddings(table(spark, "embeddings", [(1, [1e30]), (2, [0.0])]), 2, 1)
