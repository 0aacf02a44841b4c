"""Near-duplicate detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkwalk.graph import Graph
from linkwalk.llm import batches
from linkwalk.llm.columns import unique_column_name, long_array, row_identity
from linkwalk.llm.histogram import rank_among
from linkwalk.llm.sieve import join_sparse
from linkwalk.operators.components import weak_components
from linkwalk.operators.skew import Lookup
from linkwalk.runtime.lineage import keep_and_measure, materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
_MAX_RADIUS = 6


def simhash(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text`` as the bitwise majority of its shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` is a single shingle; a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return batches.map_texts(compute_fingerprints, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``radius``. Texts with no words share fingerprint 0. Rows with a null id are grouped normally;
    their ``component_id`` is null only if every id in the group is null. Each text is loaded in full
    by one task, using about 10 bytes of memory per input byte.

    Args:
        max_bucket_size: Maximum number of fingerprints compared pairwise in one task. Larger
            buckets are split without losing matches, so this does not affect the result.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash(shingle_words).alias("fingerprint"))
    )
    grouped = materialize(_with_group(fingerprints, radius, max_bucket_size))
    component_ids = Lookup(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id")), ["group"]
    )
    return component_ids.join(grouped).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Deduplicate to one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, ties are broken by a hash of
    the text, and rows with the same id and text are reduced to one. Only fingerprints and
    candidates for removal are shuffled.
    """
    row_key = row_identity()
    row_key_col = unique_column_name(docs, "row")
    keep_col = unique_column_name(docs, "stays")
    fingerprints = docs.select(
        "doc_id",
        row_key.alias(row_key_col),
        simhash(shingle_words).alias("fingerprint"),
    )
    counted = fingerprints.groupBy("doc_id", row_key_col, "fingerprint").count()
    row_counts, metrics = keep_and_measure(
        counted, F.max("count").alias("most"), keep=materialize
    )
    grouped = materialize(_with_group(row_counts, radius, max_bucket_size))
    first_row = F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", row_key_col, "count")
    ).alias("first")
    canonical_rows = (
        grouped.groupBy("group")
        .agg(first_row)
        .select(f"first.{row_key_col}", F.lit(True).alias(keep_col))
    )
    duplicates = grouped.join(canonical_rows, row_key_col, "left").where(
        F.isnull(keep_col) | (F.col("count") > 1)
    )
    flagged_docs = join_sparse(
        docs.withColumn(row_key_col, row_key),
        duplicates.select(row_key_col, keep_col).fillna(False),
        [row_key_col],
    )
    deduplicated = flagged_docs.where(F.isnull(keep_col))
    if (metrics["most"] or 0) > 1:
        deduplicated = deduplicated.union(
            flagged_docs.where(F.col(keep_col)).dropDuplicates([row_key_col])
        )
    return deduplicated.drop(row_key_col, keep_col)


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return masks such that any ``radius`` bits outside ``fixed_mask`` are all unset in at least one.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits. The mask for vector ``v`` selects
    the bits whose vector has an odd dot product with ``v``. For any ``radius`` vectors, some non-zero
    ``v`` is orthogonal to all of them. Masks are signed 64-bit integers that include ``fixed_mask``.
    """
    n_vectors = 2 ** (radius + 1) - 1
    free_bits = _free_bits(fixed_mask)
    masks = {
        fixed_mask
        | sum(
            bit
            for i, bit in enumerate(free_bits)
            if (v & (i % n_vectors + 1)).bit_count() % 2
        )
        for v in range(1, n_vectors + 1)
    }
    return sorted(masks)


def fingerprint_links(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connected components as all pairs within ``radius``.

    Each such pair matches under at least one covering mask and therefore shares a bucket. Members of
    an oversized bucket already match on its mask, so it is split with masks covering the remaining bits.
    Each bucket emits a spanning forest instead of all matching pairs.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {_MAX_RADIUS}")
    masks = covering_masks(radius)
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    entries = _assign_buckets(distinct_fingerprints, long_array(masks))
    finalized_entries = entries.limit(0)
    while True:
        oversized_counts = (
            entries.groupBy("mask", "bits")
            .count()
            .where(F.col("count") > max_bucket_size)
        )
        oversized_buckets = Lookup(
            oversized_counts.drop("count"),
            ["mask", "bits"],
            F.collect_set("mask").alias("masks"),
        )
        refinements = {
            mask: _refine_mask(radius, mask)
            for mask in sorted(oversized_buckets.measures["masks"])
        }
        if all(refined_masks == [mask] for mask, refined_masks in refinements.items()):
            break
        finalized_entries = finalized_entries.unionByName(
            oversized_buckets.join(entries, how="left_anti")
        )
        refined_masks = F.array(*map(long_array, refinements.values()))[
            rank_among(F.col("mask"), list(refinements)) - 1
        ]
        entries = materialize(
            _assign_buckets(
                oversized_buckets.join(entries, how="left_semi"), refined_masks
            ).distinct()
        )

    def build_spanning_forests(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for start, stop in batches.iter_chunk_bounds(
                batch["members"].offsets.to_numpy(), 1 << 18
            ):
                yield _spanning_forest(batch["members"][start:stop], radius)

    members = F.collect_list("fingerprint").alias("members")
    buckets = (
        finalized_entries.unionByName(entries)
        .repartition("mask", "bits")
        .groupBy("mask", "bits")
        .agg(members)
    )
    candidate_buckets = buckets.select("members").where(F.size("members") > 1)
    return candidate_buckets.mapInArrow(
        build_spanning_forests, "src bigint, dst bigint"
    ).distinct()


def _refine_mask(radius: int, mask: int) -> list[int]:
    """Return covering masks that split a bucket of ``mask``, or ``[mask]`` if too few bits are free."""
    refined_masks = covering_masks(radius, mask)
    if mask not in refined_masks:
        return refined_masks
    # By the pigeonhole principle, one of radius + 1 disjoint sets of free bits must match exactly.
    free_bits = _free_bits(mask)
    return (
        [mask | sum(free_bits[i :: radius + 1]) for i in range(radius + 1)]
        if len(free_bits) > radius
        else [mask]
    )


def _free_bits(mask: int) -> list[int]:
    """Return the signed 64-bit value of each bit that is unset in the mask."""
    return [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return entries.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _with_group(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Add ``group``, the smallest fingerprint in each row's connected component."""
    edges = materialize(fingerprint_links(fingerprints, radius, max_bucket_size))
    components = weak_components(Graph(edges)).select("id", "component")
    joined = Lookup(components, ["id"]).join(fingerprints, ["fingerprint"], "left")
    return joined.withColumn("group", F.coalesce("component", "fingerprint")).drop(
        "component"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _spanning_forest(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its connected component within these buckets."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    positions = np.arange(len(members))
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    for offset in range(1, sizes.max()):
        positions = positions[positions + offset < bucket_ends[positions]]
        hamming_distances = np.bitwise_count(
            (members[positions] ^ members[positions + offset]).view(np.uint64)
        )
        match_positions = positions[hamming_distances <= radius]
        roots = _union_sets(
            roots, node_indices[match_positions], node_indices[match_positions + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"src": nodes[roots[has_parent]], "dst": nodes[has_parent]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets using union-find; ``roots`` maps each node directly to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots
