"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from linkwalk.llm import queries
from linkwalk.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from linkwalk.runtime.session import create_local_dataframe
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, table, tokenize, write_corpus


def reference_fingerprint(text):
    words = tokenize(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def within(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_groups_are_connected_components_within_hamming_distance_three(spark, tmp_path):
    rng = random.Random(1)
    words = prose(rng, 400).split()
    rows = list(EDGE_CASE_DOCUMENTS)
    for i in range(60):
        words[rng.randrange(400)] = prose(rng, 1)
        rows.append((900 - i, " ".join(words), "en", "src0"))
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = find_connected_components(fingerprints, within(set(fingerprints), 3))
    assert any(
        len(within(group, 3)) < len(within(group, 64)) for group in groups.values()
    )

    def min_doc_id(group):
        return min(
            (
                r[0]
                for r, fp in zip(rows, fingerprints, strict=True)
                if fp in group and r[0] is not None
            ),
            default=None,
        )

    expected = [
        (row[0], f"{fp:016x}", min_doc_id(groups[fp]))
        for row, fp in zip(rows, fingerprints, strict=True)
    ]
    assert_rows(
        queries.near_duplicates(spark, write_corpus(tmp_path, documents=rows)), expected
    )


@pytest.mark.parametrize("radius", range(4))
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize("max_bucket", [1024, 12])
def test_skewed_buckets_preserve_connectivity_without_emitting_all_pairs(
    spark, max_bucket
):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64)
    flips = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(700)
    ]
    values = sorted(
        {(base_fingerprint ^ flip) - 2**63 for flip in [*flips, *range(128)]}
    )
    links = collect_rows(
        fingerprint_links(
            create_local_dataframe(spark, zip(values), "fingerprint long"),
            3,
            max_bucket,
        )
    )
    pairs = within(values, 3)
    assert find_connected_components(values, links) == find_connected_components(
        values, pairs
    )
    assert len(links) < len(pairs) / 3


def test_deduplication_keeps_one_row_per_group(spark):
    deduped_df = drop_near_duplicates(table(spark, "documents", EDGE_CASE_DOCUMENTS))
    assert_rows(
        deduped_df, [EDGE_CASE_DOCUMENTS[i] for i in (0, 3, 4, 5, 6, 7, 9, 11, 13)]
    )


def test_column_name_collisions_do_not_affect_groups(spark):
    docs = table(
        spark, "documents", [row for row in EDGE_CASE_DOCUMENTS if row[0] != 1006]
    )
    colliding_cols = "fingerprint group component_id mask bits count id src dst".split()
    colliding_df = docs.selectExpr(
        "*", *(f"'kept' AS `{name}`" for name in colliding_cols)
    )
    assert_rows(
        near_duplicate_groups(colliding_df), collect_rows(near_duplicate_groups(docs))
    )
