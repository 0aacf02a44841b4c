"""Test manifests and membership proofs against pure-Python Merkle trees."""

import hashlib
from dataclasses import replace
from itertools import batched

import pytest
from pyspark.sql import functions as F

from linkwalk.llm import queries
from linkwalk.llm.manifest import Manifest, build_manifest, build_proofs, verify_proofs
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import table, write_corpus


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(document):
    doc_id, text, lang, source = document
    fields = (doc_id, source, lang, None if text is None else len(text), text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root of the given digests and the proof path for each one."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, arity))
        for path, pos in zip(paths, positions, strict=True):
            siblings, offset = sibling_groups[pos // arity], pos % arity
            path.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            pos // arity for pos in positions
        ]
    return nodes[0] if nodes else None, paths


def reference_proofs(documents, arity=8):
    """Yield each document with its leaf hash, subroot, root and proof path."""
    sorted_docs = sorted(
        documents,
        key=lambda row: (row[0] is not None, row[0], reference_leaf_hash(row)),
    )
    langs = sorted(
        {row[2] for row in documents},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [[row for row in sorted_docs if row[2] == lang] for lang in langs]
    trees = [
        reference_merkle_tree([reference_leaf_hash(row) for row in rows], arity)
        for rows in groups
    ]
    root, subroot_paths = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    for rows, (subroot, paths), subroot_path in zip(
        groups, trees, subroot_paths, strict=True
    ):
        for row, path in zip(rows, paths, strict=True):
            yield row, reference_leaf_hash(row), subroot, root, path + subroot_path


def assert_proofs(proofs, expected):
    rows = collect_rows(
        proofs.select("doc_id", "leaf", "subroot", "root", "path", "verified")
    )
    actual = [
        (*row, [tuple(segment.values()) for segment in path], verified)
        for *row, path, verified in rows
    ]
    assert_rows(actual, [(row[0], *proof, True) for row, *proof in expected])


def make_documents_df(spark, rows):
    return table(spark, "documents", rows).withColumn("n_chars", F.length("text"))


def test_proofs_match_reference_for_edge_case_rows(spark, corpus, corpus_folder):
    assert_proofs(
        queries.membership_proofs(spark, corpus_folder),
        reference_proofs(corpus["documents"]),
    )


def test_single_row_root_equals_leaf_hash(spark, tmp_path):
    document = (7, "Ünd", None, "src0")
    leaf = digest("1:7", "4:src0", "-", "1:3", "4:Ünd")
    proofs = queries.membership_proofs(
        spark, write_corpus(tmp_path, documents=[document])
    )
    assert_proofs(proofs, [(document, leaf, leaf, leaf, [])])


def test_builds_proofs_from_saved_manifest_with_mixed_subtree_heights(
    spark, as_if_large, tmp_path
):
    sizes = {None: 3, "": 1, "a": 2, "Ｎ": 4, "\U0001d504": 9, "b": 10, "é": 1}
    documents = [
        (n, f"text {n}", lang, "src0")
        for lang, size in sizes.items()
        for n in range(size)
    ]
    build_manifest(make_documents_df(spark, documents), arity=3).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    assert (manifest.height, manifest.top_height) == (3, 2)
    requested_leaves = manifest.leaves.where("row.doc_id % 3 = 0")
    expected = [
        proof for proof in reference_proofs(documents, 3) if proof[0][0] % 3 == 0
    ]
    assert_proofs(verify_proofs(build_proofs(manifest, requested_leaves)), expected)


def test_deduplicates_identical_subtrees_and_detects_corrupted_node(spark):
    documents = [(1, "the same", "en", "src0")] * 24 + [(2, "another", "en", "src0")]
    colliding_cols = {
        name: F.lit("kept")
        for name in ("row", "tree", "rank", "size", "digest", "leaf", "path")
    }
    manifest = build_manifest(
        make_documents_df(spark, documents).withColumns(colliding_cols),
        carry=list(colliding_cols),
    )
    assert manifest.nodes.count() == 3
    proofs = verify_proofs(build_proofs(manifest))
    assert_proofs(
        proofs.where("tree = 'kept' AND row = 'kept'"), reference_proofs(documents)
    )

    forged = F.when(
        F.size("children") == 1, F.array(F.lit(digest("forged")))
    ).otherwise(F.col("children"))
    corrupted = replace(manifest, nodes=manifest.nodes.withColumn("children", forged))
    assert_rows(
        verify_proofs(build_proofs(corrupted)).where("NOT verified").select("doc_id"),
        [(2,)],
    )


def test_load_raises_when_manifest_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, str(tmp_path))
