"""Test auditing a dataset copy against its manifest. All corruption in these tests is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from linkwalk.llm.manifest import audit_dataset, build_manifest, leaf_digest
from linkwalk.runtime.session import create_local_dataframe
from tests.compare import as_dict, assert_rows

FIELDS = ("doc_id", "text")
ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (4, "long " * 200_000),
    (5, "last"),
]


def documents(spark, rows):
    df = create_local_dataframe(spark, rows, "doc_id bigint, text string")
    return df.withColumns(
        dict.fromkeys(["lang", "leaf", "owed", "status"], F.lit("en"))
    )


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(
        documents(spark, ROWS), FIELDS, arity=3, carry=["leaf", "status"]
    )


def test_audit_classifies_each_corruption_type(spark, manifest):
    corrupted_df = documents(
        spark, [ROWS[0], (1, ""), ROWS[2], ROWS[2], ROWS[3], ROWS[5], (9, "new")]
    )
    expected = [
        (None, 0, 0, "intact"),
        (1, 1, 1, "altered"),
        (2, 0, 1, "unproven"),
        (3, 1, 0, "missing"),
        (4, 0, 0, "intact"),
        (5, 1, 0, "missing"),
        (9, 0, 1, "unproven"),
    ]
    assert_rows(audit_dataset(manifest, corrupted_df, FIELDS), expected)


def test_rows_under_tampered_node_are_unproven(spark, manifest):
    (original,), (forged,) = (
        documents(spark, [(1, None), (1, "x")]).select(leaf_digest(FIELDS)).collect()
    )
    children = F.transform(
        "children", lambda child: F.when(child == original, forged).otherwise(child)
    )
    tampered_manifest = replace(
        manifest, nodes=manifest.nodes.withColumn("children", children)
    )
    audit_df = audit_dataset(
        tampered_manifest, documents(spark, [ROWS[0], (1, "x"), *ROWS[2:]]), FIELDS
    )
    expected = dict.fromkeys([None, 1, 2], "unproven") | dict.fromkeys(
        [3, 4, 5], "intact"
    )
    assert as_dict(audit_df.select("doc_id", "status")) == expected


def test_rows_are_unproven_when_manifest_is_empty(spark):
    empty_manifest = build_manifest(documents(spark, []), FIELDS)
    assert_rows(
        audit_dataset(empty_manifest, documents(spark, ROWS[3:5]), FIELDS),
        [(3, 0, 2, "unproven")],
    )
