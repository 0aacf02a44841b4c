"""Merkle tree manifest of a dataset, with row-level inclusion proofs.

Rows are the leaves of one tree per group. The roots of those trees (subroots) are the leaves of a
top-level tree that yields the dataset root. Internal nodes are content-addressed, stored as a digest
with its children, so identical subtrees are deduplicated. Proofs are built by traversing from the root,
following the base-``arity`` digits of a leaf's rank. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.llm.columns import unique_column_name, with_struct_fields
from linkwalk.operators.ordering import with_positions
from linkwalk.runtime.lineage import discard, keep_and_measure, materialize
from linkwalk.runtime.session import create_local_dataframe
from linkwalk.sources.snapshots import SnapshotStore

#: Document columns included in the leaf digest by default.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TABLES = ("leaves", "trees", "nodes")
_TREE_ROOT_SCHEMA = "tree string, top string, height int, path array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset. Digests are SHA-256 in lowercase hexadecimal.

    Attributes:
        root: Digest of the whole dataset, or ``None`` if it is empty.
        height: Maximum height of the per-group trees.
        top_height: Height of the top-level tree over the subroots.
        leaves: One row per input row: the ``row`` struct, its ``leaf`` digest, its ``tree``, its
            zero-based ``rank`` in that tree, and the tree's ``size``.
        trees: One row per group: ``tree``, ``subroot``, ``height``, and ``rank`` and ``size`` among groups.
        nodes: One row per distinct internal node: ``digest``, ``children`` and ``level``.
    """

    root: str | None
    arity: int
    height: int
    top_height: int
    leaves: DataFrame
    trees: DataFrame
    nodes: DataFrame

    def save(self, path: str) -> None:
        """Atomically save this manifest as the latest snapshot under ``path``."""
        tables = {name: getattr(self, name) for name in _TABLES}
        metadata = {
            name: value for name, value in vars(self).items() if name not in tables
        }
        SnapshotStore(self.leaves.sparkSession, path).save(tables, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load the latest manifest snapshot under ``path``."""
        if not (snapshot := SnapshotStore(spark, path).latest()):
            raise FileNotFoundError(f"{path} holds no manifest")
        return cls(**snapshot.note, **{name: snapshot.table(name) for name in _TABLES})


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Compute a row's digest, encoding each field as ``<byte length>:<value>``, or ``-`` if null."""
    values = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*(F.coalesce(part, F.lit("-")) for part in length_prefixed)), 256
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[Column | str] = FIELDS,
    group_col: str = "lang",
    arity: int = 8,
    carry: Sequence[Column | str] = (),
) -> Manifest:
    """Hash every row, then repeatedly hash up to ``arity`` consecutive nodes into a parent until one remains.

    Leaves are sorted by ``doc_id`` and groups by byte order, both ascending with nulls first. Ties on id
    are broken by leaf digest, and each duplicate row gets its own leaf. Null and empty fields hash differently.
    Text of any length is read once and never shuffled, and no group is sorted in a single task.

    Args:
        carry: Extra columns to keep in ``row`` alongside ``doc_id``. All others are dropped.
    """
    if arity < 2:
        raise ValueError("arity must be at least 2")
    tree_key = F.coalesce(
        F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")
    ).alias("tree")
    row = F.struct("doc_id", *carry).alias("row")
    hashed_df = materialize(
        docs.select(row, tree_key, leaf_digest(fields).alias("leaf"))
    )
    leaves, height = _rank_within_groups(
        hashed_df, ["row.doc_id", "leaf"], ["tree"], arity
    )
    discard(hashed_df)
    group_levels = _build_tree_levels(
        leaves.withColumnRenamed("leaf", "digest"), height, arity
    )

    group_roots = _union_levels(group_levels).where(F.col("size") == 1)
    subroots = group_roots.select(
        "tree", F.col("digest").alias("subroot"), F.col("level").alias("height")
    )
    trees, top_height = _rank_within_groups(subroots, ["tree"], [], arity)
    top_levels = _build_tree_levels(
        trees.withColumns({"tree": F.lit(""), "digest": F.col("subroot")}),
        top_height,
        arity,
    )
    root = top_levels[-1].first()

    internal_nodes = (
        _union_levels([*group_levels, *top_levels[1:]])
        .where(F.col("level") > 0)
        .select("level", "digest", "children")
    )
    nodes = materialize(internal_nodes.distinct().sortWithinPartitions("level"))
    discard(*group_levels[1:], *top_levels[1:])
    return Manifest(
        root and root.digest, arity, height, top_height, leaves, trees, nodes
    )


def build_proofs(
    manifest: Manifest, requested_leaves: DataFrame | None = None
) -> DataFrame:
    """Return inclusion proofs: each requested ``row``'s fields plus ``leaf``, ``subroot``, ``root`` and ``path``.

    The path has one segment per level from the leaf to the root. Each segment holds the concatenated
    digests of the siblings ``before`` and ``after`` the node.

    Args:
        requested_leaves: A subset of ``manifest.leaves``. Defaults to all leaves.
    """
    root_df = create_local_dataframe(
        manifest.trees.sparkSession,
        [("", manifest.root, manifest.top_height, [])],
        _TREE_ROOT_SCHEMA,
    )
    groups = manifest.trees.selectExpr(
        "struct(tree, height) AS row", "'' AS tree", "rank", "size"
    )
    subroot_paths = _build_proof_paths(
        manifest, groups, root_df, manifest.height, manifest.top_height
    )
    subroots = materialize(
        subroot_paths.select("row.*", F.col("digest").alias("top"), "path")
    )
    target_leaves = manifest.leaves if requested_leaves is None else requested_leaves
    leaf_paths = _build_proof_paths(
        manifest, target_leaves, subroots, 0, manifest.height
    )
    proof = F.struct(
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        F.lit(manifest.root).cast("string").alias("root"),
        F.reverse("path").alias("path"),
    )
    proof_col = unique_column_name(leaf_paths.select("row.*"), "proof")
    return with_struct_fields(
        leaf_paths.select("row.*", proof.alias(proof_col)), F.col(proof_col)
    ).drop(proof_col)


def verify_proofs(proofs: DataFrame, leaf_col: Column | str = "leaf") -> DataFrame:
    """Add ``folded_root``, recomputed from the leaf and ``path``, and ``verified``, true if it matches ``root``."""

    def hash_parent(digest: Column, segment: Column) -> Column:
        return F.sha2(F.concat(segment["before"], digest, segment["after"]), 256)

    recomputed_df = proofs.withColumn(
        "folded_root", F.aggregate("path", leaf_col, hash_parent)
    )
    return recomputed_df.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def audit_dataset(
    manifest: Manifest, docs: DataFrame, fields: Sequence[Column | str] = FIELDS
) -> DataFrame:
    """Reconcile a copy of the dataset against the manifest, returning one row per ``doc_id`` in either.

    ``n_missing`` counts the id's verified leaves absent from the copy, and ``n_unproven`` counts its rows
    in the copy without a proof. ``status`` is ``intact``, ``missing``, ``unproven``, or ``altered`` if both
    counts are nonzero. A leaf is verified only if it is reachable from the root and hashes back to it, so
    missing or forged nodes cannot validate a row. Each duplicate row needs its own leaf, null ids are
    grouped together, and other columns are ignored. Only digests are shuffled, after partial aggregation.
    """
    leaves = manifest.leaves.withColumn("row", F.struct("row.doc_id"))
    verified_df = (
        verify_proofs(build_proofs(manifest, leaves))
        .where("verified")
        .selectExpr("doc_id", "leaf", "1 AS owed")
    )
    signed_counts_df = verified_df.union(
        docs.select("doc_id", leaf_digest(fields), F.lit(-1))
    )
    net_counts_df = signed_counts_df.groupBy("doc_id", "leaf").agg(
        F.sum("owed").alias("owed")
    )
    summary_df = net_counts_df.groupBy("doc_id").agg(
        F.expr("sum(greatest(owed, 0)) AS n_missing"),
        F.expr("sum(greatest(-owed, 0)) AS n_unproven"),
    )
    has_missing = F.col("n_missing") > 0
    has_unproven = F.col("n_unproven") > 0
    status = (
        F.when(has_missing & has_unproven, "altered")
        .when(has_missing, "missing")
        .when(has_unproven, "unproven")
    )
    return summary_df.withColumn("status", status.otherwise("intact"))


def proof_digest() -> Column:
    """Hash all sibling digests in ``path`` into one digest, ordered leaf to root and left to right."""
    siblings = F.transform(
        "path", lambda segment: F.concat(segment["before"], segment["after"])
    )
    return F.sha2(F.array_join(siblings, ""), 256)


def _rank_within_groups(
    df: DataFrame, order_by: list[str], group_by: list[str], arity: int
) -> tuple[DataFrame, int]:
    """Return the rows with their ``rank`` and group ``size``, and the tree height of the largest group."""
    positioned_df = with_positions(df, order_by, group_by)
    ranked_df = positioned_df.selectExpr(
        *df.columns, "position - 1 AS rank", "group_size AS size"
    )
    ranked_df, metrics = keep_and_measure(
        ranked_df, F.max("size").alias("largest"), keep=materialize
    )
    height = 0
    while arity**height < (metrics["largest"] or 0):
        height += 1
    return ranked_df, height


def _build_tree_levels(leaves: DataFrame, height: int, arity: int) -> list[DataFrame]:
    """Build the trees bottom-up, returning one DataFrame of nodes per level, starting with the leaves."""
    levels = [
        leaves.select("tree", "rank", "size", F.array().alias("children"), "digest")
    ]
    parent_keys = [
        "tree",
        F.expr(f"rank div {arity} AS rank"),
        F.expr(f"(size - 1) div {arity} + 1 AS size"),
    ]
    children = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias(
        "children"
    )
    for _ in range(height):
        parents = (
            levels[-1].where(F.col("size") > 1).groupBy(*parent_keys).agg(children)
        )
        levels.append(
            materialize(
                parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256))
            )
        )
    return levels


def _union_levels(levels: Sequence[DataFrame]) -> DataFrame:
    level_dfs = (
        nodes.withColumn("level", F.lit(level)) for level, nodes in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, level_dfs)


def _build_proof_paths(
    manifest: Manifest,
    targets: DataFrame,
    roots: DataFrame,
    base_level: int,
    max_height: int,
) -> DataFrame:
    """Traverse each tree from its root (``top``) to the target ranks, appending siblings to ``path``.

    Targets with a common rank prefix share one row until their paths diverge. Each node is therefore
    expanded once regardless of how many leaves it covers, and not even the root is a hot key.

    Args:
        base_level: The level in ``manifest.nodes`` directly below these trees' lowest internal nodes.
    """
    arity = manifest.arity
    child_index = (F.col("rank") % manifest.arity).cast("int")
    before = F.slice("children", 1, child_index)
    after = F.slice("children", child_index + 2, arity)
    siblings = F.struct(
        F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")
    )
    child_exprs = {
        "digest": F.col("children")[child_index],
        "path": F.concat("path", F.array(siblings)),
    }
    start_nodes = roots.withColumns(
        {"rank": F.lit(0).cast("long"), "digest": F.col("top")}
    )
    frontier_cols = ["tree", "rank", "top", "digest", "path"]
    output_cols = ["row", "top", "digest", "path"]

    single_leaf_df = targets.where(F.col("size") == 1).join(
        start_nodes, ["tree", "rank"]
    )
    paths_df = single_leaf_df.limit(0)
    for height in range(max_height, 0, -1):
        frontier = paths_df.select(*frontier_cols).union(
            start_nodes.where(F.col("height") == height).select(*frontier_cols)
        )
        nodes = manifest.nodes.where(F.col("level") == base_level + height)
        parents = frontier.withColumnRenamed("rank", "parent").join(nodes, "digest")
        prefixes = targets.selectExpr(
            "tree", f"rank div {arity ** (height - 1)}L AS rank"
        ).distinct()
        level_targets = (targets if height == 1 else prefixes).withColumn(
            "parent", F.expr(f"rank div {arity}")
        )
        paths_df = level_targets.join(parents, ["tree", "parent"]).withColumns(
            child_exprs
        )
    return paths_df.select(*output_cols).union(single_leaf_df.select(*output_cols))
