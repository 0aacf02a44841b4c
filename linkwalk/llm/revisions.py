"""Measure fingerprint robustness to edits, using similarity to the next document as a baseline."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwalk.llm.columns import text_or_empty
from linkwalk.llm.histogram import (
    MAX_SPLITTERS,
    count_cells,
    find_target_bins,
    rank_among,
    subdivide,
)
from linkwalk.llm.sieve import join_sparse
from linkwalk.llm.syncmers import as_hex, fingerprint_documents, jaccard_similarity
from linkwalk.operators.ordering import with_positions
from linkwalk.runtime.lineage import discard, materialize


def compare_with_edits(
    docs: DataFrame,
    edit: Callable[[Column, Column], Column],
    range_bytes: int = 16 << 20,
) -> DataFrame:
    """Fingerprint each full text and its edited version, using only built-in Spark functions.

    Returns ``doc_id``, ``n_chars``, the ``edited`` text, hex-encoded ``fingerprint`` and
    ``edited_fingerprint``, and the original fingerprint's Jaccard similarity to the edited one
    (``near_edited``) and to the next document's (``near_next``). Other columns are dropped.

    Documents are ordered by ``doc_id`` (nulls first), then by text, wrapping from last to first. A null
    text is treated as empty. Texts are shuffled once, into range partitions of about ``range_bytes``.

    Args:
        edit: Builds the edited text from the current and next documents' texts.
    """
    sort_cols = ["is_guest", "doc_id", "text"]
    range_window = Window.partitionBy("range").orderBy(*sort_cols)
    fingerprinted = fingerprint_documents(
        _partition_by_id_range(docs, range_bytes).sortWithinPartitions(
            "range", *sort_cols
        )
    )
    lead_cols = {
        f"next_{name}": F.lead(name).over(range_window)
        for name in ("text", "fingerprint")
    }
    paired = fingerprinted.withColumns(lead_cols).where(~F.col("is_guest"))
    edited = paired.withColumn("edited", edit(F.col("text"), F.col("next_text")))
    fingerprint = F.col("fingerprint")
    return fingerprint_documents(edited, column="edited", prefix="edited_").select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        "edited",
        as_hex(fingerprint).alias("fingerprint"),
        as_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        jaccard_similarity(fingerprint, F.col("edited_fingerprint")).alias(
            "near_edited"
        ),
        jaccard_similarity(fingerprint, F.col("next_fingerprint")).alias("near_next"),
    )


def _partition_by_id_range(docs: DataFrame, range_bytes: int) -> DataFrame:
    """Range-partition rows by id, replicating the rows with each range's first id to the previous range.

    The replicas are flagged ``is_guest`` and let ``lead`` read across partition boundaries.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63))).alias("key")
    keyed_docs = docs.select("doc_id", key, text_or_empty().alias("text"))
    row_sizes = materialize(
        keyed_docs.select("key", (F.octet_length("text") + 16).alias("weight"))
    )
    lower_bounds = [0]
    upper_bounds = [0]
    n_subranges = 1
    for root_cell in count_cells(row_sizes):
        n_ranges = max(
            root_cell.weight / range_bytes,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        n_subranges = math.ceil(n_ranges / MAX_SPLITTERS)
        step = math.ceil(root_cell.weight * n_subranges / n_ranges)
        cells = find_target_bins(
            row_sizes,
            root_cell,
            range(0, root_cell.weight, step),
            lambda cell: cell.weight <= step / 8,
        )
        lower_bounds = sorted({cell.low for cell in cells})
        upper_bounds = [*lower_bounds[1:], root_cell.high]
    partition_id = subdivide(
        rank_among(F.col("key"), lower_bounds) - 1,
        F.col("key"),
        lower_bounds,
        upper_bounds,
        n_subranges,
    )

    min_keys = with_positions(
        materialize(row_sizes.groupBy(partition_id.alias("host")).agg(F.min("key"))),
        ["host"],
    )
    discard(row_sizes)
    previous_ranges = min_keys.select(
        "host", (F.col("position") % F.col("group_size") + 1).alias("position")
    )
    boundary_keys = min_keys.select(F.col("min(key)").alias("key"), "position").join(
        previous_ranges, "position"
    )
    target_ranges = F.posexplode(F.array_compact(F.array(partition_id, "host"))).alias(
        "visit", "range"
    )
    assigned = join_sparse(keyed_docs, boundary_keys.drop("position"), ["key"]).select(
        "doc_id", "text", target_ranges
    )
    return assigned.withColumn("is_guest", F.col("visit") > 0).repartitionById(
        len(lower_bounds) * n_subranges, "range"
    )
