"""Deduplicate passages across a corpus in three hash-and-compare passes, keeping first occurrences.

1. Recompress all texts for a few rounds and select an anchor symbol for each window. A window with
   a unique anchor cannot repeat, so only the segments covered by the other windows remain candidates.
2. Fully recompress the candidate segments. A long symbol that occurs earlier is a duplicate as a
   whole, so a few rows resolve most of the words in a copied passage.
3. Hash each unresolved window individually. These are first occurrences and the edges of duplicates.

Each pass groups by hash with partial aggregation and compares an occurrence only with the first one
for its hash. This avoids enumerating pairs, even for a passage shared by a third of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.llm import batches
from linkwalk.llm.columns import (
    unique_column_name,
    seeded_row_hash,
    text_or_empty,
    with_struct_fields,
)
from linkwalk.llm.repeats import recompression
from linkwalk.llm.repeats.recompression import Symbols
from linkwalk.llm.sieve import join_sparse
from linkwalk.operators.skew import skew_aware_join
from linkwalk.runtime.lineage import discard, materialize
from linkwalk.runtime.session import rebind_to_session, clone_session

_DOCUMENT_KEY_COLUMNS = ["owner", "draw"]
_SEGMENT_KEY_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "offset"]
_SEGMENT_KEY_SCHEMA = "owner long, draw long, offset int"
_SPAN_SCHEMA = "start int, stop int"
_HASH_COLUMNS = ["name_high", "name_low"]
# Every step is materialized, so its shuffle files can be cleaned up to free disk space.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Occurrences are ordered by integer ``doc_id``, then by position in the document. Words are split
    on ASCII whitespace and compared without normalization, and windows are matched against the
    original input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based ``start`` and
    ``stop`` word offsets) and ``kept_text`` (the remaining words joined by single spaces).

    A null or empty text has no words. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    Each text must fit in one task, at about 150 bytes of memory per word.
    """
    if window < 1:
        raise ValueError("window must be positive")
    keys = {
        unique_column_name(docs, name): key
        for name, key in zip(_DOCUMENT_KEY_COLUMNS, _document_keys(), strict=True)
    }
    spans_col = unique_column_name(docs, "spans")
    repeats = _find_repeated_spans(docs, window).toDF(*keys, spans_col)
    joined = join_sparse(docs.withColumns(keys), repeats, list(keys))

    def remove_spans_in_chunks(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": batches.sanitize_utf8(texts), "spans": spans})
        return pa.concat_arrays(
            [_remove_spans(chunk) for chunk in batches.iter_row_chunks(batch, "text")]
        )

    schema = f"n_words long, n_removed long, removed_spans array<struct<{_SPAN_SCHEMA}>>, kept_text string"
    return with_struct_fields(
        joined, F.arrow_udf(remove_spans_in_chunks, schema)(text_or_empty(), spans_col)
    ).drop(*keys, spans_col)


def _document_keys() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        seeded_row_hash(),
    ]


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the duplicate spans of each document that has any. Spans may overlap."""
    texts = docs.select(*_document_keys(), text_or_empty()).toDF(
        *_DOCUMENT_KEY_COLUMNS, "text"
    )
    segments = _find_shared_segments(
        rebind_to_session(texts, clone_session(docs.sparkSession, _SPARK_CONF)), window
    )

    def extract_long_symbols(
        word_hashes: np.ndarray, offsets: np.ndarray, batch: pa.RecordBatch
    ) -> Symbols:
        return recompression.find_long_symbols(
            word_hashes, offsets, window + (window + 1) // 2
        )

    def hash_unresolved_windows(
        word_hashes: np.ndarray, offsets: np.ndarray, batch: pa.RecordBatch
    ) -> Symbols:
        starts = recompression.window_starts(offsets, window)
        return recompression.hash_windows(
            word_hashes, starts[~_span_mask(batch["spans"], offsets)[starts]], window
        )

    passages = _find_duplicate_occurrences(segments, extract_long_symbols)
    covered_windows = _collect_spans(
        F.col("start") - F.col("offset"), F.col("stop") - F.col("offset") - window + 1
    )
    resolved = (
        passages.groupBy(*_SEGMENT_KEY_COLUMNS).agg(covered_windows).hint("merge")
    )
    windows = _find_duplicate_occurrences(
        segments.join(resolved, _SEGMENT_KEY_COLUMNS, "left"), hash_unresolved_windows
    )
    discard(segments)
    repeats = rebind_to_session(passages.unionByName(windows), docs.sparkSession)
    return repeats.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        _collect_spans(F.col("start"), F.col("stop"))
    )


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``offset`` and hashed ``words`` of each run of windows with non-unique anchors."""

    def select_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize(batch)
        word_hashes = recompression.hash_words(words.values)
        hashes, first_windows, last_windows = recompression.window_anchors(
            word_hashes, words.offsets, window
        )
        row_ids = words.owners[first_windows]
        window_spans = _relative_positions(
            first_windows, last_windows + 1, words.offsets[row_ids]
        )
        return pa.record_batch(
            {
                "name": hashes.view(np.int64),
                "draw": batch["draw"].take(row_ids),
                **window_spans,
            }
        )

    def extract_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize(batch)
        starts, stops = _find_marked_runs(
            _span_mask(batch["spans"], words.offsets), words.offsets
        )
        row_ids = words.owners[starts]
        lengths = stops - starts + window - 1
        word_hashes = recompression.hash_words(
            words.values.take(batches.concat_ranges(starts, lengths))
        )
        buffers = [
            None,
            pa.py_buffer(8 * batches.counts_to_offsets(lengths)),
            pa.py_buffer(word_hashes),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        )
        offsets = (starts - words.offsets[row_ids]).astype(np.int32)
        return pa.record_batch(
            {
                **_take_rows(batch, _DOCUMENT_KEY_COLUMNS, row_ids),
                "offset": offsets,
                "words": packed,
            }
        )

    anchors = materialize(
        batches.map_chunks(
            texts, "text", select_anchors, f"name long, draw long, {_SPAN_SCHEMA}"
        )
    )
    shared_hashes = materialize(
        anchors.groupBy("name").count().where(F.col("count") > 1).select("name")
    )
    shared_anchors = skew_aware_join(anchors, shared_hashes, ["name"], "left_semi")
    candidate_spans = shared_anchors.groupBy("draw").agg(
        _collect_spans(F.col("start"), F.col("stop"))
    )
    candidates = join_sparse(texts, candidate_spans, ["draw"]).where(
        F.col("spans").isNotNull()
    )
    discard(anchors, shared_hashes)
    return materialize(
        batches.map_chunks(
            candidates, "text", extract_segments, f"{_SEGMENT_KEY_SCHEMA}, words binary"
        )
    )


def _find_duplicate_occurrences(
    segments: DataFrame,
    find_symbols: Callable[[np.ndarray, np.ndarray, pa.RecordBatch], Symbols],
) -> DataFrame:
    """Apply ``find_symbols`` to the segments and return all but the first occurrence of each hash."""

    def extract_symbols(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, byte_offsets = batches.raw_bytes(batch["words"])
        offsets = byte_offsets // 8
        symbols = find_symbols(data.view(np.uint64), offsets, batch)
        row_ids = np.searchsorted(offsets, symbols.starts, "right") - 1
        spans = _relative_positions(
            symbols.starts,
            symbols.stops,
            (offsets[:-1] - batch["offset"].to_numpy())[row_ids],
        )
        hashes = dict(zip(_HASH_COLUMNS, symbols.names.view(np.int64), strict=True))
        return pa.record_batch(
            {**hashes, **_take_rows(batch, _SEGMENT_KEY_COLUMNS, row_ids), **spans}
        )

    schema = f"name_high long, name_low long, {_SEGMENT_KEY_SCHEMA}, {_SPAN_SCHEMA}"
    occurrences = materialize(
        batches.map_chunks(segments, "words", extract_symbols, schema)
    )
    position = F.struct(*_DOCUMENT_KEY_COLUMNS, "start")
    hash_stats = occurrences.groupBy(*_HASH_COLUMNS).agg(
        F.min(position).alias("first"), F.count("*").alias("count")
    )
    first_occurrences = materialize(hash_stats.where(F.col("count") > 1).drop("count"))
    duplicates = skew_aware_join(occurrences, first_occurrences, _HASH_COLUMNS).where(
        position > F.col("first")
    )
    duplicates = materialize(duplicates.select(*_SEGMENT_KEY_COLUMNS, "start", "stop"))
    discard(occurrences, first_occurrences)
    return duplicates


def _remove_spans(batch: pa.RecordBatch) -> pa.Array:
    words = _tokenize(batch)
    is_removed = _span_mask(batch["spans"], words.offsets)
    starts, stops = _find_marked_runs(is_removed, words.offsets)
    row_ids = np.searchsorted(words.offsets, starts, "right") - 1
    spans = batches.record(**_relative_positions(starts, stops, words.offsets[row_ids]))
    n_removed = np.bincount(row_ids, stops - starts, len(batch)).astype(np.int64)
    kept_offsets = pa.array(
        batches.counts_to_offsets(words.counts - n_removed), pa.int32()
    )
    return batches.record(
        n_words=words.counts,
        n_removed=n_removed,
        removed_spans=batches.lists_by_group(row_ids, spans, len(batch)),
        kept_text=pc.binary_join(
            pa.ListArray.from_arrays(kept_offsets, words.values.filter(~is_removed)),
            " ",
        ),
    )


def _tokenize(batch: pa.RecordBatch) -> batches.Words:
    return batches.split_words(batches.sanitize_utf8(batch["text"]), translation=None)


def _collect_spans(start: Column, stop: Column) -> Column:
    """Collect the distinct spans of one text. The result size is bounded by the text's length."""
    return F.collect_set(F.struct(start.alias("start"), stop.alias("stop"))).alias(
        "spans"
    )


def _span_mask(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by their text's spans, with texts delimited by ``offsets``."""
    row_ids = batches.counts_to_group_ids(spans.value_lengths().fill_null(0).to_numpy())
    bounds = (
        offsets[row_ids] + field.to_numpy() for field in spans.flatten().flatten()
    )
    n_starts, n_stops = (
        np.bincount(bound.clip(max=offsets[row_ids + 1]), None, offsets[-1] + 1)
        for bound in bounds
    )
    return np.cumsum(n_starts - n_stops)[:-1] > 0


def _find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the maximal runs of true values, split at text boundaries."""
    within_run = np.concatenate([[False], mask]) & np.concatenate([mask, [False]])
    within_run[offsets] = False
    return (
        np.flatnonzero(mask & ~within_run[:-1]),
        np.flatnonzero(mask & ~within_run[1:]) + 1,
    )


def _relative_positions(
    starts: np.ndarray, stops: np.ndarray, origins: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "start": (starts - origins).astype(np.int32),
        "stop": (stops - origins).astype(np.int32),
    }


def _take_rows(
    batch: pa.RecordBatch, columns: list[str], indices: np.ndarray
) -> dict[str, pa.Array]:
    return {column: batch[column].take(indices) for column in columns}
