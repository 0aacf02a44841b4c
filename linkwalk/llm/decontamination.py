"""Detect benchmark passages in documents using Wu-Manber (1994) multi-pattern matching.

Matching operates on word tokens. Text is split on ASCII punctuation, whitespace and control
characters, and A-Z is lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.llm import batches
from linkwalk.llm.columns import (
    unique_column_name,
    sanitized_text,
    row_identity,
    with_struct_fields,
)
from linkwalk.llm.histogram import count_cells, find_target_bins, rank_among
from linkwalk.llm.sieve import join_sparse
from linkwalk.runtime.lineage import AppendOnlyTable, discard, materialize

# Number of words each cursor scans. All cursors in a chunk advance in one vectorized step.
_SCAN_SEGMENT_LENGTH = 96
_ITEM_OVERHEAD_BYTES = 16
_BLOCKS_PER_SCAN = 16
_HIT_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 4 << 20,
    scan_bytes: int = 256 << 20,
) -> DataFrame:
    """Flag the words in each document that are covered by a matching benchmark n-gram.

    An n-gram is ``window`` consecutive words of an item, or the entire item if it is shorter. Adds
    ``n_words``, ``hit_words`` (zero-based positions), ``n_hit``, ``item_ids`` (sorted strings) and
    ``contaminated``, which is true if at least one word and at least ``min_percent`` of all words match.

    Null and empty texts in either table have no words. Item ids are deduplicated; items with a null
    id produce hits but are not listed. An empty benchmark produces no hits. Each text is loaded in
    full by a single task, using about 10 bytes of memory per input byte.

    Args:
        benchmark: Items with ``item_id`` and ``text``.
        block_bytes: Target size of the benchmark text in each broadcast index, to within one item.
        scan_bytes: Blocks share a single scan of the documents until their indexes reach this size.
            Only the hits are persisted between scans; no text is written.
    """
    if window < 1 or block_bytes < 1:
        raise ValueError("window and block_bytes must be positive")
    join_key = unique_column_name(docs, "row")
    prev_col = unique_column_name(docs, "earlier")
    keyed_df = docs.withColumn(join_key, row_identity())
    hits = AppendOnlyTable()
    indexes, index_bytes, n_scans = [], 0, 0
    for items in _iter_item_blocks(benchmark, block_bytes):
        if indexes and (index_bytes >= scan_bytes or len(indexes) == _BLOCKS_PER_SCAN):
            hits.append(
                _with_hits(keyed_df, indexes)
                .where(F.size("hit_words") > 0)
                .select(join_key, *_HIT_COLUMNS)
            )
            for index_bc in indexes:
                index_bc.destroy()
            indexes, index_bytes, n_scans = [], 0, n_scans + 1
        index = BenchmarkIndex.build(items, window)
        indexes.append(batches.broadcast_model(docs.sparkSession, index))
        index_bytes += index.n_bytes

    if n_scans:
        hits_agg = F.struct(
            *(F.flatten(F.collect_set(name)).alias(name) for name in _HIT_COLUMNS)
        )
        keyed_df = join_sparse(
            keyed_df,
            hits.read().groupBy(join_key).agg(hits_agg.alias(prev_col)),
            [join_key],
        )
        annotated_df = _with_hits(keyed_df, indexes, F.col(prev_col)).drop(
            join_key, prev_col
        )
    else:
        annotated_df = _with_hits(docs, indexes)
    n_hit = F.size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    return annotated_df.withColumns({"n_hit": n_hit, "contaminated": contaminated})


@dataclass(frozen=True)
class PatternTable:
    """Wu-Manber lookup tables for all distinct n-grams of one length.

    Attributes:
        patterns: One row of token ids per n-gram.
        block: Number of tokens hashed to look up a shift.
        shifts: Distance to the next possible match end, indexed by the hash of the block at the cursor.
        bucket_keys: Sorted hashes of each pattern's last block and first token.
        bucket_members: The pattern index for each bucket key.
        item_offsets: Pattern ``p`` occurs in ``items[item_offsets[p]:item_offsets[p + 1]]``.
    """

    patterns: np.ndarray
    block: int
    shifts: np.ndarray
    bucket_keys: np.ndarray
    bucket_members: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, ngrams: np.ndarray, item_indices: np.ndarray) -> PatternTable:
        """Build the tables from rows of token ids and the index of each row's source item."""
        patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
        n_patterns, length = patterns.shape
        block_size = min(3, (length + 1) // 2)
        token_ids = patterns.ravel()
        starts = np.arange(n_patterns) * length
        shifts = np.full(
            max(4096, 4 * patterns.size), min(length - block_size + 1, 255), np.uint8
        )
        # Blocks closer to the pattern end are written last, so each entry keeps its minimum shift.
        for end in range(block_size - 1, length):
            shifts[_block_hash(token_ids, starts + end, block_size) % len(shifts)] = (
                min(length - 1 - end, 255)
            )
        keys = _bucket_key(token_ids, starts + length - 1, block_size, length)
        sort_order = np.argsort(keys)
        pattern_ids, item_indices = batches.distinct_pairs(
            pattern_ids.ravel(), item_indices
        )
        offsets = np.searchsorted(pattern_ids, np.arange(n_patterns + 1))
        return cls(
            patterns,
            block_size,
            shifts,
            keys[sort_order],
            sort_order,
            offsets,
            item_indices,
        )

    @property
    def length(self) -> int:
        return self.patterns.shape[1]

    def possible_ends(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table does not skip."""
        cursors = np.arange(self.length - 1, len(token_ids), _SCAN_SEGMENT_LENGTH)
        limits = np.minimum(cursors + _SCAN_SEGMENT_LENGTH, len(token_ids))
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _block_hash(token_ids, cursors, self.block) % len(self.shifts)
            ]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(ends)

    def occurrences(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, verified token by token."""
        ends = self.possible_ends(token_ids)
        keys = _bucket_key(token_ids, ends, self.block, self.length)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        bucket_sizes = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        starts = np.repeat(ends - self.length + 1, bucket_sizes)
        pattern_ids = self.bucket_members[
            batches.concat_ranges(bucket_starts, bucket_sizes)
        ]
        for offset in range(self.length):
            is_match = token_ids[starts + offset] == self.patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids


@dataclass(frozen=True)
class BenchmarkIndex:
    """Index of a block of items, with one table per n-gram length so short items do not limit all shifts."""

    vocabulary: pa.Array
    item_ids: pa.Array
    tables: list[PatternTable]

    @classmethod
    def build(cls, items: pa.Table, window: int) -> BenchmarkIndex:
        """Index a table of ``item_id`` and non-null ``text``."""
        words = batches.split_words(
            items["text"].combine_chunks(), batches.ALPHANUMERIC
        )
        encoded = words.values.dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        lengths = np.minimum(words.counts, window)
        tables = []
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[item_indices] - length + 1
            starts = batches.concat_ranges(words.offsets[item_indices], ngram_counts)
            ngrams = sliding_window_view(token_ids, length)[starts]
            tables.append(
                PatternTable.build(ngrams, np.repeat(item_indices, ngram_counts))
            )
        return cls(encoded.dictionary, items["item_id"].combine_chunks(), tables)

    @property
    def n_bytes(self) -> int:
        arrays = (
            np.asarray(field) for table in self.tables for field in vars(table).values()
        )
        return (
            self.vocabulary.nbytes
            + self.item_ids.nbytes
            + sum(array.nbytes for array in arrays)
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matching item ids for each text."""
        words = batches.split_words(texts, batches.ALPHANUMERIC)
        token_ids = batches.vocabulary_indices(words.values, self.vocabulary)
        token_to_doc = words.owners
        is_hit = np.zeros(len(token_ids), bool)
        doc_indices = [token_to_doc[:0]]
        item_indices = [token_to_doc[:0]]
        for table in self.tables:
            starts, pattern_ids = table.occurrences(token_ids)
            in_same_doc = (
                token_to_doc[starts] == token_to_doc[starts + table.length - 1]
            )
            starts = starts[in_same_doc]
            pattern_ids = pattern_ids[in_same_doc]
            is_hit[starts[:, None] + np.arange(table.length)] = True
            matched_docs, pattern_ids = batches.distinct_pairs(
                token_to_doc[starts], pattern_ids
            )
            n_items = (
                table.item_offsets[pattern_ids + 1] - table.item_offsets[pattern_ids]
            )
            doc_indices.append(np.repeat(matched_docs, n_items))
            item_indices.append(
                table.items[
                    batches.concat_ranges(table.item_offsets[pattern_ids], n_items)
                ]
            )

        doc_indices, item_indices = batches.distinct_pairs(
            np.concatenate(doc_indices), np.concatenate(item_indices)
        )
        ids = self.item_ids.take(item_indices)
        has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        hits = np.flatnonzero(is_hit)
        positions = (hits - words.offsets[token_to_doc[hits]]).astype(np.int32)
        return batches.record(
            n_words=words.counts.astype(np.int64),
            hit_words=batches.lists_by_group(token_to_doc[hits], positions, len(texts)),
            item_ids=batches.lists_by_group(
                doc_indices[has_id], ids.drop_null(), len(texts)
            ),
        )


def _with_hits(
    docs: DataFrame, indexes: list[Broadcast], *prev_hits: Column
) -> DataFrame:
    """Add ``n_words`` and the hits from the given indexes, merged with hits from previous scans."""
    search_cols = {
        unique_column_name(docs, f"found{i}"): _search(index)
        for i, index in enumerate(indexes)
    }
    results = [*map(F.col, search_cols), *prev_hits]
    arrays = {
        name: F.flatten(F.array_compact(F.array(*(result[name] for result in results))))
        for name in _HIT_COLUMNS
    }
    merged = [
        F.sort_array(F.array_distinct(values)).alias(name)
        for name, values in arrays.items()
    ]
    hits = F.struct(results[0]["n_words"].alias("n_words"), *merged)
    return with_struct_fields(docs.withColumns(search_cols), hits).drop(*search_cols)


def _search(index: Broadcast) -> Column:
    schema = "n_words bigint, hit_words array<int>, item_ids array<string>"
    return batches.map_texts(
        lambda texts: index.value.search(texts), schema, chunk_bytes=2 << 20
    )


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items in one or more blocks, each sized before it is collected."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    weight = F.octet_length("text") + _ITEM_OVERHEAD_BYTES
    weighted_df = materialize(
        items_df.withColumns({"key": F.xxhash64("item_id", "text"), "weight": weight})
    )
    boundaries = set()
    for root_bin in count_cells(weighted_df):
        targets = range(block_bytes, root_bin.weight, block_bytes)
        boundaries.update(
            cell.low for cell in find_target_bins(weighted_df, root_bin, targets)
        )
    block_id = rank_among(F.col("key"), sorted(boundaries))
    for i in range(len(boundaries) + 1):
        yield weighted_df.where(block_id == i).select("item_id", "text").toArrow()
    discard(weighted_df)


def _block_hash(token_ids: np.ndarray, ends: np.ndarray, block_size: int) -> np.ndarray:
    """Compute a 32-bit hash of the ``block_size`` tokens ending at each position in ``ends``."""
    packed = np.zeros(len(ends), np.int64)
    for offset in range(block_size):
        packed = (packed << 21) + token_ids[ends - offset]
    return (batches.hash_integers(packed) >> np.uint64(32)).astype(np.int64)


def _bucket_key(
    token_ids: np.ndarray, ends: np.ndarray, block_size: int, length: int
) -> np.ndarray:
    """Combine the suffix hash with the first token to reduce bucket sizes for common suffixes."""
    return (_block_hash(token_ids, ends, block_size) << 30) + token_ids[
        ends - length + 1
    ]
