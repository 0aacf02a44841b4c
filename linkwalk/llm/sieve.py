"""Join a sparse lookup table to documents while avoiding a shuffle of unmatched texts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.llm.columns import unique_column_name
from linkwalk.operators.skew import Lookup
from linkwalk.runtime.lineage import materialize

#: Maximum Bloom filter size in 64-bit words, which limits the broadcast size.
MAX_FILTER_WORDS = 1 << 21
# Target keys per word, and the saturation point above which most rows pass the filter.
_KEYS_PER_WORD, _FULL_WORD = 4, 32


def join_sparse(docs: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join a narrow lookup table that has one row per join key.

    A small table is broadcast. Otherwise a Bloom filter on its keys selects the documents that may
    match, and only those are shuffled. If there are enough keys to saturate the filter, all
    documents are shuffled. Every strategy returns the same rows.
    """
    lookup = Lookup(lookup_df, on)
    if lookup.is_small:
        return lookup.join(docs, how="left")
    sort_merge_lookup = lookup.table.hint("merge")
    if lookup.n_rows > _FULL_WORD * MAX_FILTER_WORDS:
        return docs.join(sort_merge_lookup, list(on), "left")

    key_hash = F.xxhash64(*on)
    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    word_index = F.pmod(
        key_hash, F.lit(min(MAX_FILTER_WORDS, lookup.n_rows // _KEYS_PER_WORD + 1))
    )
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in bit_positions),
    )
    bloom_filter = F.broadcast(
        materialize(
            lookup.table.groupBy(word_index.alias(word_col)).agg(
                F.bit_or(mask).alias(bits_col)
            )
        )
    )
    might_match = (F.col(word_col) == word_index) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    joined_candidates = docs.join(bloom_filter, might_match, "left_semi").join(
        sort_merge_lookup, list(on), "left"
    )
    return joined_candidates.unionByName(
        docs.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )
