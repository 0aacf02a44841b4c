"""Document fingerprinting with closed syncmers (Edgar, 2021), using only Spark built-in functions.

A k-mer is ``k`` consecutive tokens. It is a closed syncmer if its first or last s-mer has the smallest
hash. Selection depends only on the k-mer itself, so a passage has the same anchors regardless of
its position, and texts that share ``2k - s - 1`` consecutive tokens share an anchor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.llm.columns import let, text_or_empty

#: Token patterns. Each ideograph or kana counts as a word because these scripts are not space-delimited.
WORD_PATTERN = r"[^\x00-\x20⺀-鿿]+|[⺀-鿿]"
CHARACTER_PATTERN = r"(?s)."


def extract_anchors(
    text: Column, k: int = 6, s: int = 2, token_pattern: str = WORD_PATTERN
) -> Column:
    """Extract the closed syncmers of a non-null text, each with a zero-based ``position`` and 64-bit ``hash``.

    A text too short to contain one, including the empty string, gets one anchor covering all its tokens.
    """
    if not 0 < s < k:
        raise ValueError("s must lie between 0 and k")

    def select_syncmers(tokens: Column, smers: Column) -> Column:
        def is_closed(start: Column) -> Column:
            min_end_hash = F.least(smers[start], smers[start + (k - s)])
            closed = F.lit(True)
            for offset in range(1, k - s):
                closed &= min_end_hash <= smers[start + offset]
            return closed

        def build_anchor(start: Column) -> Column:
            return _anchor_struct(
                start, F.xxhash64(*(tokens[start + i] for i in range(k)))
            )

        syncmers = F.transform(
            F.filter(_window_starts(tokens, k), is_closed), build_anchor
        )
        fallback = F.array(_anchor_struct(F.lit(0), F.xxhash64(tokens)))
        return let(
            syncmers,
            lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(fallback),
        )

    def extract_from_tokens(tokens: Column) -> Column:
        smers = F.transform(
            _window_starts(tokens, s),
            lambda i: F.xxhash64(*(tokens[i + j] for j in range(s))),
        )
        return let(smers, lambda smer_hashes: select_syncmers(tokens, smer_hashes))

    return let(F.regexp_extract_all(text, F.lit(token_pattern), 0), extract_from_tokens)


def fingerprint(anchors: Column) -> Column:
    """Return the distinct anchor hashes in order of first occurrence."""
    return F.array_distinct(anchors["hash"])


def as_hex(hashes: Column) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per hash."""
    digits = F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints, from 0 to 1."""
    intersection_size = F.size(F.array_intersect(left, right))
    total_size = F.size(left) + F.size(right)
    return let(
        F.array(intersection_size, total_size),
        lambda sizes: sizes[0] / (sizes[1] - sizes[0]),
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Return the ``left`` and ``right`` positions of each anchor shared by two texts.

    A copied passage appears as a run of matches with a constant offset. A repeated anchor is matched
    once, using its last occurrence on the left and its first on the right.
    """

    def tag_with_side(anchors: Column, side: int) -> Column:
        return F.transform(
            anchors,
            lambda a: F.struct(
                a["hash"].alias("hash"),
                F.lit(side).alias("side"),
                a["position"].alias("at"),
            ),
        )

    def match_adjacent(sorted_anchors: Column) -> Column:
        def is_match(i: Column) -> Column:
            return (sorted_anchors[i]["hash"] == sorted_anchors[i + 1]["hash"]) & (
                sorted_anchors[i]["side"] < sorted_anchors[i + 1]["side"]
            )

        def build_match(i: Column) -> Column:
            return F.struct(
                sorted_anchors[i]["at"].alias("left"),
                sorted_anchors[i + 1]["at"].alias("right"),
            )

        return F.sort_array(
            F.transform(
                F.filter(_window_starts(sorted_anchors, 2), is_match), build_match
            )
        )

    return let(
        F.sort_array(F.concat(tag_with_side(left, 0), tag_with_side(right, 1))),
        match_adjacent,
    )


def fingerprint_documents(
    docs: DataFrame,
    k: int = 6,
    s: int = 2,
    token_pattern: str = WORD_PATTERN,
    column: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` columns computed over each full text, without a shuffle.

    Identical texts have identical fingerprints, and null is treated as the empty string. Each text is
    loaded in full by one task, using about 100 bytes of memory per token.

    Args:
        column: Name of the text column.
        prefix: Prefix for the two output column names.
    """
    with_anchors = docs.withColumn(
        f"{prefix}anchors", extract_anchors(text_or_empty(column), k, s, token_pattern)
    )
    return with_anchors.withColumn(
        f"{prefix}fingerprint", fingerprint(F.col(f"{prefix}anchors"))
    )


def _window_starts(values: Column, width: int) -> Column:
    """Return the start index of every sliding window of ``width`` elements in an array."""
    last_start = F.size(values) - width
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def _anchor_struct(position: Column, hash_value: Column) -> Column:
    return F.struct(position.alias("position"), hash_value.alias("hash"))
