"""Recompression (Jeż, 2015) of the texts within a single task.

Each round replaces every run of equal symbols with a new symbol, partitions the alphabet into left
and right symbols, and replaces every adjacent left-right pair. A symbol is identified by a 128-bit
hash of its parts, and its side is derived from that hash and the round number. Tasks therefore agree
without exchanging a dictionary, and identical passages get identical symbols except near their ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linkwalk.llm import batches

# Odd multipliers that differentiate the two 64-bit halves of a symbol hash.
_HASH_MULTIPLIERS = np.array([[0xBF58476D1CE4E5B9], [0x94D049BB133111EB]], np.uint64)


class Symbols(NamedTuple):
    """Symbols over a flat array of words.

    Attributes:
        names: Symbol hashes as two rows of 64-bit values. Equal hashes represent equal word sequences.
        starts: With ``stops``, the span of words that each symbol covers.
        lows: With ``highs``, the symbol's context: the span of words that determined its creation.
            Every occurrence of these words produces the same symbol at the same relative position.
    """

    names: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(field.take(indices, axis=-1) for field in self))

    def where(self, mask: np.ndarray) -> Symbols:
        return self.take(np.flatnonzero(mask))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    return batches.hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def recompress(word_hashes: np.ndarray, offsets: np.ndarray) -> Iterator[Symbols]:
    """Yield the symbols created in each round, until every text is a single symbol.

    Args:
        word_hashes: The word hashes of several texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``.
    """
    within_text = np.ones(len(word_hashes) + 1, bool)
    within_text[offsets] = False
    positions = np.arange(len(word_hashes), dtype=np.int32)
    level = Symbols(
        word_hashes * _HASH_MULTIPLIERS,
        positions,
        positions + 1,
        positions - 1,
        positions + 2,
    )
    for round_index in count():
        level, runs = _compress_runs(level, word_hashes, within_text)
        level, pairs = _compress_pairs(level, round_index, within_text)
        yield _concat_symbols([runs, pairs])
        if not within_text.take(level.stops).any():
            return


def window_anchors(
    word_hashes: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Select an anchor symbol per window; return each anchor's hash and its first and last window start.

    Each symbol's context is padded to a frame of just over half a window. A symbol is a candidate for
    every window containing its frame, so identical windows have the same candidates and select the
    same anchor: the longest, with ties broken by hash and then by position. The returned hash also
    covers the words in the frame, to avoid chance matches.
    """
    frame_size = window // 2 + 1
    best = _symbol_priority(word_hashes, np.ones(len(word_hashes)))
    for symbols in islice(recompress(word_hashes, offsets), frame_size.bit_length()):
        padding = frame_size - (symbols.highs - symbols.lows)
        positions = symbols.lows - padding // 2
        valid = np.flatnonzero((padding >= 0) & (positions >= 0))
        np.minimum.at(
            best,
            positions[valid],
            _symbol_priority(
                symbols.names[0, valid], (symbols.stops - symbols.starts)[valid]
            ),
        )

    best = best | np.arange(len(word_hashes), dtype=np.uint64)
    span = 1
    n_frames = window - frame_size + 1
    while step := min(span, n_frames - span):
        best = np.minimum(best[:-step], best[step:])
        span = span + step
    starts = window_starts(offsets, window)
    positions = best[starts].astype(np.uint32).astype(np.int64)
    is_first = np.diff(positions, prepend=-1) != 0
    is_last = np.diff(positions, append=-1) != 0
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes)])
    frame_starts = positions[is_first]
    hashes = (
        (best[starts[is_first]] >> np.uint64(32))
        + prefix_sums[frame_starts + frame_size]
        - prefix_sums[frame_starts]
    )
    return hashes, starts[is_first], starts[is_last]


def find_long_symbols(
    word_hashes: np.ndarray, offsets: np.ndarray, min_words: int
) -> Symbols:
    """Return the symbols from all rounds that cover at least ``min_words`` words."""
    return _concat_symbols(
        symbols.where(symbols.stops - symbols.starts >= min_words)
        for symbols in recompress(word_hashes, offsets)
    )


def hash_windows(word_hashes: np.ndarray, starts: np.ndarray, window: int) -> Symbols:
    """Return a symbol for the window at each of ``starts``, combining its word hashes left to right."""
    hashes = word_hashes[starts] * _HASH_MULTIPLIERS
    for offset in range(1, window):
        hashes = _hash_pair(hashes, word_hashes[starts + offset] * _HASH_MULTIPLIERS)
    return Symbols(hashes, starts, starts + window, starts, starts + window)


def window_starts(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return the start index of every window of ``window`` words that fits within a single text."""
    return batches.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
    )


def _symbol_priority(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return sort keys that order longer symbols first, reserving the lower 32 bits for a position."""
    return ~lengths.astype(np.uint64) << np.uint64(56) | hashes >> np.uint64(
        40
    ) << np.uint64(32)


def _compress_runs(
    level: Symbols, word_hashes: np.ndarray, within_text: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Merge runs of equal symbols, returning the next level and its new symbols.

    One word of context is usually enough to tell a symbol from its neighbour.
    """
    heads = word_hashes.take(level.starts)
    tails = word_hashes.take(level.stops - 1)
    same_head, same_tail = (
        np.flatnonzero(ends[:-1] == ends[1:]) for ends in (heads, tails)
    )
    _extend_bounds(level, same_head, same_head + 1)
    _extend_bounds(level, same_tail + 1, same_tail)
    equals_next = (level.names[:, same_head] == level.names[:, same_head + 1]).all(
        axis=0
    )
    repeats = same_head[equals_next & within_text[level.stops[same_head]]] + 1
    run_starts = repeats[np.diff(repeats, prepend=-1) > 1] - 1
    run_ends = repeats[np.diff(repeats, append=len(heads) + 1) > 1]
    _extend_bounds(level, run_starts, run_ends)
    hashes = _hash_pair(
        level.names[:, run_starts], (run_ends - run_starts).astype(np.uint64)
    )
    return _merge(level, run_starts, run_ends, repeats, hashes)


def _compress_pairs(
    level: Symbols, round_index: int, within_text: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Merge adjacent left-right pairs, returning the next level and its new symbols.

    Whether a symbol merges depends on the neighbour it could pair with, so it inherits that context.
    """
    is_left = (
        batches.hash_integers(level.names[0] + np.uint64(round_index)).view(np.int64)
        < 0
    )
    neighbours = np.arange(-1, len(is_left) - 1) + 2 * is_left
    _extend_bounds(level, slice(None), neighbours)
    pair_starts = np.flatnonzero(
        is_left[:-1] & ~is_left[1:] & within_text.take(level.stops[:-1])
    )
    hashes = _hash_pair(
        level.names.take(pair_starts, axis=1), level.names.take(pair_starts + 1, axis=1)
    )
    return _merge(level, pair_starts, pair_starts + 1, pair_starts + 1, hashes)


def _extend_bounds(
    level: Symbols, targets: np.ndarray | slice, sources: np.ndarray
) -> None:
    level.lows[targets] = np.minimum(
        level.lows[targets], level.lows.take(sources, mode="clip")
    )
    level.highs[targets] = np.maximum(
        level.highs[targets], level.highs.take(sources, mode="clip")
    )


def _merge(
    level: Symbols,
    first_indices: np.ndarray,
    last_indices: np.ndarray,
    drop_indices: np.ndarray,
    hashes: np.ndarray,
) -> tuple[Symbols, Symbols]:
    level.names[:, first_indices], level.stops[first_indices] = (
        hashes,
        level.stops[last_indices],
    )
    keep_mask = np.ones(len(level.starts), bool)
    keep_mask[drop_indices] = False
    return level.where(keep_mask) if len(drop_indices) else level, level.take(
        first_indices
    )


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return batches.hash_integers(
        batches.hash_integers(left * _HASH_MULTIPLIERS) + right
    )


def _concat_symbols(parts: Iterable[Symbols]) -> Symbols:
    return Symbols(
        *(np.concatenate(fields, axis=-1) for fields in zip(*parts, strict=True))
    )
