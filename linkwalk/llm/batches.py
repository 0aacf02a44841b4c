"""Vectorized helpers that process Arrow text batches as flat word arrays to avoid Python loops."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from linkwalk.llm.columns import text_or_empty

#: Bytes of text that a task processes at once. Bounds task memory and does not affect results.
CHUNK_BYTES = 1 << 20

#: Byte translation tables that lowercase A-Z. The second also maps ASCII punctuation to spaces.
LOWER_CASE = bytes(range(256)).lower()
ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWER_CASE
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of several texts in one flat array; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    values: pa.Array
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return counts_to_group_ids(self.counts)


@dataclass(frozen=True)
class _PickleByValue:
    pickled: bytes

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its classes, so executors do not need the library installed."""
    return spark.sparkContext.broadcast(_PickleByValue(cloudpickle.dumps(model)))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel``, which returns one value per text, to chunks of whole texts.

    Args:
        column: Non-null strings or binary values. Defaults to ``text``, with nulls treated as empty.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(chunk) for chunk in iter_chunks(sanitize_utf8(texts), chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(
        text_or_empty() if column is None else column
    )


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark does not reject, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``; an oversized text gets its own slice."""
    for start, stop in iter_chunk_bounds(raw_bytes(texts)[1], max_bytes):
        yield texts[start:stop]


def iter_row_chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batch`` at the boundaries that ``iter_chunks`` would use for ``column``."""
    for start, stop in iter_chunk_bounds(raw_bytes(batch[column])[1], CHUNK_BYTES):
        yield batch[start:stop]


def map_chunks(
    df: DataFrame,
    column: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``kernel``, which may return any number of rows, to each ``iter_row_chunks`` slice of ``df``."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            kernel(chunk)
            for batch in batches
            for chunk in iter_row_chunks(batch, column)
        )

    return df.mapInArrow(apply_in_chunks, schema)


def iter_chunk_bounds(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for chunks no larger than ``limit``; an oversized item gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' UTF-8 bytes and the offsets of each string."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offset_dtype = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, offset_dtype, strings.offset + len(strings) + 1)[
        strings.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds.astype(np.int64) - bounds[0],
    )


def split_words(texts: pa.Array, translation: bytes | None = LOWER_CASE) -> Words:
    """Apply a byte translation table to non-null texts and split them on ASCII whitespace."""
    data, offsets = raw_bytes(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(translation)),
    ]
    translated = pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
        pa.string()
    )
    # Trim whitespace and filter out blank texts so that the split yields no empty tokens.
    trimmed = pc.ascii_trim_whitespace(translated)
    has_words = np.diff(raw_bytes(trimmed)[1]) > 0
    tokens = pc.ascii_split_whitespace(trimmed.filter(has_words))
    return Words(
        tokens.values,
        tokens.offsets.to_numpy().astype(np.int64)[counts_to_offsets(has_words)],
    )


def vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each non-null string."""
    return np.fromiter(
        map(xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)), np.uint64
    )


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * _GOLDEN_RATIO
    return (mixed ^ (mixed >> np.uint64(29))) * _GOLDEN_RATIO


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start:start + count``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def distinct_pairs(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort ``(group_id, value)`` pairs. All inputs must be below 2^31."""
    packed = np.sort(group_ids.astype(np.int64) << 32 | values)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> 32, packed & 0xFFFFFFFF


def lists_by_group(
    group_ids: np.ndarray, values: pa.Array | np.ndarray, n_groups: int
) -> pa.Array:
    """Collect values into one list per group. The input must be sorted by group id."""
    offsets = np.searchsorted(group_ids, np.arange(n_groups + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def record(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
