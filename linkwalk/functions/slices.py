"""Slice Arrow data by cumulative row size so that task memory does not depend on the row count."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def slice_by_size(rows: Rows, sizes: np.ndarray, limit: int) -> Iterator[Rows]:
    """Yield all rows in order as zero-copy slices, each smaller than ``limit`` excluding its last row."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(rows)]):
        yield rows.slice(start, end - start)
