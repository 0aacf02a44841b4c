"""Truncate lineage by writing to the cluster's shared checkpoint folder, so results survive executor loss.

``checkpoint`` is cheap and preserves partitioning, which suits the state of an iterative algorithm.
``materialize`` writes Parquet, which is compact, supports pruning on read and gives the optimizer
accurate size statistics; that suits edge tables and iterative self-joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary, WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkwalk.runtime import files

_owned_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_parts: WeakKeyDictionary[DataFrame, Sequence[DataFrame]] = WeakKeyDictionary()
_views: WeakSet[DataFrame] = WeakSet()
_temporary_folders: ContextVar[dict[str, SparkSession] | None] = ContextVar(
    "temporary", default=None
)


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if folder := sc.getCheckpointDir():
        return folder
    shared_folder = spark.conf.get("spark.checkpoint.dir", None)
    if not shared_folder and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(shared_folder or tempfile.mkdtemp(prefix="linkwalk-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the checkpoint folder, without creating it."""
    return f"{checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly save a DataFrame as a reliable checkpoint."""
    checkpoint_folder(frame.sparkSession)
    saved_df = frame.checkpoint()
    return _register_owned_folder(
        saved_df, saved_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, unless this module has already saved it."""
    if frame in _owned_folders or frame in _views:
        return frame
    folder = scratch_folder(frame.sparkSession, "table")
    frame.write.parquet(folder)
    return _register_owned_folder(
        frame.sparkSession.read.schema(frame.schema).parquet(folder), folder
    )


def mark_as_view(frame: DataFrame) -> DataFrame:
    """Mark a DataFrame as a shuffle-free filter of a saved table, so ``materialize`` does not copy it."""
    _views.add(frame)
    return frame


class AppendOnlyTable:
    """Accumulates batches of rows in one Parquet folder, so the query plan does not grow with each append."""

    def __init__(self) -> None:
        self._first: DataFrame | None = None
        self._folder = ""

    def append(self, df: DataFrame) -> None:
        if self._first is None:
            self._first, self._folder = df, scratch_folder(df.sparkSession, "table")
        df.select(*self._first.columns).write.mode("append").parquet(self._folder)

    def read(self) -> DataFrame:
        """Return all rows appended so far. Requires at least one prior call to ``append``."""
        reader = self._first.sparkSession.read.schema(self._first.schema)
        return _register_owned_folder(reader.parquet(self._folder), self._folder)


def keep_and_measure(
    frame: DataFrame,
    *measures: Column,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, dict[str, Any]]:
    """Save a DataFrame with ``keep`` and collect named aggregate metrics in the same pass."""
    observation = Observation()
    saved_df = keep(frame.observe(observation, *measures))
    return saved_df, observation.get


def keep_in_parts(
    parts: Sequence[DataFrame], *measures: Column
) -> tuple[DataFrame, Sequence[dict]]:
    """Checkpoint two or more DataFrames concurrently. Return their union and the metrics for each."""

    def checkpoint_part(part: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
        return keep_and_measure(part, *measures) if measures else (checkpoint(part), {})

    with ThreadPoolExecutor(len(parts)) as pool:
        calls = [
            (inheritable_thread_target(part.sparkSession)(checkpoint_part), part)
            for part in parts
        ]
        futures = [pool.submit(copy_context().run, *call) for call in calls]
    saved_parts, metrics = zip(*(future.result() for future in futures), strict=True)
    union_df = reduce(DataFrame.union, saved_parts)
    _parts[union_df] = saved_parts
    return union_df, metrics


def get_table_parts(frame: DataFrame) -> Sequence[DataFrame]:
    """Return the independently readable parts of a DataFrame created by ``keep_in_parts``."""
    return _parts[frame]


def discard(*frames: DataFrame) -> None:
    """Delete the files backing DataFrames saved by this module. Other DataFrames are ignored."""
    for frame in frames:
        discard(*_parts.pop(frame, ()))
        if folder := _owned_folders.pop(frame, None):
            files.remove_owned_folder(frame.sparkSession, folder)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete every table saved in a ``with`` block on exit, so long-running jobs do not leak storage."""
    session_by_folder: dict[str, SparkSession] = {}
    token = _temporary_folders.set(session_by_folder)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder, spark in session_by_folder.items():
            files.remove_owned_folder(spark, folder)


def _register_owned_folder(saved_df: DataFrame, folder: str) -> DataFrame:
    _owned_folders[saved_df] = folder
    if (session_by_folder := _temporary_folders.get()) is not None:
        session_by_folder[folder] = saved_df.sparkSession
    return saved_df
