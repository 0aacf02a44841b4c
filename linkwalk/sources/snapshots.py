"""Crash-safe job state, stored in versioned directories that become visible only once committed."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence, Set
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkwalk.runtime import files
from linkwalk.sources.buckets import BucketSpec, read_bucketed, write_bucketed

_COMMIT_MARKER = "_complete.json"
_VERSION = re.compile(r"v([0-9]+)")


@dataclass(frozen=True)
class Snapshot:
    """A committed version, consisting of Parquet tables and a small metadata dict (``note``)."""

    spark: SparkSession
    path: str
    number: int
    note: dict[str, Any]
    schemas: dict[str, Any]
    buckets: Mapping[str, Sequence] = field(default_factory=dict)

    def table(self, name: str, session: SparkSession | None = None) -> DataFrame:
        """Read a table, preserving any bucketing, optionally in another session."""
        spark = session or self.spark
        table_path = f"{self.path}/{name}"
        schema = StructType.fromJson(self.schemas[name])
        if name in self.buckets:
            return read_bucketed(
                spark, table_path, schema, BucketSpec(*self.buckets[name])
            )
        return spark.read.schema(schema).parquet(table_path).select(*schema.names)

    def partitions(self, name: str, partition_names: Set[str]) -> DataFrame:
        """Read the given partitions, e.g. ``day=2025-01-31``, without listing or opening files in others."""
        schema = StructType.fromJson(self.schemas[name])
        table_path = f"{self.path}/{name}"
        paths = [
            f"{table_path}/{p}"
            for p in files.list_names(self.spark, table_path)
            if p in partition_names
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*paths)
            .select(*schema.names)
        )


class SnapshotStore:
    """A directory of versioned snapshots. Supports one writer at a time.

    Versions are never overwritten. A partially written version has no commit marker and is
    ignored, so readers continue to see the previous version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own: set[str] = set()

    def save(
        self,
        tables: Mapping[str, DataFrame],
        by: Sequence[str] = (),
        buckets: Mapping[str, BucketSpec] | None = None,
        **note: Any,
    ) -> Snapshot:
        """Atomically commit the tables and ``note`` metadata as a new version.

        Args:
            by: Columns to partition the tables by.
            buckets: Bucket specs by table name, for tables to bucket instead of partition.
        """
        version = max(self._numbers(), default=0) + 1
        buckets = dict(buckets or {})
        version_path = self._folder(version)
        for name, df in tables.items():
            if name in buckets:
                write_bucketed(df, f"{version_path}/{name}", buckets[name])
            else:
                df.write.partitionBy(*by).parquet(f"{version_path}/{name}")
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        marker = {"note": note, "schemas": schemas, "buckets": buckets}
        files.create_json(self.spark, f"{version_path}/{_COMMIT_MARKER}", marker)
        self._own.add(version_path)
        return Snapshot(self.spark, version_path, version, **marker)

    def get(self, version: int) -> Snapshot | None:
        """Return the snapshot for ``version``, or ``None`` if it is missing or uncommitted."""
        marker = files.read_json(
            self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}"
        )
        return marker and Snapshot(self.spark, self._folder(version), version, **marker)

    def newest_first(self) -> Iterator[Snapshot]:
        """Iterate over committed snapshots, newest first."""
        return filter(None, map(self.get, sorted(self._numbers(), reverse=True)))

    def latest(self) -> Snapshot | None:
        """Return the latest committed snapshot, if any."""
        return next(self.newest_first(), None)

    def release_before(self, version: int, but: Iterable[Snapshot] = ()) -> None:
        """Delete older versions saved by this instance, except ``but``. Earlier runs' versions are kept."""
        candidates = self._own - {snapshot.path for snapshot in but}
        for version_path in sorted(
            path for path in candidates if path < self._folder(version)
        ):
            files.remove_owned_folder(self.spark, version_path)
            self._own.remove(version_path)

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:09d}"

    def _numbers(self) -> list[int]:
        matches = map(_VERSION.fullmatch, files.list_names(self.spark, self.path))
        return [int(match[1]) for match in matches if match]


class UpsertTable:
    """A keyed merge-on-read table that upserts small batches without a full rewrite.

    Each batch is saved as a separate version (a part) and merged at read time. Once there are
    ``compact_every`` parts, the newest are compacted into one. An older part is included only if it
    is at most twice their combined size, so a large table is rewritten only when the accumulated
    changes are also large.

    Args:
        merge: Reduces a DataFrame to one row per key. Re-merging merged rows must give the same result.
        day: A date column in the key to partition the table by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
        day: str | None = None,
    ):
        self._versions = SnapshotStore(spark, path)
        self._merge = merge
        self._compact_every = compact_every
        self._by = [day] if day else []

    def holds(self, batch: int) -> bool:
        """Return whether this batch ID, or a later one, has already been committed."""
        latest = self._versions.latest()
        return latest is not None and latest.note["batch"] >= batch

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert ``df`` into the table. Replays of an already committed batch ID are ignored."""
        parts = self._parts()
        last_batch = parts[0].note["batch"] if parts else -1
        batch = last_batch + 1 if batch is None else batch
        if batch <= last_batch:
            return
        parts_to_compact = (
            self._worth_merging(parts) if len(parts) >= self._compact_every else []
        )
        merged = self._merge(
            reduce(
                DataFrame.unionByName,
                [*(part.table("rows") for part in parts_to_compact), df],
            )
        )
        merged = merged.hint("rebalance", *self._by) if self._by else merged
        parent_version = (
            parts[len(parts_to_compact)].number
            if len(parts) > len(parts_to_compact)
            else 0
        )
        snapshot = self._versions.save(
            {"rows": merged}, self._by, batch=batch, below=parent_version
        )
        if parts_to_compact:
            # Retain the just-compacted parts for one more cycle, as in-flight readers may still need them.
            self._versions.release_before(snapshot.number, but=parts)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the table as of the last committed batch, optionally pruned to ``days`` if partitioned."""
        parts = self._parts()
        if not parts:
            raise FileNotFoundError(f"{self._versions.path} holds no table yet")
        if days is None:
            tables = [part.table("rows") for part in parts]
        else:
            partition_names = {f"{self._by[0]}={day}" for day in days}
            tables = [part.partitions("rows", partition_names) for part in parts]
        return (
            self._merge(reduce(DataFrame.unionByName, tables))
            if len(parts) > 1
            else tables[0]
        )

    def _parts(self) -> list[Snapshot]:
        """Return the table's active parts, newest first. Each records its parent version in ``below``."""
        parts = list(islice(self._versions.newest_first(), 1))
        while parts and (parent_version := parts[-1].note["below"]):
            if not (part := self._versions.get(parent_version)):
                raise FileNotFoundError(
                    f"{self._versions.path} lacks its version {parent_version}"
                )
            parts.append(part)
        return parts

    def _worth_merging(self, parts: list[Snapshot]) -> list[Snapshot]:
        total_bytes = 0
        for i, part in enumerate(parts):
            part_bytes = files.total_bytes(self._versions.spark, part.path)
            if i > len(parts) // 2 and part_bytes > 2 * total_bytes:
                return parts[:i]
            total_bytes += part_bytes
        return parts
