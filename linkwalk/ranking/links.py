"""Pre-partitioned adjacency lists that iterative jobs can reuse without reshuffling the edges."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.runtime.lineage import checkpoint, discard
from linkwalk.runtime.session import HOT_KEY_ROWS, TASK_ROWS, clone_session
from linkwalk.sources.buckets import BucketSpec
from linkwalk.sources.snapshots import Snapshot

_LINKS_PER_ROW = 4_096
# Below this many rows, the overhead of an extra task outweighs the added parallelism.
_MIN_TASK_ROWS = 50_000


def create_iteration_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Create a bucketed session with a partition count sized for ``n_rows`` per iteration."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // _MIN_TASK_ROWS)
    return create_bucketed_session(
        spark, max(2, parallelism, math.ceil(n_rows / TASK_ROWS.get(spark)))
    )


def create_bucketed_session(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Create a session for iterative jobs, with a fixed number of shuffle partitions.

    Adaptive query execution is disabled because checkpoints taken under it lose their partitioning,
    which would reshuffle the links on every iteration.
    """
    settings = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.sources.bucketing.autoBucketedScan.enabled": False,
        # Shuffle files are not needed once an iteration is checkpointed, and would accumulate on disk.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
        # These three add planning time to every iteration and do not help when processing all vertices.
        "spark.sql.codegen.aggregate.map.twolevel.enabled": False,
        "spark.sql.constraintPropagation.enabled": False,
        "spark.sql.optimizer.runtime.bloomFilter.enabled": False,
    }
    return clone_session(spark, settings)


@dataclass(frozen=True)
class Links:
    """Adjacency lists of bounded length, partitioned by source. See ``packed_links``."""

    lists: DataFrame
    values: tuple[str, ...]
    hubs: DataFrame | None

    @property
    def session(self) -> SparkSession:
        """The session that should hold the state when iterating over these links."""
        return self.lists.sparkSession

    @property
    def buckets(self) -> BucketSpec:
        """The bucket spec matching the partitioning of the adjacency lists."""
        n_partitions = int(self.session.conf.get("spark.sql.shuffle.partitions"))
        return BucketSpec(
            n_partitions, ["id"] if self.hubs is None else ["id", "_shard"]
        )

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The snapshot tables that ``open_links`` requires. The first must be bucketed by ``buckets``."""
        return {"links": self.lists} | (
            {} if self.hubs is None else {"hubs": self.hubs}
        )

    @contextmanager
    def cached(self) -> Iterator[Links]:
        """Cache the adjacency lists for the duration of a ``with`` block."""
        self.lists.persist()
        try:
            yield self
        finally:
            self.lists.unpersist()

    def edges(self) -> DataFrame:
        """Return one row per link, with ``src``, ``dst`` and the value columns."""
        exploded = self.lists.selectExpr("*", "posexplode(_dst) AS (_at, dst)")
        return exploded.selectExpr(
            "id AS src", "dst", *(f"_{v}[_at] AS {v}" for v in self.values)
        )

    def follow(self, df: DataFrame) -> DataFrame:
        """Join each row to the out-links of its ``id``, adding ``dst`` and the value columns."""
        return self._unpack(df).selectExpr(
            "*", *(f"_{v}[_at] AS {v}" for v in self.values)
        )

    def send(self, df: DataFrame, weight_by_column: Mapping[str, str]) -> DataFrame:
        """Emit one message per out-link: the target ``id`` and each column times its link weight."""
        message_exprs = [
            f"{column} * _{weight}[_at] AS {column}"
            for column, weight in weight_by_column.items()
        ]
        return self._unpack(df).selectExpr("dst AS id", *message_exprs)

    def of_sources(self, sources: DataFrame) -> Links:
        """Filter the lists to the given source vertices and checkpoint them, preserving partitioning."""
        # An inner join would multiply the optimizer's size estimate by that of the sources. If a loop
        # fed the result back into its sources, the estimate would grow large enough to stall planning.
        filtered = self._join(sources.select("id"), "left_semi")
        return replace(self, lists=checkpoint(filtered.select(*self.lists.columns)))

    def where_positive(self, column: str) -> Links:
        """Keep links where ``column`` is positive, dropping their values and preserving partitioning."""
        targets = F.filter("_dst", lambda _, i: F.col(f"_{column}")[i] > 0).alias(
            "_dst"
        )
        return Links(
            self.lists.select("id", "_shard", targets).where(F.size("_dst") > 0),
            (),
            self.hubs,
        )

    def _unpack(self, df: DataFrame) -> DataFrame:
        return self._join(df).selectExpr("*", "posexplode_outer(_dst) AS (_at, dst)")

    def _join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        join_keys = ["id"]
        if self.hubs is not None:
            shard_expr = "explode(sequence(0, coalesce(_n_shards, 1) - 1)) AS _shard"
            df = df.join(F.broadcast(self.hubs), "id", "left").selectExpr(
                "*", shard_expr
            )
            join_keys.append("_shard")
        return self.lists.join(df.hint("shuffle_hash"), join_keys, how)


def open_links(
    snapshot: Snapshot, session: SparkSession, values: Sequence[str]
) -> Links:
    """Read stored links with the given value columns. A matching bucketed session never shuffles them."""
    columns = ["id", "_shard", *(f"_{name}" for name in ("dst", *values))]
    hubs = snapshot.table("hubs", session) if "hubs" in snapshot.schemas else None
    return Links(snapshot.table("links", session).select(*columns), tuple(values), hubs)


@contextmanager
def packed_links(
    edges: DataFrame, values: Sequence[str], n_edges: int, max_degree: int
) -> Iterator[Links]:
    """Pack edges into ``Links`` for the duration of a ``with`` block.

    A high-degree source is split across several lists. To limit skew, a hub (a source whose links
    would fill a quarter of a partition) is also salted into shards across partitions. By that
    definition there are at most four hubs per partition, so their shard counts can be broadcast.

    Args:
        edges: ``src``, ``dst``, the ``out_degree`` of ``src``, and the ``values`` columns. Must
            belong to a session from ``create_iteration_session``.
    """
    spark = edges.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hub_threshold = max(HOT_KEY_ROWS.get(spark), n_edges // (4 * n_partitions))
    has_hubs = max_degree > hub_threshold

    degree = F.col("out_degree")
    n_shards = (
        F.when(degree > hub_threshold, F.ceil(4 * degree / hub_threshold))
        .otherwise(1)
        .cast("int")
    )
    n_lists = F.ceil(degree / n_shards / _LINKS_PER_ROW)
    salted_edges = edges.select(
        F.col("src").alias("id"),
        F.pmod(F.hash("dst"), n_shards).alias("_shard"),
        F.pmod(F.xxhash64("dst"), n_lists).alias("_list"),
        F.struct("dst", *values).alias("link"),
    )
    adjacency_lists = checkpoint(
        salted_edges.repartition(
            n_partitions, *(["id", "_shard"] if has_hubs else ["id"])
        )
        .groupBy("id", "_shard", "_list")
        .agg(F.collect_list("link").alias("links"))
        .selectExpr(
            "id", "_shard", *(f"links.{name} AS _{name}" for name in ("dst", *values))
        )
    ).persist()
    try:
        hubs = None
        if has_hubs:
            shard_counts = adjacency_lists.groupBy("id").agg(
                (F.max("_shard") + 1).alias("_n_shards")
            )
            hubs = checkpoint(shard_counts.where(F.col("_n_shards") > 1))
        yield Links(adjacency_lists, tuple(values), hubs)
    finally:
        adjacency_lists.unpersist()
        discard(adjacency_lists)
