"""Streaming jobs that incrementally update tables from link events and edge changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkwalk.graph import Graph
from linkwalk.operators.build import get_rejected_edges, filter_valid_edges
from linkwalk.operators.changes import change_states, latest_states, rejected_changes
from linkwalk.operators.inequality import gini
from linkwalk.runtime.session import scoped_settings
from linkwalk.sources.snapshots import UpsertTable
from linkwalk.streaming.job import StreamJob

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class EdgeMergeJob(StreamJob):
    """Aggregate link events into ``weight``, ``n_rows``, ``first_day`` and ``last_day`` per edge."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edges = UpsertTable(spark, f"{folder}/edges", self._merge)

    def process(self, rows: DataFrame, batch: int) -> None:
        self._write_batch("quarantine", get_rejected_edges(rows), batch)
        day = F.to_date("seen_at")
        stat_cols = {"n_rows": F.lit(1), "first_day": day, "last_day": day}
        events_df = (
            filter_valid_edges(rows)
            .withColumns(stat_cols)
            .select("src", "dst", "weight", *stat_cols)
        )
        self._edges.upsert(events_df, batch)

    def result(self) -> DataFrame:
        return self._edges.read()

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("src", "dst").agg(
            F.sum("weight").alias("weight"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )


class VertexDegreesJob(StreamJob):
    """Maintain each vertex's ``in_degree`` and ``out_degree`` from deduplicated link events.

    Spark's state store tracks the edges already seen, so each micro-batch contains only new ones. Unless
    the session configures a provider, RocksDB is used so that the state does not have to fit in memory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._degrees = UpsertTable(spark, f"{folder}/degrees", self._merge)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        provider = (
            self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER
        )
        with scoped_settings(self.spark, {_STATE_STORE_PROVIDER_KEY: provider}):
            return super().start(stream, **trigger)

    def process(self, rows: DataFrame, batch: int) -> None:
        if self._degrees.holds(batch):
            # Consume the replayed batch anyway: the state store only commits its edges once they are read.
            rows.write.format("noop").mode("append").save()
            return
        increments_df = Graph(rows).vertex_totals(
            {"in_degree": F.lit(1)}, {"out_degree": F.lit(1)}
        )
        self._degrees.upsert(increments_df, batch)

    def result(self) -> DataFrame:
        return self._degrees.read()

    def _transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_edges(stream).select("src", "dst").dropDuplicates()

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(
            *(F.sum(c).alias(c) for c in ("in_degree", "out_degree"))
        )


class EdgeChangesJob(StreamJob):
    """Apply a change feed to maintain each edge's ``live`` flag, ``weight`` and latest ``change_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._states = UpsertTable(spark, f"{folder}/edges", latest_states)

    def process(self, rows: DataFrame, batch: int) -> None:
        self._write_batch("quarantine", rejected_changes(rows), batch)
        self._states.upsert(change_states(rows), batch)

    def result(self) -> DataFrame:
        return self._states.read().select("src", "dst", "live", "weight", "change_id")


class DailyLinkGiniJob(StreamJob):
    """Compute the daily Gini coefficient of link counts per target from link events.

    Counts per target are partitioned by day. Each micro-batch reads and recomputes only the days it
    contains, which also corrects earlier results when late data arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = UpsertTable(
            spark, f"{folder}/counts", self._add_up, day="seen_day"
        )
        self._report = UpsertTable(spark, f"{folder}/report", self._newest)

    def process(self, rows: DataFrame, batch: int) -> None:
        valid_df = filter_valid_edges(rows).where(F.col("seen_at").isNotNull())
        links_df = valid_df.select(
            F.to_date("seen_at").alias("seen_day"), "dst", F.lit(1).alias("n")
        )
        self._counts.upsert(links_df, batch)

        counts_df = self._counts.read(
            days=[day for (day,) in links_df.select("seen_day").distinct().collect()]
        )
        gini_df = gini(
            counts_df.withColumn("score", F.col("n").cast("double")),
            ["seen_day"],
            "dst",
        )
        report_df = gini_df.select(
            "seen_day",
            F.lit(batch).cast("long").alias("batch"),
            F.col("total_score").cast("long").alias("n_links"),
            F.col("n_ids").alias("n_targets"),
            (F.col("top_score") / F.col("total_score")).alias("top_share"),
            "gini",
        )
        self._report.upsert(report_df, batch)

    def result(self) -> DataFrame:
        return self._report.read().drop("batch")

    @staticmethod
    def _add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("seen_day", "dst").agg(F.sum("n").alias("n"))

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        latest_record = F.max_by(F.struct(*rows.columns[1:]), "batch").alias("newest")
        return (
            rows.groupBy("seen_day").agg(latest_record).select("seen_day", "newest.*")
        )
