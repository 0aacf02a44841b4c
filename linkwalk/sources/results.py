"""Store result tables in a directory, each partitioned by parameter value."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkwalk.operators.scores import union_with_key
from linkwalk.ranking.walk import Ranking
from linkwalk.runtime import files
from linkwalk.runtime.lineage import scratch_folder

logger = logging.getLogger(__name__)


def checksum(df: DataFrame) -> Column:
    """Return an aggregate column, ``checksum``, that fingerprints a DataFrame regardless of row order.

    Row hashes are summed exactly, so duplicate rows never cancel out. Each hash also includes a
    null indicator per column, because ``xxhash64`` skips nulls.
    """
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
    row_hash = F.xxhash64(*(column.isNull() for column in columns), *columns).cast(
        "decimal(38, 0)"
    )
    return F.concat_ws("_", F.count("*"), F.sum(row_hash)).alias("checksum")


def compute_checksums(*tables: DataFrame | None) -> list[str]:
    """Compute the ``checksum`` of each table in argument order, skipping ``None``."""
    dfs = [df for df in tables if df is not None]
    checksums = union_with_key(
        {i: df.agg(checksum(df)) for i, df in enumerate(dfs)}, "table", "int"
    )
    return [row.checksum for row in sorted(checksums.collect())]


@dataclass(frozen=True)
class ResultStore:
    """A store of plain partitioned Parquet tables under ``path``, readable by any Spark job.

    Writes use dynamic partition overwrite, so they are idempotent and leave the partitions for
    other parameter values unchanged.
    """

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> ResultStore:
        """Create an empty store in a new subdirectory of the checkpoint directory."""
        return cls(spark, scratch_folder(spark, "results"))

    def claim(self, **settings: Any) -> None:
        """Record a job's input and settings, raising ``ValueError`` if the store has different ones."""
        settings_path = f"{self.path}/_settings.json"
        stored_settings = files.read_json(self.spark, settings_path)
        if stored_settings is None:
            files.create_json(self.spark, settings_path, settings)
        elif stored_settings != json.loads(json.dumps(settings)):
            raise ValueError(
                f"{self.path} holds results for {stored_settings}, not for {settings}"
            )

    def write(self, table: str, df: DataFrame, partition_col: str) -> None:
        """Write ``df`` as Parquet, partitioned by ``partition_col``."""
        _dynamic_overwrite_writer(df, partition_col).parquet(f"{self.path}/{table}")
        if not self.has(table):
            files.create_json(
                self.spark, self._schema_file(table), df.schema.jsonValue()
            )

    def quarantine(self, rejected_df: DataFrame) -> None:
        """Write rejected input rows to the quarantine table, partitioned by ``reason``."""
        self.write("quarantine", rejected_df, "reason")
        logger.info("rejected rows are in %s/quarantine", self.path)

    def write_lines(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        graph_keys: Sequence[str] = (),
    ) -> None:
        """Write the ``line`` column of ``sort_into_ranges`` output to text files named in sort order.

        Args:
            graph_keys: Columns identifying each line's graph, written as a tab-separated prefix.
        """
        # Otherwise the writer would apply an unstable sort on the partition column alone.
        sorted_df = df.sortWithinPartitions(partition_col, "_serial")
        lines = sorted_df.select(
            partition_col, F.concat_ws("\t", *graph_keys, "line").alias("line")
        )
        _dynamic_overwrite_writer(lines, partition_col).text(f"{self.path}/{table}")

    def has(self, table: str) -> bool:
        """Return whether a write to the table has completed."""
        return files.exists(self.spark, self._schema_file(table))

    def read(self, table: str) -> DataFrame:
        """Read a table with its original column order and types, even if it is empty."""
        schema_json = files.read_json(self.spark, self._schema_file(table))
        if schema_json is None:
            raise FileNotFoundError(f"{self.path} holds no table {table!r}")
        schema = StructType.fromJson(schema_json)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/{table}")
            .select(*schema.names)
        )

    def values(self, table: str, partition_col: str) -> set:
        """Return the distinct values of ``partition_col``, or an empty set if the table is missing."""
        if not self.has(table):
            return set()
        return {
            row[partition_col]
            for row in self.read(table).select(partition_col).distinct().collect()
        }

    def _schema_file(self, table: str) -> str:
        return f"{self.path}/{table}/_schema.json"


def _dynamic_overwrite_writer(df: DataFrame, partition_col: str) -> DataFrameWriter:
    return (
        df.write.partitionBy(partition_col)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def write_results(
    store: ResultStore, rankings: Mapping[Any, Ranking], key: str, key_type: str
) -> None:
    """Write each run's ``scores`` and ``trace``, partitioned by a ``key`` column of type ``key_type``."""
    store.write(
        "scores",
        union_with_key(
            {value: r.scores for value, r in rankings.items()}, key, key_type
        ),
        key,
    )
    traces = union_with_key(
        {value: r.trace for value, r in rankings.items()}, key, key_type
    )
    store.write("trace", traces.coalesce(1), key)
