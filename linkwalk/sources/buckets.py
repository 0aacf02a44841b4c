"""Bucketed Parquet tables that keep their hash partitioning across sessions to avoid join shuffles.

Spark reads bucketing metadata only from the catalog. The directory is therefore registered as an
external table just while it is being written or opened, so no shared metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkwalk.runtime import files


class BucketSpec(NamedTuple):
    """A table's bucket count and the columns it is bucketed and sorted by."""

    n_buckets: int
    columns: Sequence[str]


def write_bucketed(df: DataFrame, path: str, bucket_spec: BucketSpec) -> None:
    """Write one file per bucket to a new directory. Input already partitioned to match is not shuffled."""
    spark, (n_buckets, columns) = df.sparkSession, bucket_spec
    writer = (
        df.repartition(n_buckets, *columns)
        .write.bucketBy(n_buckets, *columns)
        .sortBy(*columns)
    )
    with _temporary_table_name(spark) as name:
        writer.saveAsTable(name, "parquet", path=files.qualify_path(spark, path))


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, bucket_spec: BucketSpec
) -> DataFrame:
    """Read a table written by ``write_bucketed``, exposing its bucketing to the optimizer."""
    columns = ", ".join(bucket_spec.columns)
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet CLUSTERED BY ({columns})"
            f" SORTED BY ({columns}) INTO {bucket_spec.n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"linkwalk_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        # Dropping an external table does not delete its data files.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
