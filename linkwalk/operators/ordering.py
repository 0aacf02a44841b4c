"""Row numbering and top-k selection for groups of any size, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from linkwalk.functions.numbers import to_significant_digits
from linkwalk.operators.skew import Lookup
from linkwalk.runtime.lineage import checkpoint, keep_and_measure, materialize


def sort_into_ranges(
    rows: DataFrame, order: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort rows, adding a partition id (``_range``) and row id (``_serial``).

    Row ids are consecutive within a partition. ``order`` should end in a unique key so that long
    runs of ties are split across partitions.
    """
    return (
        rows.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def range_offsets(
    sorted_rows: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row count (``_size``), offset (``_before``) and ``_group_size`` per group and partition.

    The window has one row per range partition, so its size is independent of the input row count.
    """
    # The always-true expression puts all ranges in a single group when ``by`` is empty.
    window = Window.partitionBy(*by, F.col("_range") >= 0)
    sizes = sorted_rows.groupBy(*by, "_range").agg(
        F.count("*").alias("_size"), *extra_aggs
    )
    return sizes.withColumns(
        {
            "_before": F.sum("_size").over(window.orderBy("_range")) - F.col("_size"),
            "_group_size": F.sum("_size").over(window),
        }
    )


def with_positions(
    rows: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``."""
    return assign_range_positions(checkpoint(sort_into_ranges(rows, order, by)), by)


def assign_range_positions(sorted_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``position`` and ``group_size`` to the output of ``sort_into_ranges``.

    The input must be persisted with its partitioning and row order unchanged.
    """
    offsets = range_offsets(sorted_rows, by, F.min("_serial").alias("_first"))
    position = (F.col("_before") + F.col("_serial") - F.col("_first") + 1).alias(
        "position"
    )
    data_columns = sorted_rows.drop("_range", "_serial").columns
    with_offsets = Lookup(offsets, [*by, "_range"]).join(sorted_rows)
    return with_offsets.select(
        *data_columns, position, F.col("_group_size").alias("group_size")
    )


def iter_row_batches(rows: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield a table of distinct parameters in sorted batches, collecting ``batch_size`` rows at a time."""
    numbered, metrics = keep_and_measure(
        with_positions(rows, rows.columns), F.count("*").alias("n"), keep=materialize
    )
    for start in range(1, metrics["n"] + 1, batch_size):
        batch = numbered.where(F.col("position").between(start, start + batch_size - 1))
        yield sorted(batch.select(*rows.columns).collect())


def descending_with_tiebreak(value: str = "score", key: str = "id") -> list[Column]:
    """Return a descending sort order on ``value`` to nine significant digits, breaking ties by ``key``."""
    return [to_significant_digits(F.col(value)).desc(), F.col(key).asc()]


def leaders(
    rows: DataFrame, k: int, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    For small ``k``, Spark's window group limit keeps only ``k`` rows per group in each task before
    the shuffle. Above its threshold, all rows are numbered. Both strategies scale to very large groups.
    """
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_rows = with_positions(rows, order, by).where(F.col("position") <= k)
        return top_rows.select(*rows.columns, F.col("position").cast("int"))
    if by:
        position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return rows.withColumn("position", position).where(F.col("position") <= k)
    # orderBy().limit() produces a single partition, so the generated ids are consecutive.
    position = (F.monotonically_increasing_id() + 1).cast("int")
    return rows.orderBy(*order).limit(k).withColumn("position", position)
