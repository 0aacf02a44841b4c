"""Skew-aware joins that use broadcasting or salting to handle hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
)

from linkwalk.runtime.lineage import keep_and_measure, materialize
from linkwalk.runtime.session import HOT_KEY_ROWS, get_broadcast_threshold

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 100

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, list[int]]] = (
    WeakKeyDictionary()
)


class Lookup:
    """A lookup table with one row per key, for joining to potentially skewed DataFrames.

    The table is materialized and measured once. If it fits the session's broadcast threshold it is
    broadcast. Otherwise rows with hot keys are salted across tasks and only the lookup rows for
    those keys are replicated. Both strategies produce the complete join result.

    Attributes:
        table: The materialized table.
        n_rows: The table's row count.
        is_small: Whether the table is small enough to broadcast.
        measures: The values of any additional aggregates requested.
    """

    def __init__(self, table: DataFrame, key: Sequence[str], *measures: Column):
        self.key = list(key)
        size_exprs = [
            F.count("*").alias("_n_rows"),
            F.sum(_estimate_row_bytes(table)).alias("_n_bytes"),
        ]
        self.table, self.measures = keep_and_measure(table, *size_exprs, *measures)
        self.n_rows = self.measures["_n_rows"]
        self.is_small = (self.measures["_n_bytes"] or 0) <= get_broadcast_threshold(
            table.sparkSession
        )

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str] | None = None,
        how: str = "inner",
        prefix: str = "",
    ) -> DataFrame:
        """Join the lookup table to ``rows``.

        Args:
            on: The join key columns in ``rows``, if named differently from the lookup key.
            how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
            prefix: Prefix for the lookup table's non-key columns.
        """
        on = list(on or self.key)
        return self._join(rows, on, how, prefix, sampled=rows)

    def join_both_ends(self, edges: DataFrame, how: str = "inner") -> DataFrame:
        """Join a vertex table on ``src`` and ``dst``, prefixing its columns with ``src_`` and ``dst_``."""
        joined = sampled = edges if self.is_small else materialize(edges)
        for endpoint in ("src", "dst"):
            joined = self._join(
                joined, [*self.key[:-1], endpoint], how, f"{endpoint}_", sampled
            )
        return joined

    def _join(
        self, rows: DataFrame, on: list[str], how: str, prefix: str, sampled: DataFrame
    ) -> DataFrame:
        key_mapping = dict(zip(self.key, on, strict=True))
        table = self.table.toDF(
            *(key_mapping.get(name, prefix + name) for name in self.table.columns)
        )
        if self.is_small:
            return rows.join(F.broadcast(table), on, how)
        return _salted_join(rows, table, on, how, _hot_key_hashes(sampled, on))


def skew_aware_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, materialized table with one row per key to ``rows``, salting any hot keys."""
    return _salted_join(rows, table, list(on), how, _hot_key_hashes(rows, list(on)))


def with_group_totals(
    rows: DataFrame, by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group into one partition."""
    if by:
        return Lookup(rows.groupBy(*by).agg(*agg_exprs), by).join(rows)
    global_totals = rows.agg(F.struct(*agg_exprs)).scalar()
    return rows.withColumn("_totals", global_totals).select(*rows.columns, "_totals.*")


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, to parallelize expensive row processing."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    row_bytes = F.lit(8 * (len(table.columns) + 1)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += 4 * F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return row_bytes


def _hot_key_hashes(rows: DataFrame, on: list[str]) -> list[int]:
    """Return the hot key hashes, cached so that repeated joins of a DataFrame do not resample it."""
    limit = HOT_KEY_ROWS.get(rows.sparkSession)
    cache = _hot_key_cache.setdefault(rows, {})
    cache_key = (limit, *on)
    if cache_key not in cache:
        cache[cache_key] = _sample_hot_keys(rows, on, limit)
    return cache[cache_key]


def _sample_hot_keys(rows: DataFrame, on: list[str], limit: int) -> list[int]:
    """Find hot key hashes by sampling. The sample affects only the salting, never the join result."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / limit)
    counts = (
        rows.select(F.xxhash64(*on).alias("key"))
        .sample(fraction, 0)
        .groupBy("key")
        .count()
    )
    hot_keys = counts.where(F.col("count") > limit * fraction).orderBy(F.desc("count"))
    return [row.key for row in hot_keys.take(_MAX_HOT_KEYS)]


def _is_exact_type(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_exact_type(field.dataType) for field in kind)
    return isinstance(kind, (IntegralType, StringType, DateType))


def _salted_join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str, hot_hashes: list[int]
) -> DataFrame:
    if not hot_hashes:
        return rows.join(table.hint("merge"), on, how)
    is_hot = F.xxhash64(*on).isin(hot_hashes)
    n_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The salt must be deterministic across task retries, but sums of doubles can differ in the last bit.
    exact_columns = [
        field.name for field in rows.schema if _is_exact_type(field.dataType)
    ]
    salt = F.when(
        is_hot, F.pmod(F.hash(*on, *exact_columns), F.lit(n_salts))
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    replicated = table.withColumn("_salt", all_salts).hint("merge")
    return (
        rows.withColumn("_salt", salt)
        .join(replicated, [*on, "_salt"], how)
        .drop("_salt")
    )
