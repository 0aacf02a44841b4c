"""Inequality metrics for score distributions.

The Gini coefficient is the mean absolute difference over all ordered pairs of scores, divided by
twice their mean. With scores in ascending order it equals ``2 * cov(position, score) / total``,
which requires a sort instead of a cross join. It is null if all scores are 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwalk.functions.numbers import denoise, zero_if_null
from linkwalk.operators.ordering import range_offsets, sort_into_ranges, with_positions

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 10_000
_BANDS_PER_DOUBLING = 64


def gini(scores: DataFrame, by: Sequence[str] = (), key: str = "id") -> DataFrame:
    """Return ``n_ids``, ``total_score``, ``top_score`` and the exact ``gini`` for each group.

    Computes the covariance and sum per sorted range partition, then merges these partial aggregates.

    Args:
        key: A column that is unique within each group.
    """
    sorted_scores = sort_into_ranges(
        scores.select(*by, key, "score"), ["score", key], by
    )
    # The low 33 bits of ``_serial`` hold the row index within its partition.
    row_index = F.col("_serial") % 2**33
    partition_stats = range_offsets(
        sorted_scores,
        by,
        F.covar_pop(row_index, "score").alias("covariance"),
        F.sum("score").alias("total"),
        F.max("score").alias("top"),
    )
    midpoint_offset = F.col("_before") + (F.col("_size") - F.col("_group_size")) / 2
    co_moment = F.sum(
        F.col("covariance") * F.col("_size") + midpoint_offset * F.col("total")
    )
    return partition_stats.groupBy(*by).agg(
        zero_if_null(F.sum("_size")).alias("n_ids"),
        F.sum("total").alias("total_score"),
        F.max("top").alias("top_score"),
        denoise(F.try_divide(2 * co_moment / F.sum("_size"), F.sum("total"))).alias(
            "gini"
        ),
    )


def array_gini(scores: Column, total: Column) -> Column:
    """Compute the Gini coefficient of an array of scores that sum to ``total``."""
    n = F.size(scores).cast("double")
    terms = F.transform(
        F.sort_array(scores), lambda score, i: (2.0 * i + 1 - n) * score
    )
    return denoise(
        F.try_divide(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x), n * total)
    )


def lorenz_curve(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``share`` of each group's total held by the lowest ``percent`` (1 to 100) of scores.

    ``n_lowest`` is that percentage of the id count, rounded down. Groups that sum to 0 are omitted.
    """
    ranked = with_positions(scores, ["score", "id"], by)
    percentile = F.expr("int((100 * position + group_size - 1) div group_size)")
    percentile_totals = ranked.groupBy(
        *by, "group_size", percentile.alias("percent")
    ).sum("score")
    curves = percentile_totals.groupBy(*by, "group_size").agg(
        F.map_from_entries(F.collect_list(F.struct("percent", "sum(score)"))).alias(
            "slices"
        )
    )
    window = Window.partitionBy(*by, "group_size")
    cumulative_score = F.sum(zero_if_null(F.try_element_at("slices", "percent"))).over(
        window.orderBy("percent")
    )
    return (
        curves.withColumn("percent", F.explode(F.sequence(F.lit(1), F.lit(100))))
        .withColumn("held", cumulative_score)
        .withColumn("share", F.try_divide("held", F.max("held").over(window)))
        .where(F.col("share").isNotNull())
        .select(
            *by,
            "percent",
            F.expr("group_size * percent div 100").alias("n_lowest"),
            "share",
        )
    )


def estimate_distribution(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact ``n_ids`` and approximate ``QUANTILES`` and ``gini`` per group, without a full sort.

    The quantiles have a relative rank error of at most 1/10,000. The Gini coefficient buckets scores
    within about 1% of each other as ties, which lowers it by less than 0.003 however heavy the
    tail. Doubles span about 2,100 powers of two, which bounds the number of buckets.
    """
    if not by:
        return estimate_distribution(
            scores.withColumn("_set", F.lit(0)), ["_set"]
        ).drop("_set")
    percentiles = F.percentile_approx(
        "score", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = scores.groupBy(*by).agg(
        F.count("*").alias("n_ids"),
        *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )
    bucket = F.floor(F.log2("score") * _BANDS_PER_DOUBLING).alias("band")
    histogram = scores.groupBy(*by, bucket).agg(
        F.count("*").alias("size"), F.sum("score").alias("total")
    )
    window = Window.partitionBy(*by)
    cumulative_count = F.sum("size").over(window.orderBy(F.asc_nulls_first("band")))
    rank_weight = (2 * cumulative_count - F.col("size")) / F.sum("size").over(
        window
    ) - 1
    coefficient = denoise(
        F.try_divide(F.sum(F.col("balance") * F.col("total")), F.sum("total"))
    )
    gini_estimates = (
        histogram.withColumn("balance", rank_weight)
        .groupBy(*by)
        .agg(coefficient.alias("gini"))
    )
    return quantiles.join(gini_estimates, list(by))
