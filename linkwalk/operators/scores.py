"""Clean, normalize, compare and validate DataFrames of ``id`` and ``score``.

``by`` lists the non-null grouping columns that identify each set of scores in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.numbers import ATOL, RTOL, is_amount, is_close, zero_if_null
from linkwalk.operators.skew import Lookup, with_group_totals


def merge_scores(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the finite, non-negative scores per group and id, ignoring all other scores."""
    valid_df = df.where(is_amount(F.col("score")))
    return valid_df.groupBy(*by, "id").agg(F.sum("score").alias("score"))


def union_with_key(
    tables: Mapping[object, DataFrame], key_column: str, key_type: str
) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's mapping key as ``key_column``."""
    keyed_dfs = [
        df.select(F.lit(key).cast(key_type).alias(key_column), "*")
        for key, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, keyed_dfs)


def normalize_scores(
    scores: DataFrame, by: Sequence[str] = (), output_column: str = "score"
) -> DataFrame:
    """Set ``output_column`` to each score divided by its group total, or null if the total is 0."""
    with_totals = with_group_totals(scores, by, F.sum("score").alias("_total"))
    return with_totals.withColumn(output_column, F.try_divide("score", "_total")).drop(
        "_total"
    )


def norms(difference: Column) -> list[Column]:
    """Return aggregate expressions for the ``l1``, ``l2`` and ``linf`` norms of a difference column.

    The sum of squares is computed at three scales in a single pass. The largest absolute difference
    selects the scale that avoids overflow and underflow.
    """
    abs_diff = F.abs(difference)
    l1, linf = F.sum(abs_diff), F.max(abs_diff)
    l2_large, l2_unscaled, l2_small = (
        F.sqrt(F.sum((abs_diff * scale) ** 2)) / scale
        for scale in (2.0**-600, 1.0, 2.0**600)
    )
    l2 = (
        F.when(linf > 2.0**400, l2_large)
        .when(linf < 2.0**-400, l2_small)
        .otherwise(l2_unscaled)
    )
    return [
        l1.alias("l1"),
        F.least(F.greatest(l2, linf), l1).alias("l2"),
        linf.alias("linf"),
    ]


def score_distance(new: DataFrame, old: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_ids`` and the three ``norms`` of the score differences for each group in both inputs.

    A score that is missing on one side is treated as 0.
    """
    return _compare_scores(
        new, old, by, *norms(zero_if_null("new") - zero_if_null("old"))
    )


def scores_close(
    new: DataFrame,
    old: DataFrame,
    by: Sequence[str] = (),
    rtol: float = RTOL,
    atol: float = ATOL,
) -> DataFrame:
    """Check convergence for each group in both inputs; return ``n_ids``, ``n_moving`` and ``converged``."""
    exceeds_tolerance = ~is_close(zero_if_null("new"), zero_if_null("old"), rtol, atol)
    counts = _compare_scores(
        new, old, by, F.count_if(exceeds_tolerance).alias("n_moving")
    )
    return counts.withColumn("converged", F.col("n_moving") == 0)


def validate_scores(
    vertices: DataFrame, scores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Report whether each group has one score per vertex (``count_ok``) and sums to 1 (``sum_ok``).

    Rows are not cleaned first: ``n_missing`` counts vertices without a row, ``n_unknown`` rows with
    no matching vertex, and ``n_bad`` rows whose score is null, negative or not finite.
    """
    is_valid = is_amount(F.col("score"))
    per_id = scores.groupBy(*by, "id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_valid).alias("n_bad"),
        F.sum(F.when(is_valid, F.col("score"))).alias("total"),
    )
    vertex_lookup = Lookup(vertices.select("id", F.lit(True).alias("known")), ["id"])
    n_vertices = F.lit(vertex_lookup.n_rows).cast("long")
    counts = (
        vertex_lookup.join(per_id, how="left")
        .groupBy(*by)
        .agg(
            n_vertices.alias("n_vertices"),
            zero_if_null(F.sum("n_rows")).alias("n_scores"),
            (n_vertices - F.count("known")).alias("n_missing"),
            zero_if_null(F.sum(F.when(F.isnull("known"), F.col("n_rows")))).alias(
                "n_unknown"
            ),
            zero_if_null(F.sum("n_bad")).alias("n_bad"),
            zero_if_null(F.sum("total")).alias("total"),
        )
    )
    return counts.withColumns(
        {
            "count_ok": (F.col("n_scores") == F.col("n_vertices"))
            & (F.col("n_missing") == 0),
            "sum_ok": (F.col("n_bad") == 0) & is_close(F.col("total"), F.lit(1.0)),
        }
    )


def _compare_scores(
    new: DataFrame, old: DataFrame, by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    join_keys = [*by, "id"]
    joined = new.select(*join_keys, F.col("score").alias("new")).join(
        old.select(*join_keys, F.col("score").alias("old")), join_keys, "full"
    )
    in_both = ((F.count("new") > 0) & (F.count("old") > 0)) if by else F.lit(True)
    metrics = joined.groupBy(*by).agg(
        F.count("*").alias("n_ids"), *agg_exprs, in_both.alias("_both")
    )
    return metrics.where("_both").drop("_both")
