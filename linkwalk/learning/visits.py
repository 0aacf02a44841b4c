"""Predict page visits from link graph features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.draws import is_held_out
from linkwalk.graph import Graph
from linkwalk.learning.evaluation import Evaluated, evaluate
from linkwalk.ranking.power import run_power_iteration
from linkwalk.ranking.terrain import RankingGraph
from linkwalk.ranking.walk import Walk
from linkwalk.runtime.lineage import checkpoint

# Round off floating-point noise caused by summation order so that results are reproducible.
_DECIMALS = 5


def predict_visits(graph: Graph, visits: DataFrame) -> Evaluated:
    """Predict visits using least-squares regression on score and degree features.

    The predictions have ``id``, ``observed``, ``held_out`` and ``predicted``.

    The target is ``ln(1 + visits)``, with 20% of observations held out. The metric is the mean
    squared error, and its baseline predicts the training mean.

    Args:
        visits: ``id`` and ``visits``, one row for each page that was measured.
    """
    ranking_graph = RankingGraph(graph, for_steps=True)
    (ranking,) = run_power_iteration(ranking_graph, [Walk()])
    observed = F.col("observed")
    held_out = F.col("held_out")
    pages = checkpoint(
        ranking_graph.vertices.join(ranking.scores, "id")
        .join(visits.select("id", F.log1p("visits").alias("observed")), "id", "left")
        .withColumn("held_out", observed.isNotNull() & is_held_out("id"))
    )
    features = [
        F.lit(1.0),
        F.log(F.col("score") * ranking_graph.n_vertices),
        (F.col("in_degree") == 0).cast("double"),
        *(F.log1p(name) for name in ("in_degree", "out_degree", "in_weight")),
    ]
    coefficients, train_mean = _fit_least_squares(
        pages.where(observed.isNotNull() & ~held_out), features
    )
    estimate = sum(
        c * feature for c, feature in zip(coefficients, features, strict=True)
    )
    predictions = pages.select(
        "id", observed, held_out, F.round(estimate, _DECIMALS).alias("predicted")
    )
    squared_errors = [
        F.when(held_out, (observed - prediction) ** 2)
        for prediction in (F.col("predicted"), train_mean)
    ]
    return evaluate(predictions, "mean squared error", *map(F.avg, squared_errors))


def _fit_least_squares(
    df: DataFrame, features: list[Column]
) -> tuple[list[float], float]:
    """Compute the regression coefficients for ``observed`` and its mean in a single pass.

    The first feature must be the constant 1 (the intercept).
    """
    terms = [*features, F.col("observed")]
    means = df.agg(*(F.array(*(F.avg(a * b) for b in terms)) for a in features)).first()
    moments = np.nan_to_num(np.array(means, dtype=float))
    coefficients, *_ = np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-9)
    return coefficients.round(_DECIMALS).tolist(), float(moments[0, -1])
