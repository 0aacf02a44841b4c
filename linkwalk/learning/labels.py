"""Predict a vertex attribute, such as its club, from its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.draws import is_held_out
from linkwalk.graph import Graph
from linkwalk.learning.evaluation import Evaluated, evaluate
from linkwalk.operators.build import add_reverse_edges
from linkwalk.operators.skew import Lookup
from linkwalk.runtime.lineage import AppendOnlyTable, checkpoint, discard, materialize

# Vote weights are integers so that ties do not depend on summation order.
_KNOWN_VOTE_WEIGHT = 3
_PREDICTED_VOTE_WEIGHT = 1


def predict_attribute(graph: Graph, attribute: str, revisions: int = 2) -> Evaluated:
    """Predict a vertex attribute using label propagation.

    The predictions have ``id``, the attribute, ``held_out`` and ``predicted`` per listed vertex.

    20% of the known labels are held out. Each vertex takes the label with the most votes among its
    neighbours in either direction, which vote with their known label or, at a lower weight, their
    latest prediction. Propagation continues, with no hop limit, until it reaches no new vertex. Only
    vertices with no path to a known label get the majority class, which is also the accuracy baseline.

    Args:
        revisions: Number of rounds in which neighbours of labelled vertices may update their
            initial prediction.
    """
    if revisions < 1:
        raise ValueError(f"revisions must be at least 1, not {revisions}")
    label = F.col(attribute)
    held_out = F.col("held_out")
    vertices = graph.attribute(attribute).withColumn(
        "held_out", label.isNotNull() & is_held_out("id")
    )
    train_labels = checkpoint(
        vertices.where(label.isNotNull() & ~held_out).select("id", label.alias("known"))
    )
    majority_class = (
        train_labels.groupBy("known").count().orderBy(F.desc("count"), "known").first()
    )
    fallback = F.lit(majority_class and majority_class.known).cast(
        vertices.schema[attribute].dataType
    )

    edges = add_reverse_edges(
        graph.materialized().edges.select("src", "dst").where("src != dst")
    )
    inferred_labels = train_labels.select("id", F.col("known").alias("guess")).limit(0)
    for _ in range(1 + revisions):
        inferred_labels = _majority_vote(
            edges, train_labels.join(inferred_labels, "id", "full")
        )
    inferred_labels = _propagate_to_unlabelled(edges, materialize(inferred_labels))

    predicted = F.coalesce("guess", fallback).alias("predicted")
    predictions = vertices.join(inferred_labels, "id", "left").select(
        *vertices.columns, predicted
    )
    correct_flags = [
        F.when(held_out, (label == prediction).cast("int"))
        for prediction in (F.col("predicted"), fallback)
    ]
    return evaluate(predictions, "accuracy", *map(F.avg, correct_flags))


def _propagate_to_unlabelled(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Propagate labels one hop at a time, reading only edges into vertices with no prediction yet."""
    inferred_labels = AppendOnlyTable()
    while True:
        inferred_labels.append(frontier)
        frontier_lookup = Lookup(frontier.select("id"), ["id"])
        if not frontier_lookup.n_rows:
            return inferred_labels.read()
        stale_tables = (edges, frontier, frontier_lookup.table)
        edges = materialize(frontier_lookup.join(edges, ["dst"], "left_anti"))
        frontier = materialize(
            _majority_vote(edges, frontier.withColumn("known", F.lit(None)))
        )
        discard(*stale_tables)


def _majority_vote(edges: DataFrame, labels: DataFrame) -> DataFrame:
    vote_weight = (
        F.when(F.isnull("known"), _PREDICTED_VOTE_WEIGHT)
        .otherwise(_KNOWN_VOTE_WEIGHT)
        .alias("votes")
    )
    label_lookup = Lookup(
        labels.select("id", F.coalesce("known", "guess").alias("guess"), vote_weight),
        ["id"],
    )
    vote_totals = (
        label_lookup.join(edges, ["src"])
        .groupBy("dst", "guess")
        .agg(F.sum("votes").alias("votes"))
    )
    top_label = F.max(F.struct("votes", "guess"))["guess"]
    return vote_totals.groupBy(F.col("dst").alias("id")).agg(top_label.alias("guess"))
