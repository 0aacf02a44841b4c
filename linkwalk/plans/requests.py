"""Validate a table of ranking requests and run the valid ones against a single graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.graph import Graph
from linkwalk.operators.build import materialize_for_ranking
from linkwalk.operators.ordering import iter_row_batches
from linkwalk.operators.prepare import drop_sinks
from linkwalk.plans.inputs import GraphInput
from linkwalk.ranking.collection import Study, run_study
from linkwalk.ranking.walk import DAMPING, JUMP_MODELS, MAX_ITERATIONS, Walk
from linkwalk.runtime.lineage import materialize, temporary_tables
from linkwalk.runtime.session import create_local_dataframe
from linkwalk.sources.results import compute_checksums

_RUN_PARAM_COLUMNS = ["jump", "damping", "max_iterations"]
_RUNS_PER_BATCH = 50
_RESULT_SCHEMA = (
    "run_id bigint, iterations int, converged boolean, top_score double, gini double"
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Fill in defaults and add a ``problem`` column with the validation error, or null if valid.

    Only the first error is reported, in the order ``bad_jump``, ``bad_damping``, ``bad_limit``.
    """
    defaults = {
        "jump": "traditional",
        "damping": DAMPING,
        "max_iterations": MAX_ITERATIONS,
    }
    with_defaults = requests.withColumns(
        {c: F.coalesce(c, F.lit(value)) for c, value in defaults.items()}
    )
    validation_error = (
        F.when(~F.col("jump").isin(*JUMP_MODELS), "bad_jump")
        .when(~F.col("damping").between(0, 1), "bad_damping")
        .when(F.col("max_iterations") < 1, "bad_limit")
    )
    return with_defaults.withColumn("problem", validation_error)


def process_requests(source: GraphInput, requests: DataFrame, output: str) -> DataFrame:
    """Write normalized scores, trace and summary per valid ``run_id``, and return every request's status.

    The ``status`` is the validation error, ``no_edges`` if pruning removes all edges, or otherwise
    ``ok`` with the run's ``iterations``, ``converged``, ``top_score`` and ``gini``. Requests with
    identical parameters are deduplicated and computed once.

    Args:
        requests: ``run_id``, ``jump``, ``damping`` and ``max_iterations``; null parameters use defaults.
    """
    validated = validate_requests(requests)
    accepted = validated.where(F.isnull("problem")).select(
        "run_id", *_RUN_PARAM_COLUMNS
    )
    results = create_local_dataframe(requests.sparkSession, [], _RESULT_SCHEMA)
    if not accepted.isEmpty():
        store = source.open_store(output, requests=compute_checksums(requests))
        if store.has("summary"):
            accepted = accepted.join(
                store.read("summary").select("run_id").distinct(), "run_id", "left_anti"
            )
        _execute_pending_requests(source.graph, materialize(accepted), store)
        results = (
            store.read("summary").where(F.col("n_edges") > 0).select(*results.columns)
        )
    status = F.coalesce(
        "problem", F.when(F.isnull("iterations"), "no_edges"), F.lit("ok")
    )
    report = validated.join(results, "run_id", "left")
    return report.select("run_id", status.alias("status"), *results.columns[1:])


def _execute_pending_requests(
    graph: Graph, pending: DataFrame, store: ResultStore
) -> None:
    """Run the distinct parameter sets in bounded batches, and join the results back to the requests."""
    keyed_requests = pending.withColumn("run", F.concat_ws(" ", *_RUN_PARAM_COLUMNS))
    pruned_graph = None
    for batch in iter_row_batches(
        keyed_requests.select("run", *_RUN_PARAM_COLUMNS).distinct(), _RUNS_PER_BATCH
    ):
        pruned_graph = pruned_graph or materialize_for_ranking(drop_sinks(graph))
        walks = {run_key: Walk.named(*params) for run_key, *params in batch}
        with temporary_tables():
            tables = run_study(
                pruned_graph, Study("run", "string", walks, normalize=True)
            )
            for name, df in tables._asdict().items():
                store.write(
                    name,
                    keyed_requests.select("run", "run_id").join(df, "run").drop("run"),
                    "run_id",
                )
