"""Checkpoint long-running rankings so they can resume after an interruption."""

from __future__ import annotations

import json
from dataclasses import asdict, replace
from typing import NamedTuple

from linkwalk.plans.inputs import GraphInput
from linkwalk.ranking.models import with_vertex_columns
from linkwalk.ranking.power import run_power_iteration
from linkwalk.ranking.terrain import RankingGraph
from linkwalk.ranking.walk import Ranking, StepMetrics, Walk
from linkwalk.sources.snapshots import SnapshotStore


class ResumedRanking(NamedTuple):
    """The current ranking with its full iteration history, and the number of iterations restored."""

    ranking: Ranking
    resumed_after: int


def resumable_rank(
    source: GraphInput,
    checkpoint_dir: str,
    walk: Walk = Walk(),
    save_every: int = 10,
    pause_after: int | None = None,
) -> ResumedRanking:
    """Rank the graph without preprocessing, saving scores and iteration metrics to ``checkpoint_dir``.

    Resumes from the latest complete checkpoint and produces the same result as an uninterrupted run.
    Raises ``ValueError`` if the checkpoint was written for a different input or different parameters.

    Args:
        pause_after: Checkpoint and stop after this iteration, e.g. to fit within a batch window.
    """
    if walk.retain:
        raise ValueError("only runs that follow links can be resumed")
    store = SnapshotStore(source.rejected.sparkSession, checkpoint_dir)
    settings = json.dumps({"input": source.identity, "walk": asdict(walk)})
    graph, previous_steps = source.graph, []
    if checkpoint := store.latest():
        if checkpoint.note["settings"] != settings:
            raise ValueError(
                f"{checkpoint_dir} holds state for {checkpoint.note['settings']}, not {settings}"
            )
        previous_steps = [StepMetrics(*step) for step in checkpoint.note["steps"]]
        if checkpoint.note["finished"]:
            ranking = Ranking(
                checkpoint.table("scores"),
                tuple(previous_steps),
                checkpoint.note["n_vertices"],
            )
            return ResumedRanking(ranking, len(previous_steps))
        graph = with_vertex_columns(
            graph, checkpoint.table("scores").toDF("id", "saved_score")
        )
        walk = replace(walk, start="saved_score")

    def checkpoint_if_needed(ranking: Ranking) -> bool:
        paused = ranking.iterations == pause_after
        finished = ranking.converged or ranking.iterations >= walk.max_iterations
        if paused or finished or ranking.iterations % save_every == 0:
            progress = {
                "steps": ranking.steps,
                "n_vertices": ranking.n_vertices,
                "finished": finished,
            }
            new_checkpoint = store.save(
                {"scores": ranking.scores}, settings=settings, **progress
            )
            store.release_before(new_checkpoint.number)
        return paused

    (ranking,) = run_power_iteration(
        RankingGraph.for_walks(graph, [walk]),
        [walk],
        checkpoint_if_needed,
        previous_steps,
    )
    return ResumedRanking(ranking, len(previous_steps))
