"""Power iteration on a graph of any size.

Each iteration is one Spark job with one shuffle: scores are joined to their co-partitioned out-links,
contributions are summed by target, and the result is checkpointed. The aggregates needed by the next
iteration are observed while the checkpoint is written. Large graphs run the same iterations on a
``TiledLayout``, which shuffles vectors between vertex blocks instead of one row per contribution, or on
the ``StripedLayout`` of their store.

Runs are batched as columns of one table, so they share that job but stop independently. Runs with
uniform teleports that differ only in damping also share one shuffle column: the score delta of
iteration k at damping d is (d / D) ** k times the delta at damping D (Boldi, Santini and Vigna, 2005).
Slowly converging runs with an accuracy target are instead extrapolated every few iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linkwalk.ranking.extrapolation import (
    CYCLE_LENGTH,
    build_extrapolation_sql,
    make_extrapolator,
    with_step_deltas,
    tiled_cycle_length,
)
from linkwalk.ranking.stripes import StripedLayout
from linkwalk.ranking.terrain import MessageSender, WalkableGraph, open_link_layout
from linkwalk.ranking.tiles import (
    BlockLayout,
    BlockResult,
    TiledLayout,
    Vectors,
    merge_stacked_states,
)
from linkwalk.ranking.walk import (
    Accuracy,
    Ranking,
    RankingError,
    StepMetrics,
    Tolerance,
    Walk,
    is_normalized,
)
from linkwalk.runtime.lineage import (
    checkpoint,
    discard,
    keep_and_measure,
    keep_in_parts,
)
from linkwalk.runtime.session import rebind_to_session

#: Limits the width of a shuffled row; additional runs are processed in later batches over the same links.
MAX_CONCURRENT_RUNS = 10


def run_power_iteration(
    terrain: WalkableGraph,
    walks: Sequence[Walk],
    after_step: Callable[[Ranking], bool] | None = None,
    previous_steps: Sequence[StepMetrics] = (),
    keep_steps: bool = False,
) -> list[Ranking]:
    """Run power iteration for each link-following walk and return the rankings in input order.

    A run with no teleport targets produces no scores. Every iteration is validated to have one score
    per vertex and, if the model conserves mass, a total of 1.

    Args:
        after_step: Called with a run's ranking after each iteration; return true to stop that run.
        previous_steps: Iterations that produced the initial scores. They count towards the limit.
        keep_steps: Keep the scores of every iteration readable instead of discarding old checkpoints.
    """
    spark = terrain.vertices.sparkSession
    runs = [
        _RunState(walk, f"score_{i}", spark, list(previous_steps))
        for i, walk in enumerate(walks)
    ]
    with open_link_layout(terrain) as links:
        block_handlers = {
            TiledLayout: (_init_tiled_state, _TiledUpdate),
            StripedLayout: (_init_striped_state, _StripedUpdate),
        }
        init_state, make_update = block_handlers.get(type(links), (_start, _Update))
        for batch in batched(runs, MAX_CONCURRENT_RUNS):
            _assign_base_runs(batch)
            states, update = [init_state(terrain, batch, links)], None
            while active := [run for run in batch if not run.is_finished]:
                if update is None or update.is_too_wide(len(_with_base_runs(active))):
                    update = make_update(links, _with_base_runs(active))
                state, metrics = update.apply(states[-1])
                states.append(state)
                for run in active:
                    run.record(state, metrics[run.score], terrain.n_vertices)
                    run.halted = bool(after_step and after_step(run.ranking()))
                extrapolatable = [
                    run
                    for run in active
                    if run.may_skip and not (run.is_finished or after_step)
                ]
                if extrapolatable and len(states) <= update.cycle(
                    len(extrapolatable[0].steps) + 1 - len(states)
                ):
                    continue
                if slow_runs := [run for run in extrapolatable if run.is_slow]:
                    states.append(update.skip_ahead(states, slow_runs))
                *stale_states, state = states
                states = [state]
                if not keep_steps:
                    discard(
                        *(
                            old
                            for old in stale_states
                            if all(run.state is not old for run in batch)
                        )
                    )
    return [run.ranking() for run in runs]


@dataclass(eq=False)
class _RunState:
    """Tracks one run's progress and builds the SQL for its ``score`` column in the shared table."""

    walk: Walk
    score: str
    home: SparkSession
    steps: list[StepMetrics]
    leader: _RunState | None = None
    state: DataFrame | None = None
    tiles: BlockLayout | None = None
    n_vertices: int = 0
    jump_total: float = 0.0
    pool: float = 0.0
    keeps_total: bool = False
    halted: bool = False

    @property
    def flag(self) -> str:
        """The name of the boolean column marking vertices whose score is redistributed."""
        return f"{self.walk.correction}_{self.walk.weight}"

    @property
    def tolerance(self) -> Tolerance:
        return self.walk.stop.for_graph(self.n_vertices, self.walk.damping)

    @property
    def is_finished(self) -> bool:
        if not self.steps:
            return not self.jump_total
        at_limit = len(self.steps) >= self.walk.max_iterations
        return self.steps[-1].converged or at_limit or self.halted

    @property
    def may_skip(self) -> bool:
        """Whether extrapolation is allowed because only the converged scores matter."""
        return isinstance(self.walk.stop, Accuracy)

    @property
    def floor(self) -> float:
        """The lower bound on a converged score."""
        return (1 - self.walk.damping) / self.n_vertices

    @property
    def is_slow(self) -> bool:
        return self.steps[-1].l1 > 0.1 * self.steps[-CYCLE_LENGTH].l1

    def fixed_columns(self) -> dict[str, str]:
        """Return the static vertex columns read on every iteration, mapped to their SQL."""
        optional_columns = {
            name: name for name in (self.walk.jump, self.walk.within) if name
        }
        return {self.flag: self.walk.corrected, **optional_columns}

    def confined(self, expr: str) -> str:
        """Mask a SQL expression to 0 outside the run's subgraph."""
        return f"IF({self.walk.within}, {expr}, 0D)" if self.walk.within else expr

    def jump_weight(self) -> str:
        return self.confined(
            f"coalesce(double({self.walk.jump}), 0D)" if self.walk.jump else "1D"
        )

    def start_score(self) -> str:
        uniform = _double_literal(1 / max(self.n_vertices, 1))
        return self.confined(
            f"coalesce({self.walk.start}, 0D)" if self.walk.start else uniform
        )

    def landing(self) -> str:
        """Return SQL for a vertex's share of the redistributed mass."""
        return f"{self._changing(self.pool / self.jump_total)} * {self.jump_weight()}"

    @property
    def factor(self) -> float:
        """The scale factor that this run applies to its base run's next score delta."""
        return (self.walk.damping / self.leader.walk.damping) ** (len(self.steps) + 1)

    def following(self) -> str:
        """Return SQL that derives the next score from the base run's latest delta."""
        base_score = self.leader.score
        return f"old_{self.score} + {self._changing(self.factor)} * ({base_score} - old_{base_score})"

    def measures(self, of_step: bool) -> Column:
        """Build the aggregates needed by the next iteration, plus convergence metrics if ``of_step``."""
        aggregates = [
            f"sum({self.score}) AS mass",
            f"sum(IF({self.flag}, {self.score}, 0D)) AS flagged",
        ]
        if of_step:
            old = f"old_{self.score}"
            change = f"abs({self.score} - old_{self.score})"
            threshold = f"{_double_literal(self.tolerance.atol)} + {_double_literal(self.tolerance.rtol)} * {old}"
            aggregates += [
                f"count({old}) AS n_scores",
                f"count(IF({change} > {threshold}, 1, NULL)) AS n_moving",
                f"sum({change}) AS l1",
                f"sqrt(sum(pow({change}, 2))) AS l2",
                f"max({change}) AS linf",
            ]
        return F.expr(f"struct({', '.join(aggregates)}) AS {self.score}")

    def record(self, state: DataFrame, metrics: Row, n_rows: int) -> None:
        if metrics.n_scores != n_rows:
            raise RankingError(
                f"{metrics.n_scores} scores for {n_rows} vertices; are the ids unique?"
            )
        if self.keeps_total and not is_normalized(metrics.mass):
            raise RankingError(f"the scores total {metrics.mass} instead of 1")
        converged = self.tolerance.is_met(metrics.n_moving, metrics.l1)
        self.steps.append(
            StepMetrics(
                len(self.steps) + 1,
                metrics.l1,
                metrics.l2,
                metrics.linf,
                metrics.mass,
                converged,
            )
        )
        self.state = state

    def ranking(self) -> Ranking:
        df, subgraph_column = self.state, self.walk.within
        if self.tiles:
            df = self.tiles.unpack(
                df, [self.score, subgraph_column] if subgraph_column else [self.score]
            )
        df = df.where(
            f"boolean({subgraph_column or 'true'})" if self.steps else "false"
        )
        scores = rebind_to_session(
            df.selectExpr("id", f"{self.score} AS score"), self.home
        )
        return Ranking(scores, tuple(self.steps), self.n_vertices)

    def _changing(self, value: float) -> str:
        # Wrapping the literal in an array stops codegen from inlining it, so the generated code is
        # compiled once instead of on every iteration.
        return f"array({_double_literal(value)}, {_double_literal(value)})[int({self.flag})]"


class _Update:
    """Computes one iteration for a fixed set of runs."""

    def __init__(self, links: MessageSender, runs: list[_RunState]):
        self.runs = runs
        self._links = links
        self._senders = [run for run in runs if not run.leader]
        passthrough = {name: name for run in runs for name in run.fixed_columns()}
        passthrough |= {f"old_{run.score}": run.score for run in runs}
        self._carried = [f"{source} AS {name}" for name, source in passthrough.items()]
        self._inflows = [
            (r.walk.damping * F.sum(r.score)).alias(r.score) for r in self._senders
        ]
        self._merged = [F.sum(run.score).alias(run.score) for run in self._senders]
        self._merged += [F.max(name).alias(name) for name in passthrough]
        self._measures = [run.measures(of_step=True) for run in runs]

    def is_too_wide(self, n_required_runs: int) -> bool:
        """Return whether enough runs have finished to justify compiling and warming up new code."""
        return 2 * n_required_runs <= len(self.runs)

    def cycle(self, n_steps: int) -> int:
        """Return how many iterations to run after the first ``n_steps`` before extrapolating."""
        return CYCLE_LENGTH

    def apply(self, state: DataFrame) -> tuple[DataFrame, dict[str, Row]]:
        """Compute the next state and each run's metrics."""
        teleport_exprs = [f"{run.landing()} AS {run.score}" for run in self._senders]
        teleports = state.selectExpr("id", *teleport_exprs, *self._carried)
        messages = self._links.send(
            state, {run.score: run.walk.weight for run in self._senders}
        )
        inflows = messages.groupBy("id").agg(*self._inflows)
        # Both sides are co-partitioned, so this union needs no shuffle. A join would square the
        # optimizer's size estimate on every iteration, until it grew large enough to stall planning.
        updated = (
            teleports.unionByName(inflows, allowMissingColumns=True)
            .groupBy("id")
            .agg(*self._merged)
        )
        if derived_exprs := [
            f"{run.following()} AS {run.score}" for run in self.runs if run.leader
        ]:
            updated = updated.selectExpr("*", *derived_exprs)
        state, metrics = keep_and_measure(updated, *self._measures)
        _update_redistributed_mass(self.runs, metrics)
        return state, metrics

    def skip_ahead(
        self, states: Sequence[DataFrame], slow_runs: Sequence[_RunState]
    ) -> DataFrame:
        """Return the latest state with the scores of ``slow_runs`` extrapolated from all ``states``."""
        with_deltas = checkpoint(
            with_step_deltas(states, [run.score for run in slow_runs])
        )
        extrapolated = {
            run.score: build_extrapolation_sql(with_deltas, run.score, run.floor)
            for run in slow_runs
        }
        columns = [
            f"{extrapolated.get(name, name)} AS {name}" for name in states[-1].columns
        ]
        aggregates = (run.measures(of_step=False) for run in self.runs)
        state, metrics = keep_and_measure(with_deltas.selectExpr(*columns), *aggregates)
        _update_redistributed_mass(self.runs, metrics)
        discard(with_deltas)
        return state


class _StepParams(NamedTuple):
    """The parameters a task needs to apply a run's next iteration to a block's vectors."""

    walk: Walk
    score: str
    flag: str
    tolerance: Tolerance
    landing: float
    leader: str | None
    factor: float | None

    def moved(self, old: Vectors, new: Vectors, inflows: Vectors) -> np.ndarray:
        if self.leader:
            return old[self.score] + self.factor * (new[self.leader] - old[self.leader])
        weight = old[self.walk.jump] if self.walk.jump else 1.0
        if self.walk.within:
            weight = np.where(old[self.walk.within], weight, 0.0)
        return self.landing * weight + self.walk.damping * inflows[self.score]

    def figures(self, old: Vectors, new: Vectors) -> list[float]:
        """Return a block's partial aggregates, in ``_STEP_AGGREGATES`` order."""
        before, after = old[self.score], new[self.score]
        change = np.abs(after - before)
        flagged_mass = after[old[self.flag] > 0].sum()
        n_unconverged = np.count_nonzero(self.tolerance.is_moving(change, before))
        return [
            after.sum(),
            flagged_mass,
            len(after),
            n_unconverged,
            change.sum(),
            (change**2).sum(),
            change.max(),
        ]


_STEP_AGGREGATES = (
    "sum({}) AS mass",
    "sum({}) AS flagged",
    "bigint(sum({})) AS n_scores",
    "bigint(sum({})) AS n_moving",
    "sum({}) AS l1",
    "sqrt(sum({})) AS l2",
    "max({}) AS linf",
)


class _TiledUpdate:
    """The equivalent of ``_Update`` for a ``TiledLayout``."""

    def __init__(self, tiles: TiledLayout | StripedLayout, runs: list[_RunState]):
        self.runs = sorted(runs, key=lambda run: run.leader is not None)
        self._tiles = tiles
        self._names = list(
            dict.fromkeys(n for run in runs for n in (run.score, *run.fixed_columns()))
        )
        self._measures = []
        for i, run in enumerate(self.runs):
            aggregates = (
                template.format(f"figures[{i}][{j}]")
                for j, template in enumerate(_STEP_AGGREGATES)
            )
            self._measures.append(
                F.expr(f"struct({', '.join(aggregates)}) AS {run.score}")
            )

    def is_too_wide(self, n_required_runs: int) -> bool:
        return n_required_runs < len(self.runs)

    def cycle(self, n_steps: int) -> int:
        return tiled_cycle_length(n_steps, len(self.runs))

    def apply(self, state: DataFrame) -> tuple[DataFrame, dict[str, Row]]:
        step_params = self._moves()

        def update_block(old: Vectors, inflows: Vectors) -> BlockResult:
            new = dict(old)
            for params in step_params:
                new[params.score] = params.moved(old, new, inflows)
            return new, [params.figures(old, new) for params in step_params]

        weight_by_column = {
            run.score: run.walk.weight for run in self.runs if not run.leader
        }
        return self._keep(
            self._tiles.step(state, self._names, weight_by_column, update_block)
        )

    def skip_ahead(
        self, states: Sequence[DataFrame], slow_runs: Sequence[_RunState]
    ) -> DataFrame:
        lower_bounds = {run.score: run.floor for run in slow_runs}
        step_params = self._moves()
        previous_states = [
            state.select("block", *lower_bounds) for state in states[:-1]
        ]
        stacked = self._tiles.stacked(
            [*previous_states, states[-1].select("block", *self._names)]
        )
        extrapolate = make_extrapolator(stacked, lower_bounds, len(previous_states))

        def update_block(history: list[Vectors]) -> BlockResult:
            new = extrapolate(history)
            return new, [params.figures(history[-1], new) for params in step_params]

        state, _ = self._keep(merge_stacked_states(stacked, update_block, self._names))
        discard(stacked)
        return state

    def _moves(self) -> list[_StepParams]:
        def build_params(run: _RunState) -> _StepParams:
            base_args = (run.leader.score, run.factor) if run.leader else (None, None)
            return _StepParams(
                run.walk,
                run.score,
                run.flag,
                run.tolerance,
                run.pool / run.jump_total,
                *base_args,
            )

        return [build_params(run) for run in self.runs]

    def _keep(self, blocks: DataFrame) -> tuple[DataFrame, dict[str, Row]]:
        state, metrics = keep_and_measure(blocks, *self._measures)
        _update_redistributed_mass(self.runs, metrics)
        return state, metrics


class _StripedUpdate(_TiledUpdate):
    """The ``StripedLayout`` variant. Uses the runs' initialized layout, which holds their static columns."""

    def __init__(self, _: StripedLayout, runs: list[_RunState]):
        super().__init__(runs[0].tiles, runs)

    def skip_ahead(
        self, states: Sequence[DataFrame], slow_runs: Sequence[_RunState]
    ) -> DataFrame:
        return super().skip_ahead(
            [*states[:-1], self._tiles.with_fixed(states[-1])], slow_runs
        )

    def _keep(
        self, blocks: DataFrame | list[DataFrame]
    ) -> tuple[DataFrame, dict[str, Row]]:
        stripe_dfs = blocks if isinstance(blocks, list) else self._tiles.split(blocks)
        state, stripe_metrics = keep_in_parts(stripe_dfs, *self._measures)
        metrics = {
            run.score: _merge_stripe_aggregates(
                [partial[run.score] for partial in stripe_metrics]
            )
            for run in self.runs
        }
        _update_redistributed_mass(self.runs, metrics)
        return state, metrics


def _merge_stripe_aggregates(partials: Sequence[Row]) -> Row:
    """Merge per-stripe ``_STEP_AGGREGATES``, skipping empty stripes, whose aggregates are null."""
    non_empty = [row for row in partials if row.n_scores]
    reducers = {"l2": lambda x: math.hypot(*x), "linf": max}
    return Row(
        **{
            name: reducers.get(name, sum)([row[name] for row in non_empty])
            for name in partials[0].asDict()
        }
    )


def _start(
    terrain: WalkableGraph,
    runs: Sequence[_RunState],
    links: MessageSender | BlockLayout,
) -> DataFrame:
    """Build the initial scores, co-partitioned with the links unless they will be packed into blocks."""
    run_totals = [(terrain.n_vertices, terrain.n_vertices)] * len(runs)
    if any(run.walk.jump or run.walk.within for run in runs):
        sum_exprs = [
            f"array(sum({run.confined('1D')}), sum({run.jump_weight()}))"
            for run in runs
        ]
        run_totals = terrain.vertices.selectExpr(*sum_exprs).first()
    for run, (n_vertices, teleport_total) in zip(runs, run_totals, strict=True):
        run.n_vertices, run.jump_total = int(n_vertices or 0), teleport_total or 0.0

    columns = {name: sql for run in runs for name, sql in run.fixed_columns().items()}
    columns |= {run.score: run.start_score() for run in runs}
    initial_df = terrain.vertices.selectExpr(
        "id", *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    initial_df = rebind_to_session(initial_df, links.session)
    initial_df = (
        initial_df if isinstance(links, BlockLayout) else initial_df.repartition("id")
    )
    state, metrics = keep_and_measure(
        initial_df, *(r.measures(of_step=False) for r in runs)
    )
    _update_redistributed_mass(runs, metrics)
    for run in runs:
        run.state = state
        run.keeps_total = run.walk.correction == "dangling" and is_normalized(
            metrics[run.score].mass or 0.0
        )
    return state


def _init_tiled_state(
    terrain: WalkableGraph, runs: Sequence[_RunState], tiles: TiledLayout
) -> DataFrame:
    initial_df = _start(terrain, runs, tiles)
    state = checkpoint(tiles.pack(initial_df))
    discard(initial_df)
    for run in runs:
        run.state, run.tiles = state, tiles
    return state


def _init_striped_state(
    terrain: WalkableGraph, runs: Sequence[_RunState], stripes: StripedLayout
) -> DataFrame:
    initial_df = _start(terrain, runs, stripes)
    initialized_layout, state = stripes.start(initial_df, [run.score for run in runs])
    discard(initial_df)
    for run in runs:
        run.state, run.tiles = state, initialized_layout
    return state


def _update_redistributed_mass(
    runs: Sequence[_RunState], metrics: dict[str, Row]
) -> None:
    for run in runs:
        run.pool = run.walk.pool(
            metrics[run.score].flagged or 0.0, metrics[run.score].mass or 0.0
        )


def _assign_base_runs(runs: Sequence[_RunState]) -> None:
    """Base each run with uniform start and teleports on the compatible run with the highest damping."""
    base_runs: dict[tuple, _RunState] = {}
    for run in sorted(runs, key=lambda run: run.walk.damping, reverse=True):
        walk = run.walk
        if not (walk.jump or walk.start or walk.drifts or run.may_skip):
            base_run = base_runs.setdefault(
                (walk.weight, walk.within, walk.correction), run
            )
            if base_run.walk.damping > walk.damping:
                run.leader = base_run


def _with_base_runs(runs: list[_RunState]) -> list[_RunState]:
    return list(dict.fromkeys([*runs, *(run.leader for run in runs if run.leader)]))


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"
