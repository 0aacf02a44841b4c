"""Parameters, convergence criteria and results of a ranking run.

Every model iterates the same update over all vertices at once::

    score'(v) = damping * inflow(v) + pool * jump(v)

``inflow`` is the score received over incoming edges, ``jump`` is the teleport distribution over the
vertices, and ``pool`` is the score mass that teleports instead of following an edge. The calculations
in this module accept scalars or arrays, so they also work on a batch of graphs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.numbers import ATOL, RTOL
from linkwalk.runtime.session import create_local_dataframe

FloatOrArray = float | np.ndarray
BoolOrArray = bool | np.ndarray

#: The default damping factor and iteration limit.
DAMPING = 0.85
MAX_ITERATIONS = 1000
#: The damping factors and jump models that the two parameter sweeps compare by default.
SWEEP_DAMPINGS = (0.8, 0.85, 0.9, 0.95, 0.99)
SWEEP_JUMPS = ("traditional", "in_degree", "out_degree")
#: Iteration limit and L1 convergence threshold for the unweighted message-passing model.
MAPREDUCE_MAX_ITERATIONS = 100
MAPREDUCE_THRESHOLD = 0.01

#: ``Walk.weight`` value that gives every edge weight 1, so out-weight equals out-degree.
UNWEIGHTED = "degree"
CORRECTIONS = ("dangling", "no_inlinks", "none")
#: Maps each jump model name to its ``Walk`` options.
JUMP_MODELS = {
    "traditional": {},
    "uniform": {},
    "in_degree": {"retain": "in_degree", "correction": "none"},
    "out_degree": {"retain": "out_degree", "correction": "none"},
    "in_degree_teleport": {"jump": "in_degree"},
    "out_degree_teleport": {"jump": "out_degree"},
}


class RankingError(RuntimeError):
    """Raised when a run does not produce one score per vertex, or loses score mass it should conserve."""


def is_normalized(total: float) -> bool:
    """Return whether a score total equals 1 within tolerance."""
    return abs(total - 1) <= ATOL + RTOL


@dataclass(frozen=True)
class Tolerance:
    """Stop once no score changes by more than ``atol + rtol * score``.

    If ``total`` is set, stop once the L1 norm of the changes falls below it instead.
    Scores average 1/N, so ``atol`` stops a run prematurely on a very large graph; see ``Accuracy``.
    """

    rtol: float = RTOL
    atol: float = ATOL
    total: float | None = None

    def step_limit(self, damping: float) -> int:
        """Return the default iteration limit."""
        return MAX_ITERATIONS

    def for_graph(
        self, n_vertices: FloatOrArray, damping: float, log: Callable = np.log
    ) -> Tolerance:
        """Return this tolerance unchanged, since it does not depend on the graph."""
        return self

    def is_moving(self, change: FloatOrArray, old: FloatOrArray) -> BoolOrArray:
        """Return whether an absolute change exceeds the tolerance for the previous score ``old``."""
        return change > self.atol + self.rtol * old

    def is_met(self, n_moving: FloatOrArray, l1: FloatOrArray) -> BoolOrArray:
        """Return whether the run has converged, given the number of unconverged scores and the L1 change."""
        return n_moving == 0 if self.total is None else l1 < self.total


@dataclass(frozen=True)
class Accuracy:
    """Stop once every score is provably within a relative ``error`` of the exact solution.

    With uniform jumps, a change of ``e * (1 - d) / N`` at every vertex leaves a relative error of
    at most ``e``. A change of ``e * score`` leaves at most ``e`` times the mean length of the walks
    that end at the vertex, which is below ``ln(N / (1 - d)) / ln(1 / d) + 1 / (1 - d) + 1``. The
    error budget is split between these absolute and relative tolerances.
    """

    error: float

    def __post_init__(self) -> None:
        if not 1e-10 <= self.error <= 0.05:
            raise ValueError(f"error must lie between 1e-10 and 0.05, not {self.error}")

    def step_limit(self, damping: float) -> int:
        """Return an iteration limit sufficient for any graph, even if rounding noise prevents convergence."""
        n_iterations = (
            math.log(self.error * (1 - damping) / 2**64, damping)
            if 0 < damping < 1
            else 1
        )
        return math.ceil(n_iterations)

    def for_graph(
        self, n_vertices: FloatOrArray, damping: float, log: Callable = np.log
    ) -> Tolerance:
        """Return the tolerance that guarantees this accuracy for the given graph size or sizes."""
        relative, absolute = self.allowances(n_vertices, damping, log)
        return Tolerance(rtol=0.8 * relative, atol=0.15 * absolute)

    def allowances(
        self, n_vertices: FloatOrArray, damping: float, log: Callable = np.log
    ) -> tuple[FloatOrArray, ...]:
        """Return the relative and absolute tolerances that would each use the entire error budget."""
        min_score = (1 - damping) / n_vertices
        mean_length = (
            (log(min_score) / math.log(damping) if damping else 0)
            + 1 / (1 - damping)
            + 1
        )
        return self.error / mean_length, self.error * min_score


@dataclass(frozen=True)
class Walk:
    """The parameters of one ranking run.

    Attributes:
        damping: The probability of following an edge rather than teleporting, from 0 to 1.
        max_iterations: The iteration limit. Reaching it is not an error.
        stop: The convergence criterion.
        correction: Which vertices' scores are added to the teleport mass. ``dangling`` selects
            vertices with zero out-weight, which keeps the total at 1. ``no_inlinks`` selects those
            with zero in-weight, and the total drifts. With ``none``, score that reaches a dangling
            vertex is lost.
        weight: The edge weight column, or ``UNWEIGHTED``.
        jump: A vertex column, or ``in_degree`` or ``out_degree``, that weights the teleport
            distribution. The distribution is uniform by default.
        retain: ``in_degree`` or ``out_degree``. Instead of propagating its score along edges, each
            vertex retains a fraction of it equal to its share of that degree.
        start: A vertex column with the initial scores to use instead of 1/N.
        within: A boolean vertex column that restricts the run to a subgraph. ``weight`` must be 0
            on the edges outside it.
    """

    damping: float = DAMPING
    max_iterations: int = MAX_ITERATIONS
    stop: Tolerance | Accuracy = Tolerance()
    correction: str = "dangling"
    weight: str = "weight"
    jump: str | None = None
    retain: str | None = None
    start: str | None = None
    within: str | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.damping <= 1:
            raise ValueError(f"damping must lie between 0 and 1, not {self.damping}")
        if self.max_iterations < 1:
            raise ValueError(
                f"max_iterations must be at least 1, not {self.max_iterations}"
            )
        if self.correction not in CORRECTIONS:
            raise ValueError(
                f"correction must be one of {CORRECTIONS}, not {self.correction!r}"
            )
        for column in (self.weight, self.jump, self.retain, self.start, self.within):
            if column is not None and not column.isidentifier():
                raise ValueError(
                    f"a run can only name columns with plain names, not {column!r}"
                )
        lacks_error_bound = (
            self.damping == 1 or self.jump or self.correction == "no_inlinks"
        )
        if isinstance(self.stop, Accuracy) and lacks_error_bound:
            raise ValueError(
                "accuracy needs uniform jumps, a fixed total and a damping below 1"
            )

    @classmethod
    def named(
        cls,
        jump: str,
        damping: float = DAMPING,
        max_iterations: int | None = None,
        stop: Tolerance | Accuracy = Tolerance(),
        **options,
    ) -> Walk:
        """Configure a run for one of the ``JUMP_MODELS``. The iteration limit defaults to that of ``stop``."""
        if jump not in JUMP_MODELS:
            raise ValueError(
                f"unknown jump model {jump!r}; choose from {', '.join(JUMP_MODELS)}"
            )
        limit = stop.step_limit(damping) if max_iterations is None else max_iterations
        return cls(damping, limit, stop, **options | JUMP_MODELS[jump])

    @classmethod
    def by_messages(
        cls,
        damping: float = DAMPING,
        max_iterations: int = MAPREDUCE_MAX_ITERATIONS,
        threshold: float = MAPREDUCE_THRESHOLD,
    ) -> Walk:
        """Configure the MapReduce model: no weights, no correction, and an L1 convergence threshold."""
        return cls(
            damping, max_iterations, Tolerance(total=threshold), "none", UNWEIGHTED
        )

    @classmethod
    def to_accuracy(
        cls, error: float, damping: float = DAMPING, start: str | None = None
    ) -> Walk:
        """Configure a run that iterates until it is within a relative ``error`` of the exact scores."""
        return cls.named("traditional", damping, stop=Accuracy(error), start=start)

    @property
    def corrected(self) -> str:
        """The SQL predicate for ``RankingGraph`` vertices whose scores are added to the teleport mass."""
        directions = {"dangling": "out", "no_inlinks": "in"}
        return (
            f"{directions[self.correction]}_{self.weight} = 0"
            if self.correction in directions
            else "false"
        )

    @property
    def drifts(self) -> bool:
        """Whether the teleport mass scales with the current score total, which lets the total drift."""
        return self.correction == "no_inlinks" or self.retain is not None

    def pool(
        self, corrected_mass: FloatOrArray, total_mass: FloatOrArray
    ) -> FloatOrArray:
        """Compute one iteration's teleport mass from the corrected vertices' mass and the total mass."""
        return self.damping * corrected_mass + (1 - self.damping) * (
            total_mass if self.drifts else 1.0
        )


class StepMetrics(NamedTuple):
    """Metrics for one iteration: norms of the score change, resulting total mass and convergence status."""

    iteration: int
    l1: float
    l2: float
    linf: float
    mass: float
    converged: bool


STEP_SCHEMA = (
    "iteration int, l1 double, l2 double, linf double, mass double, converged boolean"
)


@dataclass(frozen=True)
class Ranking:
    """The result of a run: ``scores`` (``id``, ``score``) and per-iteration metrics.

    ``n_vertices`` and ``n_edges`` give the size of the graph as it was ranked. ``n_edges`` is only
    set when the edges exist as a table.
    """

    scores: DataFrame
    steps: tuple[StepMetrics, ...]
    n_vertices: int
    n_edges: int | None = None

    @property
    def iterations(self) -> int:
        """The number of iterations, including the one that met the convergence criterion."""
        return len(self.steps)

    @property
    def converged(self) -> bool:
        """Whether the last iteration met the convergence criterion."""
        return bool(self.steps) and self.steps[-1].converged

    @property
    def mass(self) -> float:
        """The sum of all scores."""
        return self.steps[-1].mass if self.steps else 0.0

    @property
    def trace(self) -> DataFrame:
        """One row of metrics per iteration, for plotting convergence."""
        return create_local_dataframe(self.scores.sparkSession, self.steps, STEP_SCHEMA)

    def with_outcome(self) -> DataFrame:
        """Return the scores with the run's ``iterations`` and ``converged`` added as columns."""
        status_cols = {
            "iterations": F.lit(self.iterations),
            "converged": F.lit(self.converged),
        }
        return self.scores.withColumns(status_cols)

    def normalized(self) -> Ranking:
        """Return a copy with the scores scaled to sum to 1. The per-iteration metrics are not rescaled."""
        normalized_score = F.try_divide("score", F.lit(self.mass))
        return replace(self, scores=self.scores.withColumn("score", normalized_score))
