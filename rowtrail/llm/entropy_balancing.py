"""Compute sampling rates that meet token targets while staying as close as possible to a uniform rate of 1.

Based on Hainmueller, "Entropy balancing for causal effects", 2012. The rates that minimise the relative entropy under
linear constraints are an exponential tilt, ``min(max_rate, exp(sum of the multipliers of a document's constraints))``,
and the multipliers minimise a convex dual. Spark sums the dual's value, gradient and Hessian over all rows in each
Newton iteration. Only those sums, one per pair of co-occurring constraints, are collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtrail.llm.tasks import Batches, map_batches

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 100
_MAX_SOLVER_STEPS = 1000
# Approximates the multiplier of minus infinity that a zero target requires.
_EXCLUDED = -200.0


@dataclass(frozen=True)
class _Dual:
    """The dual evaluated at one point, excluding its linear term. The Hessian is stored in sparse COO format."""

    potential: float
    reached: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvatures: np.ndarray

    def newton_step(self, shortfall: np.ndarray, is_free: np.ndarray) -> np.ndarray:
        """Compute the Newton step for the free multipliers by preconditioned conjugate gradients.

        The shortfall is added to the diagonal. That damps steps far from the solution, keeps them finite where rates
        are at their cap and the curvature is zero, and vanishes as the iteration converges.
        """
        damping = np.abs(shortfall) + _TOLERANCE * (1 + self.reached)
        on_diagonal = self.rows == self.columns
        diagonal = (
            np.bincount(
                self.rows[on_diagonal], self.curvatures[on_diagonal], len(is_free)
            )
            + damping
        )
        step, residual = np.zeros(len(is_free)), shortfall
        direction = residual / diagonal
        norm_sq = initial_norm_sq = residual @ direction
        for _ in range(_MAX_SOLVER_STEPS):
            matvec = is_free * np.bincount(
                self.rows, self.curvatures * direction[self.columns], len(is_free)
            )
            matvec = matvec + damping * direction
            step_size = norm_sq / (direction @ matvec)
            step = step + step_size * direction
            residual = residual - step_size * matvec
            norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
            if norm_sq <= 1e-20 * initial_norm_sq:
                break
            direction = residual / diagonal + norm_sq / prev_norm_sq * direction
        return step


def compute_balancing_rates(
    cells: DataFrame, targets: np.ndarray, max_rate: float
) -> DataFrame:
    """Return ``cells`` with the sampling ``rate`` at which their ``tokens`` meet all targets.

    ``constraints`` is a fixed-length array of the indices in ``targets`` that a row counts towards.
    A NaN target is unconstrained. Raises ``ValueError`` if the targets are infeasible.
    """
    multipliers = _solve_dual(cells.select("constraints", "tokens"), targets, max_rate)

    def add_rates(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            log_rate = multipliers[_constraint_matrix(batch)].sum(axis=1)
            yield batch.append_column(
                "rate", pa.array(np.minimum(np.exp(log_rate), max_rate))
            )

    return map_batches(
        cells, add_rates, f"{cells.schema.toNullable().toDDL()}, rate DOUBLE"
    )


def _solve_dual(cells: DataFrame, targets: np.ndarray, max_rate: float) -> np.ndarray:
    is_free = targets > 0
    quotas = np.nan_to_num(targets)
    multipliers = np.where(targets == 0, _EXCLUDED, 0.0)
    step = np.zeros(len(targets))
    best_loss = math.inf
    for _ in range(_MAX_ITERATIONS):
        dual = _evaluate_dual(cells, multipliers + step, max_rate)
        loss = dual.potential - quotas @ (multipliers + step)
        if loss > best_loss + _TOLERANCE * dual.potential:
            step /= 2
            continue
        multipliers = multipliers + step
        best_loss = loss
        shortfall = is_free * (quotas - dual.reached)
        if (np.abs(shortfall) <= _TOLERANCE * quotas).all():
            return multipliers
        # The dual of a feasible problem never falls below this bound, regardless of the rates.
        if (
            loss
            < min(0, 1 - math.log(max_rate)) * (quotas.sum() + dual.reached.sum())
            - _TOLERANCE * dual.potential
        ):
            break
        step = dual.newton_step(shortfall, is_free)
    raise ValueError(
        f"the targets contradict each other or need rates above {max_rate}"
    )


def _evaluate_dual(cells: DataFrame, multipliers: np.ndarray, max_rate: float) -> _Dual:
    def compute_terms(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            constraints = _constraint_matrix(batch)
            log_rate = multipliers[constraints].sum(axis=1)
            log_excess = np.maximum(log_rate - math.log(max_rate), 0)
            sampled_tokens = batch["tokens"].to_numpy() * np.exp(log_rate - log_excess)
            pair_share = sampled_tokens * (1 + log_excess) / constraints.shape[1] ** 2
            terms = {
                "taken": sampled_tokens,
                "curvature": sampled_tokens * (log_excess == 0),
                "potential": pair_share,
            }
            for rows, columns in product(constraints.T, repeat=2):
                yield pa.record_batch({"row": rows, "column": columns, **terms})

    entries = map_batches(
        cells,
        compute_terms,
        "row INT, column INT, taken DOUBLE, curvature DOUBLE, potential DOUBLE",
    )
    totals = (
        entries.groupBy("row", "column").agg(*map(F.sum, entries.columns[2:])).toArrow()
    )
    sorted_totals = totals.sort_by([("row", "ascending"), ("column", "ascending")])
    rows, columns, sampled_tokens, curvatures, potential = (
        column.to_numpy() for column in sorted_totals.columns
    )
    achieved_tokens = np.bincount(
        rows, sampled_tokens * (rows == columns), len(multipliers)
    )
    return _Dual(potential.sum(), achieved_tokens, rows, columns, curvatures)


def _constraint_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["constraints"].flatten().to_numpy().reshape(len(batch), -1)
