"""Fit ``value = unit factor x period factor`` on an unbalanced panel, preserving marginal totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, desc, sort_array

from floodpulse.storage import materialize

# Maximum change of a log factor in one Newton step.
_MAX_STEP = 2.0

# A fit that stalls with a relative error below this has only rounding error left.
_ROUNDING_TOLERANCE = 1e-7

# Factors are identified only up to a constant per connected set of periods. This ridge term makes
# the solution unique.
_RIDGE = 1e-12

# The preconditioner pairs each period with this many subsequent periods within a unit, and keeps
# this many off-diagonal entries per period.
_LINKS = 8

_LinearOperator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Cells:
    """A batch of panel cells as parallel arrays: unit, period, share of unit total, fitted value."""

    unit: np.ndarray
    period: np.ndarray
    share: np.ndarray
    fitted: np.ndarray


def with_expected(
    panel: DataFrame,
    unit: str,
    period: str,
    value: str,
    tolerance: float = 1e-10,
    max_iterations: int = 200,
) -> DataFrame:
    """Add ``expected``: a product of factors whose sums match ``value`` per unit and per period.

    Values must be positive, with one row per unit and period. Periods are calendar periods, and
    only a few values per period are collected to the driver. Given the period factors, each unit's
    factor follows from its own rows. Period factors are solved with Newton's method, which needs
    few iterations even where units overlap so little that iterative proportional fitting would
    need thousands.
    """
    panel = materialize(panel)
    periods = (
        panel.groupBy(period).agg(F.sum(value).alias("total")).toArrow().sort_by(period)
    )
    if not periods.num_rows:
        return panel.withColumn("expected", col(value))

    def with_period_values(name: str, values: np.ndarray) -> DataFrame:
        lookup = pa.table({period: periods[period], name: values})
        return panel.join(broadcast(panel.sparkSession.createDataFrame(lookup)), period)

    # Units observed in the same set of periods can be aggregated and fitted as one.
    patterns = materialize(
        with_period_values("place", np.arange(periods.num_rows))
        .groupBy(unit)
        .agg(
            sort_array(collect_list("place")).alias("places"),
            F.sum(value).alias("total"),
        )
        .groupBy("places")
        .agg(F.sum("total").alias("total"))
    )
    factors = np.exp(
        _solve_log_factors(
            patterns, periods["total"].to_numpy(), tolerance, max_iterations
        )
    )

    unit_window = Window.partitionBy(unit)
    expected = (
        col("factor")
        * F.sum(value).over(unit_window)
        / F.sum("factor").over(unit_window)
    )
    return with_period_values("factor", factors).select(
        *panel.columns, expected.alias("expected")
    )


def _solve_log_factors(
    patterns: DataFrame, targets: np.ndarray, tolerance: float, max_iterations: int
) -> np.ndarray:
    """Return the log period factors at which the fitted period totals match their targets."""
    # Initialize with one step of iterative proportional fitting from equal factors.
    fitted, _ = _fitted_totals(patterns, np.zeros(len(targets)))
    log_factors = np.log(targets / fitted)
    step = 0.0
    best_error = np.inf
    for _ in range(max_iterations):
        fitted, jacobian_diag = _fitted_totals(patterns, log_factors + step)
        error = np.linalg.norm(fitted / targets - 1)
        if error >= best_error:
            step = step / 2
            if best_error <= _ROUNDING_TOLERANCE or np.abs(step).max() < tolerance:
                break
            continue
        log_factors = log_factors + step
        best_error = error
        if error <= tolerance:
            return log_factors
        step = _newton_step(
            patterns, log_factors, jacobian_diag, targets - fitted, targets
        )
        step *= _MAX_STEP / max(np.abs(step).max(), _MAX_STEP)
    if best_error > _ROUNDING_TOLERANCE:
        raise ArithmeticError(
            f"period totals still miss their targets by {best_error:.1e}"
        )
    return log_factors


def _fitted_totals(patterns: DataFrame, log_factors: np.ndarray) -> list[np.ndarray]:
    """Compute the fitted period totals and the diagonal of their Jacobian in one pass."""
    num_periods = len(log_factors)

    def emit_terms(cells: _Cells) -> Iterator[tuple]:
        yield cells.period, cells.fitted
        yield cells.period + num_periods, cells.fitted * (1 - cells.share)

    return np.split(
        np.bincount(
            *_collect_as_numpy(_sum_terms_by_key(patterns, log_factors, emit_terms))
        ),
        2,
    )


def _newton_step(
    patterns: DataFrame,
    log_factors: np.ndarray,
    jacobian_diag: np.ndarray,
    residual: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Solve for the update to the log factors that would eliminate the residual.

    The Jacobian is never formed: each matrix-vector product is one pass over the data. Its largest
    entries, a few per period, precondition the solve so that few passes are needed.
    """
    size, scale = len(targets), np.sqrt(targets)

    def matvec(direction: np.ndarray) -> np.ndarray:
        def emit_terms(cells: _Cells) -> Iterator[tuple]:
            deltas = direction[cells.period]
            mean_delta = np.bincount(cells.unit, cells.share * deltas)[cells.unit]
            yield cells.period, cells.fitted * (deltas - mean_delta)

        product = np.bincount(
            *_collect_as_numpy(_sum_terms_by_key(patterns, log_factors, emit_terms))
        )
        return product + _RIDGE * targets * direction

    def emit_off_diagonal(cells: _Cells) -> Iterator[tuple]:
        for offset in range(1, _LINKS + 1):
            indices = np.flatnonzero(cells.unit[offset:] == cells.unit[:-offset])
            rows = cells.period[indices]
            cols = cells.period[indices + offset]
            overlap = cells.fitted[indices] * cells.share[indices + offset]
            yield rows * size + cols, overlap / (scale[rows] * scale[cols])

    top_entries = (
        _sum_terms_by_key(patterns, log_factors, emit_off_diagonal)
        .orderBy(desc("sum"))
        .limit(_LINKS * size)
    )
    flat_indices, weights = _collect_as_numpy(top_entries)
    rows, cols = np.divmod(flat_indices, size)
    overlaps = weights * scale[rows] * scale[cols]
    diagonal = jacobian_diag + _RIDGE * targets

    def approx_matvec(direction: np.ndarray) -> np.ndarray:
        upper_product = np.bincount(rows, overlaps * direction[cols], size)
        return (
            diagonal * direction
            - upper_product
            - np.bincount(cols, overlaps * direction[rows], size)
        )

    def precondition(rhs: np.ndarray) -> np.ndarray:
        return _conjugate_gradients(
            approx_matvec, rhs, lambda r: r / diagonal, targets, 1e-4
        )

    return _conjugate_gradients(matvec, residual, precondition, targets, 1e-2)


def _conjugate_gradients(
    matvec: _LinearOperator,
    rhs: np.ndarray,
    precondition: _LinearOperator,
    scale: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` to a relative ``tolerance`` on the residual divided by ``scale``."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    threshold = tolerance * np.linalg.norm(rhs / scale)
    direction = precondition(residual)
    for _ in range(10 * len(rhs)):
        product = matvec(direction)
        curvature = direction @ product
        if curvature <= 0:
            break
        step_size = (direction @ residual) / curvature
        solution += step_size * direction
        residual -= step_size * product
        if np.linalg.norm(residual / scale) <= threshold:
            break
        preconditioned = precondition(residual)
        direction = preconditioned - (preconditioned @ product) / curvature * direction
    return solution


def _sum_terms_by_key(
    patterns: DataFrame,
    log_factors: np.ndarray,
    emit_terms: Callable[[_Cells], Iterator[tuple]],
) -> DataFrame:
    """Sum the ``(keys, values)`` arrays yielded by ``emit_terms`` by ``key``, in one pass."""
    factors = np.exp(log_factors - log_factors.max())

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = np.repeat(np.arange(batch.num_rows), batch["places"].value_lengths())
            period = batch["places"].flatten().to_numpy()
            share = factors[period] / np.bincount(unit, factors[period])[unit]
            cells = _Cells(unit, period, share, share * batch["total"].to_numpy()[unit])
            keys, values = map(np.concatenate, zip(*emit_terms(cells)))
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            yield pa.record_batch(
                {"key": unique_keys, "sum": np.bincount(inverse, values).astype(float)}
            )

    partial_sums = patterns.mapInArrow(compute_partial_sums, "key long, sum double")
    return partial_sums.groupBy("key").agg(F.sum("sum").alias("sum"))


def _collect_as_numpy(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]
