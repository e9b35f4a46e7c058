"""Newton's method for a concave log-likelihood whose derivatives are Spark aggregates.

Spark ML returns coefficients even when they are not identifiable from the data. This solver detects
that case, so it is used for models whose coefficients are reported as findings.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

MAX_PASSES = 80
STEP_TOLERANCE = 1e-8
SINGULAR_BELOW = 1e-12


class Derivatives(NamedTuple):
    likelihood: float
    gradient: np.ndarray
    information: np.ndarray


class MaximumLikelihoodFit(NamedTuple):
    coefficients: np.ndarray
    covariance: np.ndarray


def sql_double(value: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def sum_derivatives(
    rows: DataFrame,
    likelihood: str,
    gradient: Sequence[str],
    information: Callable[[int, int], str],
) -> Derivatives:
    """Sum per-row SQL expressions for the log-likelihood, gradient and information matrix in one pass."""
    num_params = len(gradient)
    upper_indices = list(combinations_with_replacement(range(num_params), 2))
    terms = [
        likelihood,
        *gradient,
        *(information(row, column) for row, column in upper_indices),
    ]
    sums = np.array(
        rows.selectExpr(*(f"sum({term})" for term in terms)).first(), dtype=float
    )
    matrix = np.empty((num_params, num_params))
    for (row, column), value in zip(upper_indices, sums[1 + num_params :], strict=True):
        matrix[row, column] = matrix[column, row] = value
    return Derivatives(sums[0], sums[1 : 1 + num_params], matrix)


def maximise(
    compute_derivatives: Callable[[np.ndarray], Derivatives], start: np.ndarray
) -> MaximumLikelihoodFit | None:
    """Return the maximum-likelihood fit, or ``None`` if there is no unique finite maximum.

    Coefficients should be of order one. A singular information matrix indicates a non-unique maximum;
    large steps with negligible improvement indicate a maximum at infinity. Exhausting ``MAX_PASSES``
    proves neither and raises ``ArithmeticError``.
    """
    coefficients = start
    current = compute_derivatives(start)
    damping = 1.0
    for _ in range(MAX_PASSES):
        covariance = _invert_information_matrix(current.information)
        if covariance is None:
            return None
        step = covariance @ current.gradient
        step_norm = np.abs(step).max()
        if step_norm < STEP_TOLERANCE * max(1.0, np.abs(coefficients).max()):
            return MaximumLikelihoodFit(coefficients + step, covariance)
        if step @ current.gradient < SINGULAR_BELOW * step_norm**2:
            return None

        candidate = compute_derivatives(coefficients + damping * step)
        tolerance = 1e-11 * (1 + abs(current.likelihood))
        if (
            np.isfinite(candidate.information).all()
            and candidate.likelihood >= current.likelihood - tolerance
        ):
            coefficients = coefficients + damping * step
            current = candidate
            damping = 1.0
        else:
            damping /= 4
    raise ArithmeticError(
        f"Newton's method neither reached nor ruled out a maximum in {MAX_PASSES} passes"
    )


def _invert_information_matrix(information: np.ndarray) -> np.ndarray | None:
    diagonal = np.diag(information)
    if not (diagonal > 0).all():
        return None
    scale = np.outer(np.sqrt(diagonal), np.sqrt(diagonal))
    if np.linalg.eigvalsh(information / scale)[0] < SINGULAR_BELOW:
        return None
    return np.linalg.inv(information / scale) / scale
