"""Cumulative-link (proportional odds) regression on sparse features.

P(grade > g) = sigmoid(features . weights - thresholds[g]), with one weight vector shared by all ordered thresholds.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 5000
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-7
_WEAK_PENALTY = 0.1


@dataclass(frozen=True)
class SparseMatrix:
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def compute_exceedance_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(grade > g) for each score and each threshold index g."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    features: SparseMatrix, grades: np.ndarray, prior: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by penalised maximum likelihood. Every grade 0, 1, ... must be present.

    The ridge ``penalty`` shrinks the weights towards a fitted multiple of ``prior`` instead of towards zero,
    so rare features borrow strength from the others.
    """
    n_features = features.shape[1]
    n_thresholds = int(grades.max())
    prior = prior / max(1e-9, np.sqrt(np.mean(features.times(prior) ** 2)))
    # Weakly regularise the prior scale and the thresholds too, to keep them finite on separable data.
    penalties = np.concatenate(
        [np.full(n_features, penalty), np.full(1 + n_thresholds, _WEAK_PENALTY)]
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets, prior_scale, first_threshold, log_gaps = np.split(
            params, np.arange(3) + n_features
        )
        gaps = np.exp(log_gaps)
        return prior_scale * prior + offsets, np.cumsum([*first_threshold, *gaps]), gaps

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack_params(params)
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        scores = features.times(weights)
        logit_below = cutpoints[grades] - scores
        logit_above = scores - cutpoints[grades + 1]
        interior_counts = np.bincount(grades)[1:-1]
        # P(grade) = sigmoid(-logit_below) * sigmoid(-logit_above) * (1 - exp(-gap)) is numerically stable in the tails.
        loss = np.sum(
            np.logaddexp(0, logit_below) + np.logaddexp(0, logit_above)
        ) - interior_counts @ np.log(-np.expm1(-gaps))

        grad_weights = features.transposed_times(
            _sigmoid(logit_above) - _sigmoid(logit_below)
        )
        grad_thresholds = (
            np.bincount(grades, _sigmoid(logit_below))[1:]
            - np.bincount(grades, _sigmoid(logit_above))[:-1]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1]
        grad_log_gaps = gaps * (
            grad_increments[1:] + interior_counts * np.exp(-gaps) / np.expm1(-gaps)
        )
        gradient = np.concatenate(
            [grad_weights, [grad_weights @ prior, grad_increments[0]], grad_log_gaps]
        )
        return loss + penalties @ params**2 / 2, gradient + penalties * params

    return unpack_params(_minimize(loss_and_gradient, np.zeros(len(penalties))))[:2]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )

        step = step / max(1, np.abs(step).max())
        while (trial := objective(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step + 1e-12 * loss:
            step = step / 2
        if loss - trial[0] <= _TOLERANCE * loss:
            return params + step
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    raise ArithmeticError(
        f"The ordinal regression did not converge in {_MAX_ITERATIONS} steps"
    )
