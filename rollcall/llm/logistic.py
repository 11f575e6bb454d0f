"""L2-regularised logistic regression on a sparse feature matrix of bounded size."""

from typing import NamedTuple

import numpy as np

from rollcall.llm.arrays import sigmoid

_TOLERANCE = 1e-9
_ENTRIES_PER_BATCH = 1 << 18
# Keeps the intercept finite when only one class occurs.
_INTERCEPT_PENALTY = 0.01


class SparseRows(NamedTuple):
    """A COO sparse matrix: example ``row[i]`` has ``value[i]`` for feature ``column[i]``."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


def fit_logistic(
    features: SparseRows,
    n_features: int,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the ``n_features`` weights and intercept that minimise L2-penalised cross-entropy.

    ``targets`` are probabilities, and ``sample_weights`` is the number of rows each example
    represents. Takes Newton steps, solved by conjugate gradients, until the loss converges.
    """
    is_active = np.zeros(n_features, bool)
    is_active[features.column] = True
    row_idx = features.row
    col_idx = (np.cumsum(is_active, dtype=np.int32) - 1)[features.column]
    l2_penalties = np.append(np.full(is_active.sum(), penalty), _INTERCEPT_PENALTY)

    def sparse_matvec(
        vector: np.ndarray, input_idx: np.ndarray, output_idx: np.ndarray, size: int
    ) -> np.ndarray:
        result = np.zeros(size)
        for start in range(0, len(input_idx), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            result += np.bincount(
                output_idx[batch],
                features.value[batch] * vector[input_idx[batch]],
                size,
            )
        return result

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return sparse_matvec(weights, col_idx, row_idx, len(targets)) + weights[-1]

    def transpose_matvec(residuals: np.ndarray) -> np.ndarray:
        return np.append(
            sparse_matvec(residuals, row_idx, col_idx, len(l2_penalties) - 1),
            residuals.sum(),
        )

    def compute_loss(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalties @ weights**2 / 2
        )

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(compute_logits(weights))
        curvature = sample_weights * probs * (1 - probs)
        residual = direction = (
            transpose_matvec(sample_weights * (targets - probs))
            - l2_penalties * weights
        )
        step = np.zeros_like(weights)
        residual_norm_sq = residual @ residual
        cg_tolerance = residual_norm_sq / 1000
        while residual_norm_sq > cg_tolerance:
            hessian_product = (
                transpose_matvec(curvature * compute_logits(direction))
                + l2_penalties * direction
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual @ residual) / residual_norm_sq * direction
            residual_norm_sq = residual @ residual
        return step

    params = np.zeros(len(l2_penalties))
    while True:
        prev_loss, step = compute_loss(params), compute_newton_step(params)
        while (new_loss := compute_loss(params + step)) > prev_loss:
            step /= 2
        params += step
        if not prev_loss - new_loss > _TOLERANCE * prev_loss:
            break
    weights = np.zeros(n_features)
    weights[is_active] = params[:-1]
    return weights, float(params[-1])
