"""Logistic regression on a small sparse matrix."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

_TOLERANCE = 1e-7
_CELLS_PER_BLOCK = 2**17


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry.

    Derived matrices preserve the dtypes, and products upcast only one block of entries at a time.
    """

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        product = np.zeros(self.shape[0])
        for start in range(0, len(self.values), _CELLS_PER_BLOCK):
            block = slice(start, start + _CELLS_PER_BLOCK)
            terms = self.values[block] * vector.take(self.columns[block])
            product += np.bincount(self.rows[block], terms, len(product))
        return product

    def transposed(self) -> Self:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def only(self, row_mask: np.ndarray, column_mask: np.ndarray) -> Self:
        """Select the rows in `row_mask` and zero out the columns not in `column_mask`."""
        entry_mask = row_mask[self.rows] & column_mask[self.columns]
        row_indices = (np.cumsum(row_mask, dtype=self.rows.dtype) - 1)[
            self.rows[entry_mask]
        ]
        shape = (int(row_mask.sum()), self.shape[1])
        return SparseMatrix(
            row_indices, self.columns[entry_mask], self.values[entry_mask], shape
        )

    def with_column(self, values: np.ndarray) -> Self:
        num_rows, num_cols = self.shape
        return SparseMatrix(
            np.append(self.rows, np.arange(num_rows, dtype=self.rows.dtype)),
            np.append(self.columns, np.full(num_rows, num_cols, self.columns.dtype)),
            np.append(self.values, values.astype(self.values.dtype)),
            (num_rows, num_cols + 1),
        )


class LogisticModel(NamedTuple):
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, features: SparseMatrix, labels: np.ndarray, penalty: float) -> Self:
        """Minimise the log loss with an L2 `penalty`, taking Newton steps until convergence.

        The intercept is regularised towards the log-odds of the smoothed positive rate, so that a
        single-class or empty sample still has a solution.
        """
        prior_logit = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        matrix = features.with_column(np.ones(len(labels)))
        transposed = matrix.transposed()

        def compute_loss(weights: np.ndarray) -> float:
            logits = prior_logit + matrix.times(weights)
            return (
                np.logaddexp(0, logits) - labels * logits
            ).sum() + penalty * weights @ weights / 2

        def compute_newton_step(weights: np.ndarray) -> np.ndarray:
            probs = _sigmoid(prior_logit + matrix.times(weights))
            variances = probs * (1 - probs)
            return _solve_conjugate_gradient(
                lambda v: transposed.times(variances * matrix.times(v)) + penalty * v,
                transposed.times(labels - probs) - penalty * weights,
            )

        weights = np.zeros(matrix.shape[1])
        while True:
            prev_loss = compute_loss(weights)
            step = compute_newton_step(weights)
            while (new_loss := compute_loss(weights + step)) > prev_loss:
                step /= 2
            weights += step
            if prev_loss - new_loss <= _TOLERANCE * prev_loss:
                return cls(weights[:-1], prior_logit + weights[-1])

    def predict(self, features: SparseMatrix) -> np.ndarray:
        return _sigmoid(features.times(self.weights) + self.intercept)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system to a relative residual of 0.1, which is enough for a Newton step."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (squared_residual := residual @ residual) > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step_size = squared_residual / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_residual * direction
    return solution
