"""Sparse multinomial logistic regression with probability calibration.

Training uses FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches"), and
calibration uses temperature scaling (Guo et al., "On calibration of modern neural networks").
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from trendweir.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    unique_inverse,
    segment_sums,
)

# The column indices and values of one sparse row.
Example = tuple[np.ndarray, np.ndarray]


class CsrMatrix(NamedTuple):
    """A compressed sparse row (CSR) matrix: column indices, values and row offsets."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stacked(cls, rows: Sequence[Example]) -> Self:
        """Stack one or more sparse rows into a matrix."""
        columns, values = zip(*rows, strict=True)
        offsets = lengths_to_offsets(np.array([len(row) for row in columns]))
        return cls(np.concatenate(columns), np.concatenate(values), offsets)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each class's weight vector."""
        products = (
            segment_sums(w[self.columns] * self.values, self.offsets) for w in weights
        )
        return np.column_stack(list(products)).astype(np.float64)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-weight learning rates and an elastic-net penalty."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    batch_rows: int = 32

    def fit(
        self,
        examples: Sequence[Example],
        labels: np.ndarray,
        shape: tuple[int, int],
        seed: int = 0,
    ) -> np.ndarray:
        """Fit a class-by-feature weight matrix. The L1 penalty leaves most weights exactly zero."""
        gradient_sums = np.zeros(shape)
        squared_sums = np.zeros(shape)
        rng = np.random.default_rng(seed)
        for _ in range(self.epochs):
            shuffled = rng.permutation(len(labels))
            for start in range(0, len(labels), self.batch_rows):
                rows = shuffled[start : start + self.batch_rows]
                batch = CsrMatrix.stacked([examples[row] for row in rows])
                active, inverse = unique_inverse(batch.columns)
                prev_squared_sums = squared_sums[:, active]
                weights = self._leader(gradient_sums[:, active], prev_squared_sums)

                errors = softmax(batch._replace(columns=inverse).logits(weights))
                errors[np.arange(len(rows)), labels[rows]] -= 1
                terms = errors[parent_indices(batch.offsets)].T * batch.values
                gradient = np.stack(
                    [np.bincount(inverse, term, len(active)) for term in terms]
                )
                squared_sums[:, active] = new_squared_sums = (
                    prev_squared_sums + gradient**2
                )
                sigma = (
                    np.sqrt(new_squared_sums) - np.sqrt(prev_squared_sums)
                ) / self.alpha
                gradient_sums[:, active] += gradient - sigma * weights
        return self._leader(gradient_sums, squared_sums).astype(np.float32)

    def _leader(
        self, gradient_sums: np.ndarray, squared_sums: np.ndarray
    ) -> np.ndarray:
        thresholded = np.sign(gradient_sums) * np.maximum(
            np.abs(gradient_sums) - self.l1, 0
        )
        return -thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss on held-out logits.

    A standard normal prior on the log temperature keeps the temperature near 1 when there are few
    examples, and away from zero when all of them are classified correctly.
    """
    one_hot = np.eye(logits.shape[1])[labels]
    low, high = 1e-2, 1e2
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = (
            (softmax(logits / mid) - one_hot) * logits
        ).sum() / mid > np.log(mid)
        low, high = (mid, high) if is_overconfident else (low, mid)
    return mid
