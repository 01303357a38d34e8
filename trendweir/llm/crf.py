"""A binary linear-chain conditional random field (CRF) trained on sequence-level labels.

The unnormalised weight of a labelling is `exp(sum of the logits of positive items + coupling *
number of adjacent pairs with equal labels)`. Sequences are batched as ragged arrays.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from trendweir.llm.arrays import segment_sums


class Marginals(NamedTuple):
    """Per-item positive-label probabilities and the expected count of same-label adjacent pairs."""

    good: np.ndarray
    agreements: float


def forward_backward(
    logits: np.ndarray, coupling: float, offsets: np.ndarray
) -> Marginals:
    """Compute exact marginals for each sequence from per-item logits of the positive label."""
    if len(logits) == 0:
        return Marginals(np.zeros(0), 0.0)
    has_prev = np.ones(len(logits) + 1, dtype=bool)
    has_prev[offsets] = False
    has_prev = has_prev[:-1]
    unary = 0.5 + 0.5 * np.tanh(np.clip(logits, -30, 30) / 2)
    pairwise = np.where(has_prev, np.exp(coupling), 1.0)
    # potentials[a, b, i] weights label b at item i after label a. A sequence start ignores a.
    potentials = np.array(
        [[pairwise * (1 - unary), unary], [1 - unary, pairwise * unary]]
    )

    forward = _prefix_products(potentials)[0]
    backward = _prefix_products(potentials.transpose(1, 0, 2)[:, :, ::-1]).sum(axis=0)[
        :, ::-1
    ]
    prev_forward = np.roll(forward, 1, axis=1)
    next_backward = np.roll(backward, -1, axis=1)
    next_backward[:, -1] = 1
    pair_probs = prev_forward[:, None] * potentials * next_backward[None, :]
    pair_probs /= pair_probs.sum(axis=(0, 1))
    return Marginals(
        pair_probs[:, 1].sum(axis=0), float(np.trace(pair_probs)[has_prev].sum())
    )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the prefix products of 2x2 matrices, up to scale, in O(log n) vectorised steps."""

    def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        return product / product.sum(axis=(0, 1))

    count = matrices.shape[2]
    products = matrices.copy()
    if count > 1:
        paired = _prefix_products(
            multiply(matrices[:, :, : count - 1 : 2], matrices[:, :, 1::2])
        )
        products[:, :, 1::2] = paired
        products[:, :, 2::2] = multiply(
            paired[:, :, : (count - 1) // 2], matrices[:, :, 2::2]
        )
    return products


@dataclass(frozen=True)
class LinearChainCrf:
    """A linear-chain CRF whose per-item logits are `features @ weights + bias`."""

    weights: np.ndarray
    bias: float = 0.0
    coupling: float = 0.0

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's positive-label probability, conditioned on its whole sequence."""
        logits = (features * self.weights).sum(axis=1) + self.bias
        return forward_backward(logits, self.coupling, offsets).good

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        item_weights: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        l2: float = 3.0,
        num_steps: int = 120,
    ) -> Self:
        """Fit each sequence's weighted mean marginal to its label, minimising log loss with Adam.

        Item-level labels are not needed, so a negative sequence may contain positive items. The
        gradient is a finite difference of the marginals, with the logits perturbed along the loss
        gradient (Domke, "Implicit differentiation by perturbation").
        """
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.05)
        design = np.column_stack([(features - mean) / std, np.ones(len(features))])
        lengths, epsilon = np.diff(offsets), 1e-4

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            logits = design @ parameters[:-1]
            coupling = parameters[-1]
            base = forward_backward(logits, coupling, offsets)
            # Assume 1% label noise, which bounds each label's contribution to the gradient.
            score = 0.01 + 0.98 * segment_sums(base.good * item_weights, offsets)
            loss_grad = (
                np.repeat((score - labels) / (score * (1 - score)), lengths)
                * item_weights
            )
            perturbed = forward_backward(
                logits + epsilon * loss_grad, coupling, offsets
            )
            deltas = (
                perturbed.good - base.good
            ) @ design, perturbed.agreements - base.agreements
            return np.append(*deltas) / epsilon + l2 * parameters

        parameters, moment1, moment2 = np.zeros((3, design.shape[1] + 1))
        for step in range(1, num_steps + 1):
            grad = compute_gradient(parameters)
            moment1 = 0.9 * moment1 + 0.1 * grad
            moment2 = 0.99 * moment2 + 0.01 * grad**2
            direction = (
                moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
            )
            parameters = parameters - 0.1 * (1 - step / (num_steps + 1)) * direction

        weights = parameters[:-2] / std
        return cls(
            weights, float(parameters[-2] - mean @ weights), float(parameters[-1])
        )
