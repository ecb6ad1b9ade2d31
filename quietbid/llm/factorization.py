"""A second-order factorization machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from quietbid.llm.batches import concat_ranges

_FEWEST_STEPS = 400
_FEWEST_PASSES = 3
_STEP_SIZE = 0.1
_FEATURES_PER_STEP = 50_000
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


class SparseFeatureMatrix:
    """A sparse matrix with L2-normalized rows. Row ``i`` has the next ``sizes[i]`` of ``features``, equally weighted.

    Features flagged in ``separate_norm_mask`` are normalized separately so that they do not dilute the others.
    """

    def __init__(
        self,
        features: np.ndarray,
        sizes: np.ndarray,
        separate_norm_mask: np.ndarray | None = None,
    ) -> None:
        self.features = features.astype(np.intp)
        self.sizes = sizes
        self.rows = np.repeat(np.arange(len(sizes)), sizes)
        norm_groups = (
            self.rows
            if separate_norm_mask is None
            else 2 * self.rows + separate_norm_mask[self.features]
        )
        self.values = 1 / np.sqrt(np.bincount(norm_groups)[norm_groups])

    def times(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Compute the matrix-vector product with ``weights``, raising each matrix entry to ``power`` first."""
        return np.bincount(
            self.rows, weights[self.features] * self.values**power, len(self.sizes)
        )

    def back(self, errors: np.ndarray, n_features: int, power: int = 1) -> np.ndarray:
        """Like :meth:`times`, but multiply the transposed matrix by ``errors``."""
        return np.bincount(
            self.features, errors[self.rows] * self.values**power, n_features
        )


class FactorizationMachine(NamedTuple):
    """Each feature has a linear weight and a column of ``factors``. Pairwise interactions are dot products of columns."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, matrix: SparseFeatureMatrix) -> np.ndarray:
        interactions = sum(
            matrix.times(factor) ** 2 for factor in self.factors
        ) - matrix.times((self.factors**2).sum(axis=0), 2)
        return 0.5 + 0.5 * np.tanh(
            (self.bias + matrix.times(self.weights) + interactions / 2) / 2
        )

    def gradients(
        self, matrix: SparseFeatureMatrix, errors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_features = len(self.weights)
        factor_gradients = -self.factors * matrix.back(errors, n_features, 2)
        for gradient, factor in zip(factor_gradients, self.factors, strict=True):
            gradient += matrix.back(errors * matrix.times(factor), n_features)
        return (
            errors.sum(keepdims=True),
            matrix.back(errors, n_features),
            factor_gradients,
        )


class TrainingExamples(NamedTuple):
    """Rows in :class:`SparseFeatureMatrix` layout. Row ``i`` aggregates ``counts[i]`` examples, ``positives[i]`` with label 1."""

    features: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    positives: np.ndarray

    def every(self, stride: int, offset: int) -> TrainingExamples:
        starts = (np.cumsum(self.sizes) - self.sizes)[offset::stride]
        sizes = self.sizes[offset::stride]
        return TrainingExamples(
            self.features[concat_ranges(starts, sizes)],
            *(column[offset::stride] for column in self[1:]),
        )


def fit_factorization_machine(
    examples: TrainingExamples,
    prior_weights: np.ndarray,
    rank: int,
    penalty: float,
    separate_norm_mask: np.ndarray | None = None,
) -> FactorizationMachine:
    """Minimize log loss with mini-batch Adam. The L2 ``penalty`` shrinks weights to ``prior_weights`` and factors to zero."""
    n_batches = math.ceil((len(examples.features) + 1) / _FEATURES_PER_STEP)
    n_steps = max(_FEWEST_STEPS, _FEWEST_PASSES * n_batches)
    prior = FactorizationMachine(
        np.zeros(1), prior_weights, np.zeros((rank, len(prior_weights)))
    )
    factors = np.random.default_rng(0).normal(scale=0.1, size=prior.factors.shape)
    model = FactorizationMachine(np.zeros(1), prior_weights.copy(), factors)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = examples.every(n_batches, step % n_batches)
        matrix = SparseFeatureMatrix(batch.features, batch.sizes, separate_norm_mask)
        gradients = model.gradients(
            matrix,
            n_batches * (batch.counts * model.probabilities(matrix) - batch.positives),
        )
        step_size = _STEP_SIZE * min(1, 2 - 2 * step / n_steps) / (1 - _MOMENTUM**step)
        for param, prior_param, loss_gradient, first_moment, second_moment in zip(
            model, prior, gradients, first_moments, second_moments, strict=True
        ):
            gradient = loss_gradient + penalty * (param - prior_param)
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
            param -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + 1e-8)
            )
    return model
