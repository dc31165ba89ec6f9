"""A two-layer neural network for binary classification, calibrated by temperature scaling on held-out data."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_SIZE = 128
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.001
# Hold out every nth example to fit the temperature.
CALIBRATION_EVERY = 5
TEMPERATURES = np.geomspace(0.25, 16, 121)
# Clip standardised features to this magnitude so that a single outlier can't dominate the score.
_FEATURE_RANGE = 6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on small, separable samples.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    targets = np.where(
        labels > 0, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    scaled = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
        """Train on shuffled examples. With no examples, the model always predicts a probability of 0.5."""
        rng = np.random.default_rng(seed)
        n_samples, n_features = features.shape
        std = features.std(axis=0) if n_samples else np.ones(n_features)
        network = cls(
            features.mean(axis=0) if n_samples else np.zeros(n_features),
            np.where(std > 1e-9, std, 1),
            rng.standard_normal((n_features, HIDDEN_UNITS)) / np.sqrt(n_features),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        if not n_samples:
            return network
        is_holdout = np.arange(n_samples) % CALIBRATION_EVERY == CALIBRATION_EVERY - 1
        network._descend(
            network._standardized(features[~is_holdout]), labels[~is_holdout], rng
        )
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(features[is_holdout]), labels[is_holdout]
            ),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            self._hidden(self._standardized(features)) @ self.output_weights
            + self.output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)

    def _standardized(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.mean) / self.scale, -_FEATURE_RANGE, _FEATURE_RANGE
        )

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def _descend(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise log loss with Adam, decaying the learning rate linearly to 0."""
        weights = [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]
        first_moments = [np.zeros_like(w) for w in weights]
        second_moments = [np.zeros_like(w) for w in weights]
        for step in range(1, TRAINING_STEPS + 1):
            batch = rng.integers(len(labels), size=BATCH_SIZE)
            hidden = self._hidden(inputs[batch])
            error = (
                sigmoid(hidden @ self.output_weights + self.output_bias) - labels[batch]
            ) / BATCH_SIZE
            hidden_error = np.outer(error, self.output_weights) * (hidden > 0)
            gradients = [
                inputs[batch].T @ hidden_error,
                hidden_error.sum(axis=0),
                error @ hidden,
                error.sum(),
            ]
            step_size = (
                LEARNING_RATE
                * (1 - step / TRAINING_STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weight, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments, strict=True
            ):
                gradient = gradient + WEIGHT_DECAY * weight
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)
