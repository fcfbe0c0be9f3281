"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., ICML 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 64
_STEPS = 2000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_PENALTY = 1e-3
_CALIBRATION_FRACTION = 0.2
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    center: np.ndarray
    scale: np.ndarray
    # The last row of each layer is its bias.
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
        """Train the network and calibrate it on a holdout split. The examples must already be shuffled.

        Labels must be in [0, 1]. With fewer than two distinct labels, return a constant model that predicts
        their smoothed mean.
        """
        input_dim = features.shape[1]
        if len(np.unique(labels)) < 2:
            odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
            return cls(
                np.zeros(input_dim),
                np.ones(input_dim),
                np.zeros((input_dim + 1, 0)),
                np.log([odds]),
            )
        rng = np.random.default_rng(seed)
        network = cls(
            features.mean(axis=0),
            np.maximum(features.std(axis=0), 1e-3),
            rng.normal(0, input_dim**-0.5, (input_dim + 1, _HIDDEN_UNITS)),
            rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS + 1),
        )
        split_idx = int(_CALIBRATION_FRACTION * len(labels))
        network._train(features[split_idx:], labels[split_idx:], rng)
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(features[:split_idx]), labels[:split_idx]
            ),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[1] @ self.output

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = _with_bias((features - self.center) / self.scale)
        return inputs, _with_bias(np.maximum(inputs @ self.hidden, 0))

    def _train(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Update the weights in place to minimize cross-entropy, using Adam with linear learning rate decay to zero."""
        layers = (self.hidden, self.output)
        moments = [np.zeros((2, *weights.shape)) for weights in layers]
        for step in range(1, _STEPS + 1):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            inputs, activations = self._layers(features[batch])
            error = (_sigmoid(activations @ self.output) - labels[batch]) / _BATCH_SIZE
            gradients = (
                inputs.T @ (np.outer(error, self.output) * (activations > 0))[:, :-1],
                activations.T @ error,
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weights, gradient, (first_moment, second_moment) in zip(
                layers, gradients, moments
            ):
                gradient[:-1] += _WEIGHT_PENALTY * weights[:-1]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes negative log-likelihood, or 1 if there are no examples.

    Labels get add-one smoothing to avoid overconfidence on a small, well-separated sample.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _with_bias(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
