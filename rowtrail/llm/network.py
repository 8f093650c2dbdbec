"""A two-layer neural network for binary classification, calibrated with temperature scaling.

The calibration follows Guo, Pleiss, Sun and Weinberger, "On calibration of modern neural networks", 2017.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 2000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
# Group lasso penalty on each input's weights, divided by the example count. Suppresses spurious features on small data.
_INPUT_PENALTY = 3.0
# Every nth example is held out from training to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 4, 16, 97)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardized inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.layers(features)[-1] / self.temperature)

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardized inputs, hidden activations and uncalibrated logits."""
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train the network and calibrate it on a held-out split. The examples must already be shuffled.

    With no examples, every predicted probability is 0.5.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    weights = rng.normal(0, 0.1 / np.sqrt(n_features), (n_features, _HIDDEN_UNITS))
    initial_params = (
        weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), *initial_params)

    calibration_mask = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    train_features = features[~calibration_mask]
    network = Network(
        train_features.mean(axis=0), train_features.std(axis=0) + 1e-3, *initial_params
    )
    _train(network, train_features, labels[~calibration_mask], rng)
    logits = network.layers(features[calibration_mask])[-1]
    return replace(
        network, temperature=fit_temperature(logits, labels[calibration_mask])
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss. Platt's label smoothing limits overconfidence on small samples."""
    if not len(labels):
        return 1.0
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimize log loss with Adam, decaying the learning rate linearly to zero. Updates the network in place."""
    params = (
        network.hidden_weights,
        network.hidden_biases,
        network.output_weights,
        network.output_bias,
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        inputs, hidden, logits = network.layers(features[batch_indices])
        error = (_logistic(logits) - labels[batch_indices]) / _BATCH_SIZE
        hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
        penalty_gradient = network.hidden_weights / (
            np.linalg.norm(network.hidden_weights, axis=1, keepdims=True) + 1e-6
        )
        weight_gradient = (
            inputs.T @ hidden_error + _INPUT_PENALTY / len(labels) * penalty_gradient
        )
        gradients = (
            weight_gradient,
            hidden_error.sum(axis=0),
            hidden.T @ error,
            error.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, first_moment, second_moment, gradient in zip(
            params, first_moments, second_moments, gradients, strict=True
        ):
            gradient = gradient + _WEIGHT_DECAY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
