"""A two-layer binary classifier, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 2000
_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with standardized inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> MLPClassifier:
        """Train on 80% of the examples and fit the temperature on the held-out 20%."""
        holdout = (
            np.arange(len(labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
        )
        mean = features.mean(axis=0)
        std = features.std(axis=0) + 1e-3
        inputs = (features[~holdout] - mean) / std
        network = cls(mean, std, _train(inputs, labels[~holdout]))
        temperature = fit_temperature(
            network.logits(features[holdout]), labels[holdout]
        )
        return replace(network, temperature=temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return _forward(self.weights, (features - self.centre) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no examples.

    Labels are Laplace-smoothed to avoid overconfidence on small samples.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(inputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Minimize log loss with mini-batch Adam."""
    rng = np.random.default_rng(0)
    n_features = inputs.shape[1]
    weights = (
        rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS),
        np.zeros(1),
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden, logits = _forward(weights, inputs[batch])
        errors = (_sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        hidden_grad = np.outer(errors, weights[2]) * (hidden > 0)
        grads = (
            inputs[batch].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            errors @ hidden,
            errors.sum(),
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            weights, grads, moments, strict=True
        ):
            regularized_grad = grad + _WEIGHT_DECAY * param
            exp_avg += 0.1 * (regularized_grad - exp_avg)
            exp_avg_sq += 0.001 * (regularized_grad**2 - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return weights
