"""A two-layer neural network for binary classification, with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 1000
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.001

# Every Nth example of each class is held out of training to calibrate the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one hidden ReLU layer and one output."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward((features - self.centre) / self.spread, self.weights)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    column_weights: np.ndarray | float = 1,
    seed: int = 0,
) -> Network:
    """Train and calibrate a network using a stratified 80/20 split.

    Each feature is scaled to the standard deviation given by ``column_weights``.
    """
    holdout_mask = np.zeros(len(labels), bool)
    for label in (0, 1):
        class_indices = np.flatnonzero(labels == label)
        holdout_mask[class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = (
            True
        )
    x_train = features[~holdout_mask].astype(np.float64)
    mean = x_train.mean(axis=0)
    scale = x_train.std(axis=0).clip(min=1e-3) / column_weights
    network = Network(
        mean, scale, _train((x_train - mean) / scale, labels[~holdout_mask], seed)
    )
    if not holdout_mask.any():
        return network
    temperature = fit_temperature(
        network.logits(features[holdout_mask]), labels[holdout_mask]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss by grid search.

    Uses Platt's smoothed targets instead of 0 and 1 to avoid overconfidence on small samples.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _train(
    features: np.ndarray, labels: np.ndarray, seed: int
) -> tuple[np.ndarray, ...]:
    """Minimise log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    weights = (
        rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS),
        np.zeros(1),
    )
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden, logits = _forward(features[batch], weights)
        d_logits = (_sigmoid(logits) - labels[batch]) / _BATCH_ROWS
        d_hidden = np.outer(d_logits, weights[2]) * (hidden > 0)
        grads = (
            features[batch].T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, (first_moment, second_moment) in zip(weights, grads, moments):
            grad = grad + _WEIGHT_DECAY * weight
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _forward(
    features: np.ndarray, weights: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(features @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
