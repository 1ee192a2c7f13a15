"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 2000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.06
_CALIBRATION_FOLDS = 3
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with centred inputs, one ReLU hidden layer and a sigmoid output.

    All features share one `scale`, since per-feature scaling would amplify pure-noise features.
    """

    centre: np.ndarray
    scale: float
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(
            self.layers, (features.astype(np.float64) - self.centre) / self.scale
        )[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, hidden_units: int) -> Network:
    """Fit a network to 0/1 labels and calibrate its temperature on out-of-fold logits.

    If either class is missing, return a constant model that predicts the smoothed positive rate.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    if not num_positive or not num_negative:
        num_features = features.shape[1]
        prior_logit = np.log([(num_positive + 1) / (num_negative + 1)])
        layers = [np.zeros((num_features, 1)), np.zeros(1), np.zeros(1), prior_logit]
        return Network(np.zeros(num_features), 1.0, layers)

    fold_ids = np.empty(len(labels), np.int64)
    fold_ids[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % _CALIBRATION_FOLDS
    )
    out_of_fold_logits = np.zeros(len(labels))
    for holdout in (fold_ids == fold for fold in range(_CALIBRATION_FOLDS)):
        network = _train(features[~holdout], labels[~holdout], hidden_units)
        out_of_fold_logits[holdout] = network.logits(features[holdout])
    temperature = fit_temperature(out_of_fold_logits, labels)
    return replace(_train(features, labels, hidden_units), temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes cross-entropy.

    Targets are smoothed as in Platt scaling, so separable labels don't drive the temperature to zero.
    """
    num_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train(features: np.ndarray, labels: np.ndarray, hidden_units: int) -> Network:
    """Train with mini-batch Adam and a fixed seed. The L2 penalty shrinks as the row count grows."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    centre = features.mean(axis=0)
    scale = max(features.std(axis=0).mean(), 1e-3)
    inputs = (features - centre) / scale
    layers = [
        rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(1),
    ]
    moments = [np.zeros((2, *layer.shape)) for layer in layers]
    for step in range(1, _STEPS + 1):
        batch_idx = rng.integers(len(inputs), size=_BATCH_ROWS)
        learning_rate = _LEARNING_RATE * (1 - step / (_STEPS + 1))
        gradients = _compute_gradients(
            layers, inputs[batch_idx], labels[batch_idx], decay=0.5 / len(inputs)
        )
        for layer, gradient, (first_moment, second_moment) in zip(
            layers, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return Network(centre, scale, layers)


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weights, biases, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ weights + biases, 0)
    return hidden, hidden @ output_weights + output_bias


def _compute_gradients(
    layers: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray, decay: float
) -> list[np.ndarray]:
    weights, _, output_weights, _ = layers
    hidden, logits = _forward(layers, inputs)
    errors = (_sigmoid(logits) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + decay * weights,
        hidden_errors.sum(axis=0),
        hidden.T @ errors + decay * output_weights,
        errors.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
