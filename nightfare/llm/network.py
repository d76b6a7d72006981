"""A two-layer binary classifier calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 1e-4
_CALIBRATION_SHARE = 0.2
_TEMPERATURES = np.geomspace(0.1, 10, 201)
_FEATURE_LIMIT = 8


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with standardized inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.centre) / self.spread).clip(
            -_FEATURE_LIMIT, _FEATURE_LIMIT
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, self.inputs(features))[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, steps: int, seed: int
) -> MLPClassifier:
    """Train on 80% of the rows and fit the temperature on the held-out 20%.

    Labels must be in [0, 1]. With empty input, the model always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, hidden_units))
    weights = (
        hidden_weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    )
    if not len(labels):
        return MLPClassifier(np.zeros(n_features), np.ones(n_features), weights)

    shuffled_rows = rng.permutation(len(labels))
    holdout_rows, train_rows = np.split(
        shuffled_rows, [int(len(labels) * _CALIBRATION_SHARE)]
    )
    model = MLPClassifier(
        features[train_rows].mean(axis=0),
        features[train_rows].std(axis=0) + 1e-3,
        weights,
    )
    batches = train_rows[rng.integers(len(train_rows), size=(steps, _BATCH_ROWS))]
    _optimize_with_adam(weights, model.inputs(features), labels, batches)
    temperature = fit_temperature(
        model.logits(features[holdout_rows]), labels[holdout_rows]
    )
    return replace(model, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 for empty input.

    Add-one label smoothing prevents overconfidence when the sample has no misclassifications.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _forward(weights: tuple, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _optimize_with_adam(
    weights: tuple, inputs: np.ndarray, labels: np.ndarray, batches: np.ndarray
) -> None:
    """Minimize log loss in place using Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, rows in enumerate(batches, start=1):
        hidden, logits = _forward(weights, inputs[rows])
        logit_grad = (_sigmoid(logits) - labels[rows]) / len(rows)
        hidden_grad = np.outer(logit_grad, weights[2]) * (hidden > 0)
        loss_grads = (
            inputs[rows].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            logit_grad @ hidden,
            logit_grad.sum(),
        )
        learning_rate = _LEARNING_RATE * (1 - step / (len(batches) + 1))
        learning_rate *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for param, loss_grad, first_moment, second_moment in zip(
            weights, loss_grads, first_moments, second_moments
        ):
            grad = loss_grad + _WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
