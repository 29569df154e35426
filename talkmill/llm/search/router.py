"""A small classifier that predicts which partitions contain a vector's neighbours.

The model is a softmax regression. A hidden layer would overfit to noisy edges in the sample's graph
and need more probes for the same recall.
"""

from dataclasses import dataclass

import numpy as np

_BATCH, _STEPS_PER_EPOCH, _RATE = 512, 32, 0.002


@dataclass(frozen=True)
class Router:
    """Linear classifier over normalised vectors plus a bias; one `weights` column per partition."""

    weights: np.ndarray

    @property
    def width(self) -> int:
        return len(self.weights) - 1

    @property
    def partitions(self) -> int:
        return self.weights.shape[1]

    def logits(self, points: np.ndarray) -> np.ndarray:
        """Return one row of partition logits per point; higher means more probable."""
        return _prepare_inputs(points) @ self.weights


def train_router(
    points: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
    tolerance: float = 0.01,
) -> Router:
    """Fit the soft `targets` with Adam until the epoch loss improves by less than `tolerance`.

    Each partition's weights are initialised to the mean direction of its points.
    """
    inputs = _prepare_inputs(points)
    weights = np.pad(_normalise_vectors(targets.T @ inputs[:, :-1]).T, ((0, 1), (0, 0)))
    first_moment, second_moment = np.zeros((2, *weights.shape), np.float32)
    steps, loss, improvement = 0, np.inf, np.inf
    while targets.shape[1] > 1 and improvement >= tolerance:
        losses = []
        for batch in rng.integers(len(inputs), size=(_STEPS_PER_EPOCH, _BATCH)):
            batch_loss, gradient = _loss_and_gradient(
                weights, inputs[batch], targets[batch]
            )
            losses.append(batch_loss)
            steps += 1
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**steps)) + 1e-8
            weights -= _RATE * first_moment / (1 - 0.9**steps) / denominator
        improvement = loss - np.mean(losses)
        loss = np.mean(losses)
    return Router(weights)


def _loss_and_gradient(weights, inputs, targets) -> tuple[float, np.ndarray]:
    logits = inputs @ weights
    logits -= logits.max(axis=1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
    loss = -(targets * logits).sum()
    gradient = inputs.T @ (np.exp(logits) - targets)
    return loss / len(inputs), gradient / len(inputs)


def _prepare_inputs(points: np.ndarray) -> np.ndarray:
    """Scale each vector to unit root mean square and append a bias column of ones."""
    scaled = _normalise_vectors(points) * points.shape[1] ** 0.5
    return np.pad(scaled, ((0, 0), (0, 1)), constant_values=1)


def _normalise_vectors(points: np.ndarray) -> np.ndarray:
    max_abs = np.abs(points).max(axis=1, keepdims=True, initial=0)
    scaled = (points / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
