"""A convolutional classifier for fixed-length byte windows (Kim 2014; Zhang et al. 2015).

Convolutions of several widths over one-hot encoded bytes are followed by global max pooling and a
softmax layer. With one-hot input, a convolution reduces to a sum of table lookups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ADAM_BETAS = (0.9, 0.999)


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    window: int = 96
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 600
    batch_windows: int = 96
    learning_rate: float = 0.02
    seed: int = 42


DEFAULT_NETWORK_SETTINGS = NetworkSettings()


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. ``kernels`` has one array per width, indexed by (offset, byte, filter)."""

    kernels: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one feature map per kernel width, indexed by (position, window, filter)."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        for kernel in self.kernels:
            output_length = len(columns) - len(kernel) + 1
            feature_map = kernel[0].take(columns[:output_length], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    columns[offset : offset + output_length], axis=0
                )
            yield feature_map

    def _classify(
        self, feature_maps: Iterator[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logits = pooled @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each byte window."""
        return self._classify(self._responses(windows))[1]

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters, in the same order as ``gradients``."""
        return [*self.kernels, self.weights, self.bias]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients. Only each filter's argmax position contributes."""
        feature_maps = list(self._responses(windows))
        pooled, logit_grad = self._classify(iter(feature_maps))
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grad @ self.weights.T) * (pooled > 0), len(self.kernels)
        )
        kernel_grads = []
        for kernel, feature_map, pooled_grad in zip(
            self.kernels, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            kernel_grad = np.zeros(kernel.shape)
            for offset, offset_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(offset_grad.shape[1])),
                    pooled_grad,
                )
            kernel_grads.append(kernel_grad)
        return [*kernel_grads, pooled.T @ logit_grad, logit_grad.sum(axis=0)]


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    settings: NetworkSettings = DEFAULT_NETWORK_SETTINGS,
) -> ByteNetwork:
    """Train a network on windows labelled 0, 1, ... using Adam with linear learning rate decay."""
    rng = np.random.default_rng(settings.seed)
    shapes = [(width, 256, settings.filters_per_width) for width in settings.widths]
    num_classes = labels.max() + 1
    network = ByteNetwork(
        [rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes],
        rng.normal(0, 0.1, (len(shapes) * settings.filters_per_width, num_classes)),
        np.zeros(num_classes),
    )
    moments = [np.zeros((2, *param.shape)) for param in network.parameters()]
    beta1, beta2 = _ADAM_BETAS
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(windows), size=settings.batch_windows)
        # Truncate and zero-pad about half of the windows to simulate short texts.
        lengths = rng.integers(
            settings.window // 8, 2 * settings.window, (len(batch_indices), 1)
        )
        masked_windows = windows[batch_indices] * (np.arange(settings.window) < lengths)
        grads = network.gradients(masked_windows, labels[batch_indices])
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        for param, grad, (m, v) in zip(network.parameters(), grads, moments):
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - beta1**step)
                / (np.sqrt(v / (1 - beta2**step)) + 1e-8)
            )
    return network
