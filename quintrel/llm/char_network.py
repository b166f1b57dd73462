"""A small character-level CNN that scores a text span in context.

A frame is a fixed-length array of character codes, each with a flag for whether it is inside the span. The network
applies an embedding, a convolution with ReLU, and global max and mean pooling, then outputs a single logit.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quintrel.llm.calibration import sigmoid

CONTEXT_CHARS = 24
SPAN_CHARS = 48
FRAME_CHARS = SPAN_CHARS + 2 * CONTEXT_CHARS

_IN_SPAN_FLAG = 128
_EMBEDDING, _KERNEL, _FILTERS = 12, 5, 32
_FRAMES_PER_BATCH = 512


def extract_frames(text: str, start: int, end: int) -> np.ndarray:
    """Extract one frame per `SPAN_CHARS` characters of a span, each with context on both sides."""
    context_start = max(start - CONTEXT_CHARS, 0)
    codes = np.frombuffer(
        text[context_start : end + CONTEXT_CHARS].encode("utf-32-le"), np.uint32
    )
    codes = np.minimum(codes, _IN_SPAN_FLAG - 1).astype(np.uint8)
    codes[start - context_start : end - context_start] += _IN_SPAN_FLAG
    padded = np.concatenate(
        [
            np.zeros(context_start + CONTEXT_CHARS - start, np.uint8),
            codes,
            np.zeros(FRAME_CHARS, np.uint8),
        ]
    )
    # Align the last frame with the end of the span so that no frame contains only a short remainder.
    offsets = np.minimum(
        np.arange(0, end - start, SPAN_CHARS), max(end - start - SPAN_CHARS, 0)
    )
    return padded[offsets[:, None] + np.arange(FRAME_CHARS)]


@dataclass(frozen=True)
class CharNetwork:
    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls,
        codes: np.ndarray,
        labels: np.ndarray,
        steps: int = 400,
        batch_size: int = 64,
        lr: float = 0.01,
        seed: int = 0,
    ) -> "CharNetwork":
        """Minimise log loss on labelled frames using Adam, with a learning rate that decays linearly to zero."""
        rng = np.random.default_rng(seed)
        shapes = (
            (2 * _IN_SPAN_FLAG, _EMBEDDING),
            (_EMBEDDING * _KERNEL, _FILTERS),
            _FILTERS,
            2 * _FILTERS,
            1,
        )
        weights = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
        network = cls(*weights)
        moments = [np.zeros((2, *weight.shape)) for weight in weights]
        for step in range(1, steps + 1 if len(codes) else 0):
            batch_indices = rng.integers(len(codes), size=batch_size)
            gradients = network.gradients(codes[batch_indices], labels[batch_indices])
            for weight, gradient, (first_moment, second_moment) in zip(
                weights, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                direction = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
                weight -= lr * (1 - step / (steps + 1)) * direction
        return network

    def logits(self, codes: np.ndarray) -> np.ndarray:
        batches = np.split(
            codes, range(_FRAMES_PER_BATCH, len(codes), _FRAMES_PER_BATCH)
        )
        return np.concatenate([self._forward(batch)[-1] for batch in batches])

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each parameter, in field order."""
        windows, activations, pooled, logits = self._forward(codes)
        grad_logits = ((sigmoid(logits) - labels) / len(codes)).astype(logits.dtype)
        grad_max, grad_mean = np.split(
            grad_logits[:, None, None] * self.output, 2, axis=2
        )
        max_mask = (
            np.arange(activations.shape[1])[:, None]
            == activations.argmax(axis=1)[:, None, :]
        )
        grad_conv = (max_mask * grad_max + grad_mean / activations.shape[1]) * (
            activations > 0
        )

        grad_windows = (grad_conv @ self.kernel.T).reshape(
            len(codes), -1, _EMBEDDING, _KERNEL
        )
        grad_chars = np.zeros((*codes.shape, _EMBEDDING))
        for offset in range(_KERNEL):
            grad_chars[:, offset : offset + activations.shape[1]] += grad_windows[
                ..., offset
            ]
        grad_embedding = [
            np.bincount(codes.ravel(), grad, 2 * _IN_SPAN_FLAG)
            for grad in grad_chars.reshape(-1, _EMBEDDING).T
        ]
        return [
            np.column_stack(grad_embedding),
            np.tensordot(windows, grad_conv, [(0, 1), (0, 1)]),
            grad_conv.sum(axis=(0, 1)),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        ]

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        windows = sliding_window_view(self.embedding[codes], _KERNEL, axis=1)
        windows = windows.reshape(*windows.shape[:2], _EMBEDDING * _KERNEL)
        activations = np.maximum(windows @ self.kernel + self.kernel_bias, 0)
        pooled = np.hstack([activations.max(axis=1), activations.mean(axis=1)])
        return windows, activations, pooled, pooled @ self.output + self.output_bias
