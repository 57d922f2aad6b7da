"""A small character-level CNN that classifies a string from its bytes and surrounding context.

Bytes are embedded and convolved (Kim, 2014; Zhang, Zhao and LeCun, 2015). The feature maps are max-pooled
and mean-pooled over three regions: the left context, the string itself and the right context. One hidden
layer maps the pooled features to a logit. Snippets are concatenated rather than padded to a common length.
"""

import string
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from halfstar.llm.buffers import lengths_to_offsets, concat_ranges
from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

CONTEXT_BYTES = 32
# Longer strings are split into chunks, each scored with the full string's context; the maximum score is used.
CHUNK_BYTES = 128

Weights = dict[str, np.ndarray]

_EMBEDDING = 12
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 32
_NUM_REGIONS = 3
_CONV_PADDING = _WIDTH // 2
# Delimits the string on both sides. This byte never occurs in valid UTF-8.
_BOUNDARY_BYTE = 0xFF

# Bytes in the same class are initialised with similar embeddings, so the network need not learn the classes.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    "aeiouAEIOU",
)

_INFERENCE_BATCH_SIZE = 256
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.01


class CandidateOffsets(NamedTuple):
    """Start and end offsets of candidate strings, and of their enclosing texts, in a flat byte array."""

    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_ends: np.ndarray

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Split each string evenly into chunks of at most ``CHUNK_BYTES``; return the chunks and per-string offsets.

        Each chunk holds the start and end of three regions: left context, a span of the string, and right context.
        """
        chunk_counts = np.maximum(-((self.starts - self.ends) // CHUNK_BYTES), 1)
        text_start, start, end, text_end, num_chunks = (
            np.repeat(column, chunk_counts) for column in (*self, chunk_counts)
        )
        chunk_bounds = [
            start + (end - start) * concat_ranges(shift, chunk_counts) // num_chunks
            for shift in (0, 1)
        ]
        region_bounds = [
            np.maximum(start - CONTEXT_BYTES, text_start),
            start,
            *chunk_bounds,
            end,
            np.minimum(end + CONTEXT_BYTES, text_end),
        ]
        return np.column_stack(region_bounds).reshape(
            -1, _NUM_REGIONS, 2
        ), lengths_to_offsets(chunk_counts)


def _extract_snippets(
    data: np.ndarray, pieces: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated region bytes and the region sizes. Zero padding keeps convolution windows from spanning snippets."""
    starts = pieces[..., 0]
    lengths = pieces[..., 1] - pieces[..., 0]
    sizes = (lengths + [_CONV_PADDING, 2, _CONV_PADDING]).ravel()
    dest_starts = lengths_to_offsets(sizes)[:-1].reshape(-1, _NUM_REGIONS) + [
        _CONV_PADDING,
        1,
        0,
    ]
    snippets = np.zeros(sizes.sum(), np.uint8)
    snippets[concat_ranges(dest_starts.ravel(), lengths.ravel())] = data[
        concat_ranges(starts.ravel(), lengths.ravel())
    ]
    snippets[dest_starts[:, 1:] - 1] = _BOUNDARY_BYTE
    return snippets, sizes


class ForwardPass:
    """A forward pass over a batch of chunks that caches the activations needed for backpropagation."""

    def __init__(self, weights: Weights, data: np.ndarray, pieces: np.ndarray):
        snippets, self._sizes = _extract_snippets(data, pieces)
        self._weights, self._starts = weights, lengths_to_offsets(self._sizes)[:-1]
        self._padded = np.pad(snippets, _CONV_PADDING)
        windows = sliding_window_view(self._padded, _WIDTH)
        self._embedded = (
            weights["embedding"].take(windows, axis=0).reshape(len(snippets), -1)
        )
        self._maps = np.maximum(
            weights["kernel"] @ self._embedded.T + weights["kernel_bias"], 0
        )
        self._peaks = np.maximum.reduceat(self._maps, self._starts, axis=1)
        means = np.add.reduceat(self._maps, self._starts, axis=1) / self._sizes.astype(
            self._maps.dtype
        )
        self._pooled = np.vstack([self._peaks, means]).T.reshape(len(pieces), -1)
        self._hidden = np.maximum(
            self._pooled @ weights["hidden"] + weights["hidden_bias"], 0
        )
        self.logits = self._hidden @ weights["output"] + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> Weights:
        """Backpropagate the loss gradient with respect to the logits and return the gradient for each weight."""
        weights = self._weights
        sizes = self._sizes
        dtype = self._maps.dtype
        grad_hidden = np.outer(grad_logits, weights["output"]) * (self._hidden > 0)
        grad_max, grad_mean = np.vsplit(
            (grad_hidden @ weights["hidden"].T).reshape(len(sizes), -1).T, 2
        )
        is_max = self._maps == np.repeat(self._peaks, sizes, axis=1)
        tie_counts = np.add.reduceat(is_max, self._starts, axis=1, dtype=dtype)
        grad_maps = is_max * np.repeat(grad_max / tie_counts, sizes, axis=1)
        grad_maps += np.repeat(grad_mean / sizes.astype(dtype), sizes, axis=1)
        grad_maps *= self._maps > 0

        grad_inputs = np.zeros((_EMBEDDING, len(self._padded)), dtype)
        for shift, grad_column in enumerate(
            np.vsplit(weights["kernel"].T @ grad_maps, _WIDTH)
        ):
            grad_inputs[:, shift : shift + grad_maps.shape[1]] += grad_column
        return {
            "embedding": np.column_stack(
                [np.bincount(self._padded, row, 256) for row in grad_inputs]
            ),
            "kernel": grad_maps @ self._embedded,
            "kernel_bias": grad_maps.sum(axis=1, keepdims=True),
            "hidden": self._pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": self._hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def init_weights(seed: int) -> Weights:
    """Initialise random weights scaled by each layer's fan-in."""
    normal = np.random.default_rng(seed).normal
    pooled_dim = 2 * _NUM_REGIONS * _FILTERS
    embedding = normal(0, 0.1, (256, _EMBEDDING))
    for column, chars in enumerate(_CHARACTER_CLASSES):
        embedding[list(chars.encode()), column] += 1
    weights = {
        "embedding": embedding,
        "kernel": normal(
            0, (2 / (_WIDTH * _EMBEDDING)) ** 0.5, (_FILTERS, _WIDTH * _EMBEDDING)
        ),
        "kernel_bias": np.zeros((_FILTERS, 1)),
        "hidden": normal(0, (2 / pooled_dim) ** 0.5, (pooled_dim, _HIDDEN)),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": normal(0, _HIDDEN**-0.5, _HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def train(
    data: np.ndarray,
    candidates: CandidateOffsets,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> Weights:
    """Minimise log loss with Adam for ``steps`` steps on class-balanced mini-batches, and return the weights."""
    weights = init_weights(seed)
    rng = np.random.default_rng(seed)
    pieces, offsets = candidates.pieces()
    labels = np.repeat(labels, np.diff(offsets))
    indices_by_class = [
        indices
        for label in (False, True)
        if len(indices := np.flatnonzero(labels == label))
    ]
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1 if indices_by_class else 0):
        indices = np.concatenate(
            [
                rng.choice(class_indices, _TRAINING_BATCH_SIZE // 2)
                for class_indices in indices_by_class
            ]
        )
        forward = ForwardPass(weights, data, pieces[indices])
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in forward.gradients(
            (sigmoid(forward.logits) - labels[indices]) / len(indices)
        ).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def score(
    weights: Weights, data: np.ndarray, candidates: CandidateOffsets
) -> np.ndarray:
    """Return the logit of each string. Batching bounds activation memory regardless of string count or length."""
    pieces, offsets = candidates.pieces()
    logits = np.zeros(offsets[-1])
    for start in range(0, len(logits), _INFERENCE_BATCH_SIZE):
        batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
        logits[batch_slice] = ForwardPass(weights, data, pieces[batch_slice]).logits
    return np.maximum.reduceat(logits, offsets[:-1])
