"""A one-layer causal self-attention network in NumPy, small enough to run over a whole corpus.

It reads windows of `WINDOW` subword tokens and predicts the next token at each of the last `STRIDE`
positions. Windows advance by `STRIDE`, so they overlap and every token is predicted exactly once.
The softmax is class-factored: the network predicts a token's class, and the token's probability
within that class comes from corpus counts (see `spelling`). Token probabilities sum to 1.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spanwatch.llm.batches import compute_offsets, ranges

WINDOW, STRIDE = 32, 24
WIDTH, HIDDEN, CLASSES = 16, 32, 48
BATCH_WINDOWS = 96
# The most frequent tokens get their own embedding; the rest share one embedding per class.
_TOKEN_EMBEDDINGS = 2000
_WEIGHT_SHAPES = {
    "embedding": (_TOKEN_EMBEDDINGS + CLASSES, WIDTH),
    # Relative position bias added to the attention scores.
    "distance": (WINDOW,),
    # With a single head, only the product of the query and key projections matters.
    "query_key": (WIDTH, WIDTH),
    # Applied to the current token's embedding concatenated with its attention output.
    "hidden": (2 * WIDTH, HIDDEN),
    "output": (HIDDEN, CLASSES),
}
_WEIGHT_OFFSETS = compute_offsets(
    [math.prod(shape) for shape in _WEIGHT_SHAPES.values()]
)
_CONTEXT = WINDOW - STRIDE
_CAUSAL_MASK = np.tri(STRIDE, WINDOW, _CONTEXT, dtype=bool)
_DISTANCES = np.abs(np.subtract.outer(np.arange(_CONTEXT, WINDOW), np.arange(WINDOW)))
_TARGET_POSITIONS = np.arange(STRIDE)
_EMBEDDING_PAIR_INDICES = np.arange(_WEIGHT_OFFSETS[1] // 2).reshape(-1, WIDTH // 2)
_SOFTMAX_SUM_BOUNDS = (1e-12, 1e12)
# Batches are processed in blocks small enough to fit in the CPU cache.
_BLOCK_WINDOWS = 48
_ZEROS = np.zeros((_BLOCK_WINDOWS * STRIDE, HIDDEN), np.float32)
_ONES = np.ones(max(WIDTH, WINDOW, CLASSES), np.float32)

NamedArrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class Lexicon:
    """Maps each token id to its embedding row, its class and its within-class log probability."""

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, is_word_start: np.ndarray) -> "Lexicon":
        """Bin tokens into frequency classes, keeping word-initial and continuation tokens apart."""
        counts = counts + 0.1
        order = np.argsort(-counts, kind="stable")
        classes = np.zeros(len(counts), np.int32)
        num_bins = CLASSES // 2
        for group in (0, 1):
            remaining = order[is_word_start[order] == group]
            # Each class takes an equal share of the remaining frequency mass.
            for bin_index in range(num_bins):
                cumulative_counts = np.cumsum(counts[remaining])
                size = (
                    np.searchsorted(
                        cumulative_counts,
                        cumulative_counts[-1:] / (num_bins - bin_index),
                    ).sum()
                    + 1
                )
                classes[remaining[:size]], remaining = (
                    group * num_bins + bin_index,
                    remaining[size:],
                )
        embedding_ids = _TOKEN_EMBEDDINGS + classes
        embedding_ids[order[:_TOKEN_EMBEDDINGS]] = np.arange(
            min(_TOKEN_EMBEDDINGS, len(order))
        )
        return cls(
            embedding_ids,
            classes,
            np.log(counts / np.bincount(classes, counts)[classes]),
        )

    @property
    def end(self) -> int:
        """The last token id, used as both the beginning- and end-of-sequence marker."""
        return len(self.classes) - 1


def build_windows(
    token_ids: np.ndarray, lengths: np.ndarray, eos_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into sliding windows; return each one's token ids, target count and text index.

    Each row holds a window's token ids plus the next token. Texts are padded on both sides with
    `eos_id`, and the first `eos_id` after a text is its last target.
    """
    window_counts = lengths // STRIDE + 1
    text_offsets = compute_offsets(window_counts * STRIDE + _CONTEXT + 1)
    padded_ids = np.full(text_offsets[-1], eos_id, np.int32)
    left_pad = np.full_like(lengths, _CONTEXT + 1)
    right_pad = window_counts * STRIDE - lengths
    run_lengths = np.column_stack([left_pad, lengths, right_pad])
    padded_ids[
        np.repeat(np.tile([False, True, False], len(lengths)), run_lengths.ravel())
    ] = token_ids
    text_indices = np.repeat(np.arange(len(lengths)), window_counts)
    window_starts = STRIDE * ranges(np.zeros_like(window_counts), window_counts)
    windows = sliding_window_view(padded_ids, WINDOW + 1)[
        text_offsets[text_indices] + window_starts
    ]
    return (
        windows,
        np.minimum(lengths[text_indices] + 1 - window_starts, STRIDE),
        text_indices,
    )


def initialize_weights(seed: int = 0) -> np.ndarray:
    """Return randomly initialized weights as a flat vector."""
    weights = np.random.default_rng(seed).standard_normal(
        _WEIGHT_OFFSETS[-1], np.float32
    )
    for name, param in _parts(weights).items():
        param *= 0.3 if name == "embedding" else 0.5 / math.sqrt(len(param))
    # Initially bias attention towards the tokens just before the current one.
    _parts(weights)["distance"][:] = -2 * np.log(np.r_[3, 1:WINDOW])
    return weights


class Network:
    """The attention network, backed by a flat weight vector that `train` updates in place."""

    def __init__(self, lexicon: Lexicon, weights: np.ndarray):
        self.lexicon = lexicon
        self.weights = weights.copy()
        self._parts = _parts(self.weights)

    def log_probabilities(
        self, windows: np.ndarray, target_counts: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target's class per window; 0 for padding."""
        target_ids = windows[:, _CONTEXT + 1 :]
        bias = self._bias()
        probs = np.empty(target_ids.shape, self.weights.dtype)
        for block in _block_slices(windows):
            *_, exp_logits, exp_sums = self._forward(windows[block], bias)
            target_exp_logits = exp_logits.take(self._slots(target_ids[block].ravel()))
            probs[block] = (target_exp_logits / exp_sums).reshape(-1, STRIDE)
        return np.log(np.maximum(probs, np.finfo("f").tiny)) * (
            _TARGET_POSITIONS < target_counts[:, None]
        )

    def gradient(self, windows: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the targets."""
        gradient = np.zeros_like(self.weights)
        loss_weights = (
            _TARGET_POSITIONS < target_counts[:, None]
        ) * gradient.dtype.type(1 / target_counts.sum())
        grads, bias = _parts(gradient), self._bias()
        # Matrix multiplication is much slower with a transposed view than with a contiguous copy.
        transposed = {
            name: self._parts[name].T.copy()
            for name in ("query_key", "hidden", "output")
        }
        for block in _block_slices(windows):
            self._add_slopes(
                grads, windows[block], loss_weights[block].ravel(), bias, transposed
            )
        return gradient

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> int:
        """Run one Adam step per batch with learning rate decay, and return the number of steps."""
        grad_sum = np.zeros_like(self.weights)
        grad_sq_sum = np.zeros_like(self.weights)
        step = 0
        for step, batch in enumerate(batches, start=1):
            # The epsilon keeps the moments of unused embeddings out of the slow subnormal range.
            buffer = self.gradient(*batch)
            buffer += 1e-15
            # Update the decayed sums in place. Their normalization is folded into `step_size`.
            grad_sum *= 0.9
            grad_sum += buffer
            grad_sq_sum *= 0.99
            grad_sq_sum += np.square(buffer, out=buffer)
            step_size = (
                learning_rate
                / math.sqrt(1 + step / 100)
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            np.sqrt(grad_sq_sum, out=buffer)
            buffer += 1e-6
            np.divide(grad_sum, buffer, out=buffer)
            buffer *= step_size
            self.weights -= buffer
        return step

    def _bias(self) -> np.ndarray:
        """Return the relative position bias for attention scores, with the causal mask applied."""
        return np.where(_CAUSAL_MASK, self._parts["distance"].take(_DISTANCES), -np.inf)

    def _forward(self, windows: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, ...]:
        weights = self._parts
        embedding_ids = self.lexicon.rows.take(windows[:, :-1])
        inputs = weights["embedding"].take(embedding_ids, axis=0)
        keys = inputs.mT.copy()
        query_inputs = _flatten_to_2d(inputs[:, _CONTEXT:])
        queries = _reshape_by_window(query_inputs @ weights["query_key"])
        scores = queries @ keys
        scores += bias
        attention, attention_sums = _softmax_terms(scores)
        attention *= (1 / attention_sums)[..., None]
        context = _flatten_to_2d(attention @ inputs)
        hidden = query_inputs @ weights["hidden"][:WIDTH]
        hidden += context @ weights["hidden"][WIDTH:]
        np.maximum(hidden, _ZEROS[: len(hidden)], out=hidden)
        exp_logits, exp_sums = _softmax_terms(hidden @ weights["output"])
        return (
            embedding_ids,
            inputs,
            keys,
            query_inputs,
            queries,
            attention,
            context,
            hidden,
            exp_logits,
            exp_sums,
        )

    def _add_slopes(
        self,
        grads: NamedArrays,
        windows: np.ndarray,
        loss_weights: np.ndarray,
        bias: np.ndarray,
        transposed: NamedArrays,
    ) -> None:
        """Backpropagate the loss, weighted per target by `loss_weights`, and add to `grads`."""
        *activations, hidden, exp_logits, exp_sums = self._forward(windows, bias)
        embedding_ids, inputs, keys, query_inputs, queries, attention, context = (
            activations
        )

        exp_logits *= (loss_weights / exp_sums)[:, None]
        exp_logits.ravel()[
            self._slots(windows[:, _CONTEXT + 1 :].ravel())
        ] -= loss_weights
        grads["output"] += hidden.T @ exp_logits
        grad_hidden = exp_logits @ transposed["output"]
        grad_hidden *= hidden > 0
        grads["hidden"][:WIDTH] += query_inputs.T @ grad_hidden
        grads["hidden"][WIDTH:] += context.T @ grad_hidden

        grad_context = _reshape_by_window(grad_hidden @ transposed["hidden"][:, WIDTH:])
        grad_scores = grad_context @ keys
        grad_scores -= _row_sums(grad_context * _reshape_by_window(context))[..., None]
        grad_scores *= attention
        grads["distance"] += np.bincount(
            _DISTANCES.ravel(), grad_scores.sum(axis=0).ravel()
        )
        grad_queries = _flatten_to_2d(grad_scores @ inputs)
        grads["query_key"] += query_inputs.T @ grad_queries

        grad_query_inputs = grad_hidden @ transposed["hidden"][:, :WIDTH]
        grad_query_inputs += grad_queries @ transposed["query_key"]
        grad_inputs = attention.mT @ grad_context
        grad_inputs += grad_scores.mT @ queries
        grad_inputs[:, _CONTEXT:] += _reshape_by_window(grad_query_inputs)
        pair_indices = _EMBEDDING_PAIR_INDICES.take(embedding_ids, axis=0).ravel()
        np.add.at(
            _as_complex_pairs(grads["embedding"]),
            pair_indices,
            _as_complex_pairs(grad_inputs),
        )

    def _slots(self, target_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the target tokens' classes in the flattened output."""
        return np.arange(
            0, len(target_ids) * CLASSES, CLASSES
        ) + self.lexicon.classes.take(target_ids)


def _parts(vector: np.ndarray) -> NamedArrays:
    layout = zip(_WEIGHT_SHAPES.items(), _WEIGHT_OFFSETS, _WEIGHT_OFFSETS[1:])
    return {
        name: vector[start:end].reshape(shape) for (name, shape), start, end in layout
    }


def _block_slices(windows: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _BLOCK_WINDOWS)
        for start in range(0, len(windows), _BLOCK_WINDOWS)
    ]


def _softmax_terms(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return softmax numerators and denominators, subtracting the row max only if unstable."""
    with np.errstate(over="ignore", invalid="ignore"):
        exp_sums = _row_sums(exp_logits := np.exp(logits))
    if (
        not _SOFTMAX_SUM_BOUNDS[0]
        < exp_sums.min()
        <= exp_sums.max()
        < _SOFTMAX_SUM_BOUNDS[1]
    ):
        exp_sums = _row_sums(
            exp_logits := np.exp(logits - logits.max(axis=-1, keepdims=True))
        )
    return exp_logits, exp_sums


def _flatten_to_2d(array: np.ndarray) -> np.ndarray:
    return array.reshape(-1, array.shape[-1])


def _reshape_by_window(array: np.ndarray) -> np.ndarray:
    return array.reshape(-1, STRIDE, array.shape[-1])


def _as_complex_pairs(array: np.ndarray) -> np.ndarray:
    """View adjacent float pairs as complex numbers to halve the number of scatter-add updates."""
    return array.ravel().view(np.result_type(array, np.complex64))


def _row_sums(array: np.ndarray) -> np.ndarray:
    return (_flatten_to_2d(array) @ _ONES[: array.shape[-1]]).reshape(array.shape[:-1])
