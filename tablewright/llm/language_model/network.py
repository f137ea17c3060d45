"""A small causal self-attention network over windows of subword ids, in NumPy.

A single attention head with a learned relative position bias feeds a hidden layer, which predicts
the *class* of the next subword. Frequent subwords get their own class; for rarer ones, the
within-class probability comes from corpus counts (Goodman, 2001). This avoids a softmax over the
full vocabulary while still giving every text a normalized probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tablewright.llm.ragged import RaggedArray, lengths_to_offsets, ranges

Weights = dict[str, np.ndarray]

# A sum of exponentials within this factor of 1 is safe from float32 overflow and underflow.
_MAX_SAFE_EXP = 1e15


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. A window is ``overlap`` context subwords, then ``stride`` new ones."""

    stride: int = 24
    overlap: int = 8
    width: int = 16
    hidden: int = 32
    classes: int = 64
    embeddings: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.stride:
            raise ValueError("the overlap must be from 1 to the stride")


class SymbolTable(NamedTuple):
    """Maps each subword id to its embedding index, class and within-class log-probability.

    The last id is the boundary token, which marks both the start and the end of a text.
    """

    embedding: np.ndarray
    word_class: np.ndarray
    log_share: np.ndarray
    class_log_prior: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, config: NetworkConfig) -> SymbolTable:
        """Bin subwords into classes of roughly equal mass. Rare ones share a class embedding."""
        pseudocount = np.count_nonzero(counts) / len(counts) or 1.0
        order = np.argsort(-counts, kind="stable")
        mass = (counts + pseudocount)[order]
        rank = np.argsort(order)
        cum_mass = np.concatenate([[0], np.cumsum(mass)])
        bounds = [0]
        for n_remaining in range(config.classes, 1, -1):
            target_mass = (
                cum_mass[bounds[-1]]
                + (cum_mass[-1] - cum_mass[bounds[-1]]) / n_remaining
            )
            bounds.append(
                min(np.searchsorted(cum_mass, target_mass), len(mass) - n_remaining + 1)
            )
        word_class = np.searchsorted(bounds, rank, side="right") - 1
        class_mass = np.add.reduceat(mass, bounds)
        return cls(
            np.where(rank < config.embeddings, rank, config.embeddings + word_class),
            word_class,
            np.log(mass[rank] / class_mass[word_class]).astype(np.float32),
            np.log(class_mass / cum_mass[-1]).astype(np.float32),
        )


class Windows(NamedTuple):
    """Input and target ids, one row per window. Targets are padded with -1 after a text ends."""

    inputs: np.ndarray
    targets: np.ndarray

    @classmethod
    def cut(
        cls, texts: RaggedArray, boundary_id: int, config: NetworkConfig
    ) -> tuple[Windows, np.ndarray]:
        """Split texts into windows, and return them with each text's window offset.

        Every subword and end-of-text token is a target exactly once.
        """
        offsets = lengths_to_offsets(texts.lengths // config.stride + 1)
        starts = offsets[:-1] * config.stride
        n_windows = offsets[-1]
        targets = np.full(n_windows * config.stride, -1, np.int32)
        targets[ranges(starts, texts.lengths)] = texts.values
        targets[starts + texts.lengths] = boundary_id
        # Each text follows a boundary token or padding, and -1 also indexes the boundary token.
        shifted = np.roll(targets, 1).reshape(n_windows, config.stride)
        context = np.roll(shifted[:, -config.overlap :], 1, axis=0)
        context[offsets[:-1]] = boundary_id
        return (
            cls(np.hstack([context, shifted]), targets.reshape(shifted.shape)),
            offsets,
        )

    def batches(self, size: int, order: np.ndarray | None = None) -> Iterator[Windows]:
        inputs, targets = (
            self if order is None else (ids.take(order, axis=0) for ids in self)
        )
        for start in range(0, len(inputs), size):
            yield Windows(inputs[start : start + size], targets[start : start + size])


class _PrecomputedTables(NamedTuple):
    """Values that depend only on the parameters, precomputed to avoid repeating work per subword.

    ``queries`` and ``from_current`` have one row per embedding; the biases have one row per target
    position in a window.
    """

    queries: np.ndarray
    from_current: np.ndarray
    attention_bias: np.ndarray
    hidden_bias: np.ndarray


class _Activations(NamedTuple):
    rows: np.ndarray
    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray
    wanted: np.ndarray


class Network:
    """A single-head causal self-attention language model.

    With one head, the key and value projections are absorbed into ``query`` and ``from_context``.
    The last hidden unit is constant, so the last row of ``output`` acts as the output bias.
    """

    def __init__(
        self, config: NetworkConfig, symbols: SymbolTable, parameters: np.ndarray
    ) -> None:
        self.shape = config
        self.symbols = symbols
        self.parameters = parameters
        self.boundary = len(symbols.embedding) - 1
        positions = np.arange(config.overlap + config.stride)
        self._distance = positions[config.overlap :, None] - positions
        self._parts, start = {}, 0
        for name, shape in _get_parameter_shapes(config).items():
            end = start + math.prod(shape)
            self._parts[name], start = (slice(start, end), shape), end

    @classmethod
    def initial(cls, config: NetworkConfig, symbols: SymbolTable, seed: int) -> Network:
        """Initialize a network that predicts the unigram subword distribution."""
        size = sum(np.prod(shape) for shape in _get_parameter_shapes(config).values())
        parameters = np.random.default_rng(seed).normal(0, config.width**-0.5, size)
        network = cls(config, symbols, parameters.astype(np.float32))
        weights = network._named(network.parameters)
        weights["by_distance"][:] = -np.log1p(np.arange(len(weights["by_distance"])))
        weights["output"][:-1], weights["output"][-1] = 0, symbols.class_log_prior
        return network

    def with_parameters(self, parameters: np.ndarray) -> Network:
        return Network(self.shape, self.symbols, parameters)

    def score(self, texts: RaggedArray, batch_size: int = 128) -> np.ndarray:
        """Return the natural log-probability of each text, including its end-of-text token."""
        windows, offsets = Windows.cut(texts, self.boundary, self.shape)
        batches = self._log_probabilities(windows.batches(batch_size))
        window_scores = np.concatenate(
            [batch.sum(axis=1, dtype=float) for batch in batches]
        )
        return np.add.reduceat(window_scores, offsets[:-1])

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the log-probability of each target, or 0 for padding."""
        return next(self._log_probabilities([windows]))

    def trained(self, batches: Iterable[Windows], rate: float) -> tuple[Network, int]:
        """Train a copy of the network with one Adam step per batch (Kingma and Ba, 2015).

        Return the trained copy and the number of targets seen.
        """
        network = self.with_parameters(self.parameters.copy())
        n_targets = 0
        first_moment = np.zeros_like(self.parameters)
        second_moment = np.zeros_like(self.parameters)
        for step, batch in enumerate(batches, 1):
            gradient = network.gradient(batch)
            # The epsilons keep the moments of unused embeddings from decaying into slow subnormals.
            first_moment += 0.1 * (gradient - first_moment + 1e-20)
            second_moment += 0.01 * (gradient * gradient - second_moment + 1e-12)
            step_size = rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            network.parameters -= step_size * first_moment / np.sqrt(second_moment)
            n_targets += np.count_nonzero(batch.targets >= 0)
        return network, n_targets

    def gradient(self, windows: Windows) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the targets."""
        flat_grad = np.zeros(len(self.parameters), self.parameters.dtype)
        weights = self._named(self.parameters)
        grads = self._named(flat_grad)
        state = self._forward(windows, weights, self._tables(weights))
        target_mask = (windows.targets >= 0).ravel().astype(flat_grad.dtype)
        loss_weights = target_mask / target_mask.sum()

        d_logits = state.odds
        d_logits *= (loss_weights / state.total_odds)[:, None]
        d_logits.ravel()[state.wanted] -= loss_weights
        grads["output"][:] = _sum_outer_products(state.hidden, d_logits)

        d_hidden = _times(d_logits, weights["output"].T)
        d_hidden *= state.hidden > 0
        d_hidden[:, -1] = 0
        grads["hidden_bias"][:] = target_mask @ d_hidden
        current = _as_rows(state.embedded[:, self.shape.overlap :])
        grads["from_current"][:] = _sum_outer_products(current, d_hidden)
        grads["from_context"][:] = _sum_outer_products(
            _as_rows(state.context), d_hidden
        )

        d_current = _times(d_hidden, weights["from_current"].T)
        d_context = _times(d_hidden, weights["from_context"].T).reshape(
            state.context.shape
        )
        d_embedded = state.attention.mT @ d_context
        d_scores = d_context @ state.keys
        d_scores -= _row_sums(np.multiply(d_context, state.context, out=d_context))
        d_scores *= state.attention
        causal_mask = self._distance >= 0
        grads["by_distance"][:] = np.bincount(
            self._distance[causal_mask], d_scores.sum(axis=0)[causal_mask]
        )
        d_embedded += d_scores.mT @ state.queries

        d_queries = _as_rows(d_scores @ state.embedded)
        grads["query"][:] = _sum_outer_products(current, d_queries)
        d_current += _times(d_queries, weights["query"].T)
        d_embedded[:, self.shape.overlap :] += d_current.reshape(state.context.shape)
        _scatter_add(grads["embedding"], state.rows, d_embedded)
        return flat_grad

    def _tables(self, weights: Weights) -> _PrecomputedTables:
        return _PrecomputedTables(
            weights["embedding"] @ weights["query"],
            weights["embedding"] @ weights["from_current"],
            np.where(
                self._distance >= 0,
                weights["by_distance"].take(self._distance),
                -np.inf,
            ),
            weights["hidden_bias"][None].repeat(self.shape.stride, axis=0),
        )

    def _log_probabilities(self, batches: Iterable[Windows]) -> Iterator[np.ndarray]:
        weights = self._named(self.parameters)
        tables = self._tables(weights)
        tiny = np.finfo(self.parameters.dtype).tiny

        def score_batch(windows: Windows) -> np.ndarray:
            state = self._forward(windows, weights, tables)
            targets = windows.targets
            class_probs = state.odds.take(state.wanted) / state.total_odds
            class_log_probs = np.log(class_probs + tiny).reshape(targets.shape)
            return (class_log_probs + self.symbols.log_share.take(targets)) * (
                targets >= 0
            )

        return map(score_batch, batches)

    def _forward(
        self, windows: Windows, weights: Weights, tables: _PrecomputedTables
    ) -> _Activations:
        rows = self.symbols.embedding.take(windows.inputs)
        current_rows = rows[:, self.shape.overlap :].copy()
        embedded = weights["embedding"].take(rows, axis=0)
        keys = _transpose(embedded)
        queries = tables.queries.take(current_rows, axis=0)

        def compute_attention_scores() -> np.ndarray:
            scores = queries @ keys
            scores += tables.attention_bias
            return scores

        attention, totals = _softmax_terms(compute_attention_scores)
        attention *= 1 / totals
        context = attention @ embedded

        hidden = _times(_as_rows(context), weights["from_context"])
        by_window = hidden.reshape(len(rows), -1, self.shape.hidden)
        by_window += tables.from_current.take(current_rows, axis=0)
        by_window += tables.hidden_bias
        np.maximum(
            by_window, np.zeros(by_window.shape[1:], hidden.dtype), out=by_window
        )
        hidden[:, -1] = 1
        exp_logits, totals = _softmax_terms(lambda: _times(hidden, weights["output"]))
        target_indices = self.symbols.word_class.take(windows.targets.ravel())
        target_indices += np.arange(0, exp_logits.size, self.shape.classes)
        return _Activations(
            rows,
            embedded,
            keys,
            queries,
            attention,
            context,
            hidden,
            exp_logits,
            totals.ravel(),
            target_indices,
        )

    def _named(self, flat: np.ndarray) -> Weights:
        """Return named, reshaped views into a flat parameter vector."""
        return {
            name: flat[span].reshape(shape)
            for name, (span, shape) in self._parts.items()
        }


def _get_parameter_shapes(config: NetworkConfig) -> dict[str, tuple[int, ...]]:
    return {
        "embedding": (config.embeddings + config.classes, config.width),
        "query": (config.width, config.width),
        "by_distance": (config.overlap + config.stride,),
        "from_current": (config.width, config.hidden),
        "from_context": (config.width, config.hidden),
        "hidden_bias": (config.hidden,),
        "output": (config.hidden, config.classes),
    }


def _softmax_terms(
    compute_scores: Callable[[], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax numerators and denominators, overwriting the scores in place.

    Scores are recomputed and shifted by their row maximum only if needed for numerical stability.
    """
    numerators = compute_scores()
    with np.errstate(over="ignore"):
        denominators = _row_sums(np.exp(numerators, out=numerators))
    if not 1 / _MAX_SAFE_EXP < denominators.min() <= denominators.max() < _MAX_SAFE_EXP:
        numerators = compute_scores()
        numerators -= numerators.max(axis=-1, keepdims=True)
        denominators = _row_sums(np.exp(numerators, out=numerators))
    return numerators, denominators


def _scatter_add(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Add ``updates`` to the given rows in place, accumulating over repeated indices.

    Viewing pairs of floats as complex numbers halves the number of scatter operations.
    """
    if table.shape[1] % 2 == 0:
        complex_dtype = np.result_type(table.dtype, np.complex64)
        table = table.view(complex_dtype)
        updates = updates.view(complex_dtype)
    flat_indices = np.arange(table.size).reshape(table.shape).take(rows, axis=0)
    np.add.at(table.ravel(), flat_indices.ravel(), updates.ravel())


def _as_rows(array: np.ndarray) -> np.ndarray:
    return array.reshape(-1, array.shape[-1])


def _times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return _as_rows(_split_into_blocks(rows) @ np.ascontiguousarray(matrix))


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_split_into_blocks(left).mT @ _split_into_blocks(right)).sum(axis=0)


def _split_into_blocks(rows: np.ndarray) -> np.ndarray:
    """Split rows into blocks: BLAS is faster on narrow matrices a few hundred rows at a time."""
    return rows.reshape(-1, math.gcd(len(rows), 384), rows.shape[1])


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrices.mT)


def _row_sums(array: np.ndarray) -> np.ndarray:
    """Sum the last axis with a matrix product, several times faster than ``sum`` on short axes."""
    sums = _as_rows(array) @ np.ones(array.shape[-1], array.dtype)
    return sums.reshape(*array.shape[:-1], 1)
