"""A log-bilinear model that predicts a symbol from the previous two, trained by noise-contrastive estimation (NCE).

Based on Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language Models" (ICML 2012).
The context embeddings are weighted by position and summed into a prediction vector. A symbol's score is the dot
product of that vector with its output embedding, plus a bias.

A full softmax costs O(vocabulary size) per token, so it is factored by class (Goodman, "Classes for Fast Maximum
Entropy Training"): the model predicts a class and then a symbol within it, and both distributions are learned.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ebbwatch.llm.runs import (
    bounds_from_lengths,
    sequence_indices,
    concat_ranges,
    run_bounds,
    run_sums,
)

CONTEXT_SIZE = 2

# Number of examples that share noise samples, so that noise scores can be computed as matrix products.
_NOISE_GROUP_SIZE = 32
_CELLS_PER_BATCH = 48_000
_ROWS_PER_BATCH = 2**11


@dataclass(frozen=True)
class Optimiser:
    """Minibatch AdaGrad settings. ``noise`` is the number of unigram noise samples per example."""

    noise: int = 8
    batch: int = 2048
    rate: float = 0.3


class SymbolClasses:
    """Splits symbols into contiguous classes by ``masses``, so a token's class size is about the number of classes.

    Class ids follow the symbol ids and form one final run of their own. Run ``r`` spans the ids from ``bounds[r]`` up
    to ``bounds[r + 1]``, and ``shares`` holds each id's unigram probability within its run.
    """

    def __init__(self, masses: np.ndarray):
        sqrt_probs = np.sqrt(masses / masses.sum())
        bounds = run_bounds(np.floor(np.cumsum(sqrt_probs) - sqrt_probs))
        masses = np.append(masses, run_sums(masses, bounds))
        self.bounds = np.append(bounds, len(masses))
        self.runs = sequence_indices(np.diff(self.bounds)).astype(
            np.min_scalar_type(len(bounds))
        )
        self.shares = masses / run_sums(masses, self.bounds)[self.runs]

    def choices(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the contexts and targets for both softmax levels: all class targets, then all symbol targets."""
        class_ids = (self.runs[symbols] + self.bounds[-2]).astype(symbols.dtype)
        return np.concatenate([contexts, contexts]), np.concatenate(
            [class_ids, symbols]
        )

    def noise_groups(
        self, targets: np.ndarray, n_noise: int, seed: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shuffled groups of indices into ``targets`` that share a run, each with ``n_noise`` samples from it."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(targets))
        runs = self.runs[targets[order]]
        order = order[np.argsort(runs, kind="stable")]
        sizes = np.bincount(runs)
        n_groups = -(-sizes // _NOISE_GROUP_SIZE)
        shuffled = rng.permutation(n_groups.sum())
        run = sequence_indices(n_groups)[shuffled, None]
        group = concat_ranges(np.zeros_like(n_groups), n_groups)[shuffled, None]
        indices = (
            bounds_from_lengths(sizes)[run]
            + (group * _NOISE_GROUP_SIZE + np.arange(_NOISE_GROUP_SIZE)) % sizes[run]
        )
        samples = np.searchsorted(
            np.cumsum(self.shares), run + rng.random((len(run), n_noise))
        )
        return order[indices], samples.clip(self.bounds[run], self.bounds[run + 1] - 1)


class LogBilinear:
    """A model backed by views of one flat ``parameters`` array, for symbols with the given ``unigram`` probabilities.

    Biases are stored as offsets from the unigram log-probabilities, so a new model starts as the unigram model.
    """

    def __init__(self, parameters: np.ndarray, unigram: np.ndarray):
        self.parameters = parameters
        self.unigram = unigram
        size = len(unigram)
        self.bias = parameters[:size, None]
        vectors = parameters[size:].reshape(2 * size + CONTEXT_SIZE, -1)
        self.inputs = vectors[:size]
        self.outputs = vectors[size : 2 * size]
        self.positions = vectors[2 * size :]
        self.tables = self.bias, self.inputs, self.outputs, self.positions

    @classmethod
    def zeros(cls, unigram: np.ndarray, dimensions: int) -> "LogBilinear":
        """Create a model with all parameters set to zero."""
        return cls(
            np.zeros(
                len(unigram) + (2 * len(unigram) + CONTEXT_SIZE) * dimensions,
                np.float32,
            ),
            unigram,
        )

    @classmethod
    def new(cls, unigram: np.ndarray, dimensions: int, seed: int) -> "LogBilinear":
        """Create a model initialised with small random embeddings."""
        model = cls.zeros(unigram, dimensions)
        rng = np.random.default_rng(seed)
        for embeddings in (model.inputs, model.outputs):
            rng.standard_normal(dtype=np.float32, out=embeddings)
            embeddings *= 0.05
        model.positions[:] = 1
        return model

    def part(self, symbols: np.ndarray) -> "LogBilinear":
        """Return a copy restricted to ``symbols``, reindexed in the order given."""
        tables = [
            table.take(symbols, axis=0)
            for table in (self.bias, self.inputs, self.outputs)
        ]
        return LogBilinear(
            np.concatenate([*tables, self.positions], axis=None), self.unigram[symbols]
        )

    def put(self, symbols: np.ndarray, submodel: "LogBilinear") -> None:
        """Write back the parameters of a submodel created by :meth:`part`."""
        self.bias[symbols, 0], self.positions[:] = (
            submodel.bias[:, 0],
            submodel.positions,
        )
        _put_rows(self.inputs, symbols, submodel.inputs)
        _put_rows(self.outputs, symbols, submodel.outputs)

    def scores(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's unnormalised natural log-probability given its row of ``contexts``."""
        return self._products(contexts, symbols) + self._biases(symbols)

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray, classes: SymbolClasses
    ) -> np.ndarray:
        """Return each symbol's natural log-probability given its context, exactly normalised over all symbols."""
        contexts, targets = classes.choices(contexts, symbols)
        runs = classes.runs[targets]
        log_probs = np.empty(len(targets))
        order = np.argsort(runs, kind="stable")
        for start, stop in pairwise(run_bounds(runs[order]).tolist()):
            rows = order[start:stop]
            members = slice(*classes.bounds[runs[rows[0]] :][:2])
            distinct_contexts, inverse = _distinct_rows(
                contexts.take(rows, axis=0), len(self.unigram)
            )
            log_probs[rows] = -self.log_normalisers(distinct_contexts, members)[inverse]
            biases = self._biases(members)
            for batch in (
                rows[batch_slice] for batch_slice in _slices(len(rows), _ROWS_PER_BATCH)
            ):
                labels = targets.take(batch)
                log_probs[batch] += (
                    self._products(contexts.take(batch, axis=0), labels)
                    + biases[labels - members.start]
                )
        return log_probs[: len(symbols)] + log_probs[len(symbols) :]

    def log_normalisers(self, contexts: np.ndarray, members: slice) -> np.ndarray:
        """Return each context's log normalising constant, the log-sum-exp of its scores over ``members``."""
        biases = self._biases(members)
        outputs = self.outputs[members].T.copy()
        weights = np.exp(biases).astype(np.float32)
        sums = np.empty(len(contexts))
        with np.errstate(all="ignore"):
            for batch_slice in _slices(len(contexts), _ROWS_PER_BATCH):
                predictions, batch_sums = (
                    self._predictions(contexts[batch_slice]),
                    sums[batch_slice],
                )
                for rows in _slices(
                    len(batch_sums), _CELLS_PER_BATCH // len(biases) + 1
                ):
                    products = predictions[rows] @ outputs
                    batch_sums[rows] = np.exp(products, out=products) @ weights
            log_sums = np.log(sums)
        # Recompute in log space any sums that are close to float32 overflow or underflow.
        for row in np.flatnonzero(~(np.abs(log_sums) < 60)):
            log_sums[row] = np.logaddexp.reduce(
                self._predictions(contexts[[row]])[0] @ outputs + biases
            )
        return log_sums

    def trained(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        classes: SymbolClasses,
        optimiser: Optimiser,
        seed: list[int],
    ) -> tuple[np.ndarray, "LogBilinear"]:
        """Train a copy for one epoch and return the symbols involved with their updated submodel (see :meth:`part`).

        Training learns to distinguish each target from noise samples. The cost per step is independent of model size.
        """
        contexts, targets = classes.choices(contexts, symbols)
        groups, noise = classes.noise_groups(targets, optimiser.noise, seed)
        active_symbols, (contexts, targets, noise) = _compact_indices(
            len(self.unigram), contexts, targets, noise
        )
        model = self.part(active_symbols)
        accumulators = LogBilinear(
            np.full_like(model.parameters, optimiser.batch / 32), model.unigram
        )
        groups_per_batch = max(optimiser.batch // _NOISE_GROUP_SIZE, 1)
        flat_indices = self._cell_numbers(
            groups_per_batch * (CONTEXT_SIZE * _NOISE_GROUP_SIZE + optimiser.noise)
        )
        for batch_slice in _slices(len(groups), groups_per_batch):
            rows = groups[batch_slice].ravel()
            input_ids, (batch_contexts,) = _compact_indices(
                len(active_symbols), contexts.take(rows, axis=0)
            )
            output_ids, targets_and_noise = _compact_indices(
                len(active_symbols), targets.take(rows), noise[batch_slice]
            )
            ids_by_table = output_ids, input_ids, output_ids, np.arange(CONTEXT_SIZE)
            params = [
                table.take(ids, axis=0)
                for table, ids in zip(model.tables, ids_by_table)
            ]
            grads = _gradients(params, flat_indices, batch_contexts, *targets_and_noise)
            for table, accumulator, ids, param, grad in zip(
                model.tables, accumulators.tables, ids_by_table, params, grads
            ):
                sum_squares = accumulator.take(ids, axis=0)
                sum_squares += grad**2
                _put_rows(accumulator, ids, sum_squares)
                grad *= optimiser.rate
                grad /= np.sqrt(sum_squares, out=sum_squares)
                _put_rows(table, ids, np.add(param, grad, out=param))
        return active_symbols, model

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient. Equal-sized groups of consecutive examples share a ``noise`` row."""
        flat_indices = self._cell_numbers(len(self.unigram))
        return np.concatenate(
            _gradients(self.tables, flat_indices, contexts, symbols, noise), axis=None
        )

    def _cell_numbers(self, n_rows: int) -> np.ndarray:
        return np.arange(n_rows * self.positions.shape[1]).reshape(n_rows, -1)

    def _predictions(self, contexts: np.ndarray) -> np.ndarray:
        return _predictions(self.inputs, self.positions, contexts)

    def _products(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return np.einsum(
            "ij,ij->i", self._predictions(contexts), self.outputs.take(symbols, axis=0)
        )

    def _biases(self, symbols: np.ndarray | slice) -> np.ndarray:
        return self.bias[symbols, 0] + np.log(self.unigram[symbols])


def build_contexts(symbols: np.ndarray, bounds: np.ndarray, padding: int) -> np.ndarray:
    """Return the symbols preceding each symbol, nearest first. Each text is left-padded with ``padding``."""
    contexts = np.empty((len(symbols), CONTEXT_SIZE), symbols.dtype)
    for position in range(CONTEXT_SIZE):
        symbols = np.roll(symbols, 1)
        symbols[bounds[:-1]] = padding
        contexts[:, position] = symbols
    return contexts


def _scale_rows(rows: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Return ``rows * scale``. In NumPy, repeating a short row is faster than broadcasting it."""
    scales = scale[None].repeat(len(rows), axis=0)
    return np.multiply(rows, scales, out=scales)


def _predictions(
    inputs: np.ndarray, positions: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    lag1, lag2 = (
        _scale_rows(inputs.take(symbols, axis=0), scale)
        for scale, symbols in zip(positions, contexts.T)
    )
    return np.add(lag1, lag2, out=lag1)


def _gradients(
    tables: Sequence[np.ndarray],
    flat_indices: np.ndarray,
    contexts: np.ndarray,
    symbols: np.ndarray,
    noise: np.ndarray,
) -> list[np.ndarray]:
    """Compute :meth:`LogBilinear.gradient` per table. Inputs may be indexed separately from outputs and biases."""
    bias, inputs, outputs, positions = tables
    predictions = _predictions(inputs, positions, contexts)
    grouped = predictions.reshape(len(noise), -1, predictions.shape[1])
    target_emb = outputs.take(symbols, axis=0)
    noise_emb = outputs.take(noise, axis=0)
    offsets = bias[:, 0] - np.float32(np.log(noise.shape[1]))
    target_error = _sigmoid(
        -np.einsum("ij,ij->i", predictions, target_emb) - offsets.take(symbols)
    )[:, None]
    noise_error = _sigmoid(
        grouped @ noise_emb.transpose(0, 2, 1)
        + offsets.take(noise)[:, None].repeat(grouped.shape[1], 1)
    )
    tiled_error = target_error.repeat(target_emb.shape[1], axis=1)
    prediction_grad = (
        tiled_error * target_emb - (noise_error @ noise_emb).reshape(target_emb.shape)
    ).astype(float)

    bias_grad = np.bincount(symbols, target_error[:, 0], len(bias)).astype(bias.dtype)
    bias_grad -= np.bincount(
        noise.ravel(), np.einsum("ijk->ik", noise_error).ravel(), len(bias)
    )
    output_grad = _scatter_add_rows(
        flat_indices[: len(outputs)], symbols, tiled_error * predictions
    ).astype(outputs.dtype)
    output_grad -= _scatter_add_rows(
        flat_indices[: len(outputs)], noise, noise_error.transpose(0, 2, 1) @ grouped
    )
    context_grads = [
        _scatter_add_rows(flat_indices[: len(inputs)], ids, prediction_grad).astype(
            inputs.dtype
        )
        for ids in contexts.T
    ]
    position_grad = np.stack(
        [np.einsum("ij->j", grad * inputs) for grad in context_grads]
    )
    return [
        bias_grad[:, None],
        np.add(*map(_scale_rows, context_grads, positions)),
        output_grad,
        position_grad,
    ]


def _slices(size: int, step: int) -> list[slice]:
    return [slice(start, start + step) for start in range(0, size, step)]


def _distinct_rows(
    contexts: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    pair_keys, inverse = np.unique(
        contexts[:, 0].astype(np.int64) * vocab_size + contexts[:, 1],
        return_inverse=True,
    )
    return np.column_stack(np.divmod(pair_keys, vocab_size)), inverse


def _compact_indices(
    size: int, *arrays: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct ids in ``arrays`` and each array remapped to indices into them. Ids must be below ``size``."""
    sorted_ids = np.concatenate(arrays, axis=None, dtype=np.int32)
    index_map = np.empty(size, np.int32)
    sorted_ids.sort()
    distinct_ids = sorted_ids.compress(
        np.append(True, sorted_ids[1:] != sorted_ids[:-1])
    ).astype(np.intp)
    index_map[distinct_ids] = np.arange(len(distinct_ids))
    return distinct_ids, [index_map.take(ids) for ids in arrays]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    flat_indices: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Scatter-add ``values`` into the given ``rows`` of a zero matrix whose elements are indexed by ``flat_indices``."""
    return np.bincount(
        flat_indices.take(rows.ravel(), axis=0).ravel(),
        values.ravel(),
        flat_indices.size,
    ).reshape(flat_indices.shape)


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``table[rows] = values``, copying each row as one contiguous block of memory."""
    row_dtype = np.dtype((np.void, table.shape[1] * table.itemsize))
    table.view(row_dtype).put(rows, values.view(row_dtype))
