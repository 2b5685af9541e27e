"""A fastText-style text classifier: averaged character n-gram embeddings followed by a linear softmax layer.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification", with the subwords of Bojanowski et al.,
"Enriching Word Vectors with Subword Information" (both 2017). An out-of-vocabulary word, such as a new
misspelling, is still represented by the n-grams that it shares with known words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ebbwatch.llm.runs import (
    bounds_from_lengths,
    mix64,
    sequence_indices,
    concat_ranges,
    run_sums,
)
from ebbwatch.llm.words import SPLIT_ON_PUNCTUATION, Words

BUCKETS = 2**22
SUBWORD_LENGTHS = range(3, 7)

# Means are scaled per 1,000 subwords so that informative embeddings have roughly unit norm.
_MEAN_SCALE = 1000.0
_HASH_BASE = 0x100000001B3
# Prior probability of each label.
_PRIOR = (0.9, 0.1)


class SubwordBags:
    """Hashed character n-grams for a batch of texts. N-grams are extracted once per distinct word."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        words = Words(texts, SPLIT_ON_PUNCTUATION)
        encoded = words.spellings().dictionary_encode()
        self._bounds = words.bounds
        self._word = encoded.indices.to_numpy()
        self._distinct = len(encoded.dictionary)
        self._owner, self._bucket = _hash_subwords(encoded.dictionary.to_pylist())
        self.sizes = run_sums(
            np.bincount(self._owner, minlength=self._distinct)[self._word], self._bounds
        )

    def counts(
        self, bucket_index: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text, bucket, count) arrays sorted by text. ``bucket_index`` remaps buckets; -1 drops a bucket."""
        subword_rows = (
            self._bucket if bucket_index is None else bucket_index[self._bucket]
        )
        word_row_keys = np.sort(
            (self._owner * BUCKETS + subword_rows)[subword_rows >= 0]
        )
        lengths = np.bincount(word_row_keys // BUCKETS, minlength=self._distinct)
        rows = (
            word_row_keys[
                concat_ranges(
                    bounds_from_lengths(lengths)[self._word], lengths[self._word]
                )
            ]
            % BUCKETS
        )
        text_ids = sequence_indices(run_sums(lengths[self._word], self._bounds))
        text_row_keys, counts = np.unique(text_ids * BUCKETS + rows, return_counts=True)
        return text_row_keys // BUCKETS, text_row_keys % BUCKETS, counts

    def shares(self, bucket_index: np.ndarray) -> "Bags":
        """Return the weight of each indexed subword in each text's mean embedding."""
        text_ids, rows, counts = self.counts(bucket_index)
        bounds = np.searchsorted(text_ids, np.arange(len(self.sizes) + 1))
        return Bags(bounds, rows, _MEAN_SCALE * counts / self.sizes[text_ids])


@dataclass(frozen=True)
class Bags:
    """A sparse (CSR) matrix of texts by embedding rows. Entries for text ``t`` are at ``bounds[t]:bounds[t + 1]``."""

    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return each text's weighted sum of ``values``, which holds one vector per embedding row."""
        return np.column_stack(
            [
                run_sums(column.take(self.rows) * self.weights, self.bounds)
                for column in values.T
            ]
        )

    def spread(self, values: np.ndarray, n_rows: int) -> np.ndarray:
        """Return each embedding row's weighted sum of per-text vectors. This is the transpose of :meth:`means`."""
        weighted_columns = (
            np.repeat(column, np.diff(self.bounds)) * self.weights
            for column in values.T
        )
        return np.column_stack(
            [np.bincount(self.rows, weighted, n_rows) for weighted in weighted_columns]
        )


class TrainingExamples(NamedTuple):
    """A batch of training texts with their binary labels and sample weights."""

    bags: Bags
    labels: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for full-batch Adam on cross-entropy loss. ``sparsity`` shrinks embedding norms towards zero."""

    dimensions: int = 8
    steps: int = 200
    rate: float = 0.02
    sparsity: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary softmax classifier with ``embeddings`` for the given ``buckets``. All other embeddings are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        buckets: np.ndarray,
        batches: Sequence[TrainingExamples],
        settings: TrainingSettings,
    ) -> "SubwordClassifier":
        """Jointly train the embeddings and softmax layer. The examples index subwords by position in ``buckets``."""
        rng = np.random.default_rng(settings.seed)
        n_examples = sum(len(batch.labels) for batch in batches)
        weight_by_label = sum(
            (np.bincount(batch.labels, batch.weights, 2) for batch in batches),
            np.zeros(2),
        )
        total_weight = weight_by_label.sum() or 1.0
        model = cls(
            buckets,
            rng.normal(0, 1e-3, (len(buckets), settings.dimensions)),
            rng.normal(0, settings.dimensions**-0.5, (settings.dimensions, 2)),
            np.log(n_examples * weight_by_label / total_weight + _PRIOR),
        )
        penalty = settings.sparsity / np.sqrt(max(n_examples, 1))
        optimizers = [
            _Adam(params, settings.rate)
            for params in (model.embeddings, model.output, model.bias)
        ]
        for _ in range(settings.steps):
            logit_grad = np.zeros((len(buckets), 2))
            bias_grad = np.zeros(2)
            logits = model.embeddings @ model.output
            for bags, labels, weights in batches:
                errors = (
                    weights[:, None]
                    / total_weight
                    * (_softmax(bags.means(logits) + model.bias) - np.eye(2)[labels])
                )
                logit_grad += bags.spread(errors, len(buckets))
                bias_grad += errors.sum(axis=0)
            gradients = (
                logit_grad @ model.output.T,
                model.embeddings.T @ logit_grad + penalty * model.output,
                bias_grad,
            )
            step_sizes, *_ = [
                optimizer.step(gradient)
                for optimizer, gradient in zip(optimizers, gradients)
            ]
            norms = np.linalg.norm(model.embeddings, axis=1, keepdims=True)
            model.embeddings[:] *= np.maximum(
                1 - penalty * step_sizes / np.maximum(norms, 1e-12), 0
            )
        is_nonzero = model.embeddings.any(axis=1)
        return cls(
            buckets[is_nonzero], model.embeddings[is_nonzero], model.output, model.bias
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1. The output layer commutes with averaging, so it is applied first."""
        bags = SubwordBags(texts).shares(build_bucket_index(self.buckets))
        return _softmax(bags.means(self.embeddings @ self.output) + self.bias)[:, 1]


def build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup array mapping each bucket to its position in ``buckets``, or -1 if absent."""
    bucket_index = np.full(BUCKETS, -1, np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates an array in place, with one step size per vector."""

    def __init__(self, params: np.ndarray, rate: float):
        self._values = params
        self._rate = rate
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * np.mean(
            gradient**2, axis=-1, keepdims=True
        )
        step_sizes = self._rate / (
            np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        )
        self._values -= step_sizes * self._mean / (1 - 0.9**self._steps)
        return step_sizes


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _hash_subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each n-gram. Surrounding spaces act as word boundary markers."""
    text = b" ".join([b"", *words, b""]).decode(errors="replace").lower()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    is_word_char = code_points != ord(" ")
    word_ids = np.cumsum(~is_word_char) - 1
    hashes = code_points[:-1] * _HASH_BASE + code_points[1:]
    within_word = np.ones(len(code_points) - 1, bool)
    ngrams = []
    for length in SUBWORD_LENGTHS:
        hashes = hashes[:-1] * _HASH_BASE + code_points[length - 1 :]
        within_word = within_word[:-1] & is_word_char[length - 2 : -1]
        starts = np.flatnonzero(within_word)
        ngrams.append(
            (word_ids[starts], (mix64(hashes[starts]) % BUCKETS).astype(np.int64))
        )
    return tuple(np.concatenate(parts) for parts in zip(*ngrams))
