import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from ebbwatch.llm import language_model
from ebbwatch.llm.language_model import LanguageModel, ModelSettings
from ebbwatch.llm.log_bilinear import SymbolClasses, LogBilinear, Optimiser
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    prose,
    tokenise,
)
from tests.support import collect_sorted, list_shuffle_files

VOCABULARY = prose(0, 60).split()
SETTINGS = ModelSettings(
    shard_tokens=4000, optimiser=Optimiser(batch=128), broadcast_tokens=40
)


def chain(seed):
    """Generate Markov chain text in which each word is usually followed by the next word in the vocabulary."""
    rng = random.Random(seed)
    indices = (
        np.cumsum([1 if rng.random() < 0.9 else rng.randrange(60) for _ in range(100)])
        + seed
    )
    return " ".join(VOCABULARY[index % 60] for index in indices)


TRAINING_TEXTS = [
    *map(chain, range(300)),
    *EDGE_CASE_TEXTS,
    " ".join(f"rare{n}" for n in range(9)),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_documents_df(spark, TRAINING_TEXTS), SETTINGS)


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    unigram = rng.dirichlet(np.ones(5))
    parameters = rng.normal(0, 0.5, 5 + 12 * 3)
    contexts, symbols, noise = (
        rng.integers(5, size=shape) for shape in ((6, 2), 6, (2, 4))
    )

    def log_likelihood(values):
        def log_odds(targets):
            return LogBilinear(values, unigram).scores(contexts, targets) - np.log(
                4 * unigram[targets]
            )

        noise_loss = sum(
            np.logaddexp(0, log_odds(column.repeat(3))).sum() for column in noise.T
        )
        return -np.logaddexp(0, -log_odds(symbols)).sum() - noise_loss

    numerical_gradient = [
        (log_likelihood(parameters + step) - log_likelihood(parameters - step)) / 2e-5
        for step in 1e-5 * np.eye(41)
    ]
    assert LogBilinear(parameters, unigram).gradient(
        contexts, symbols, noise
    ) == pytest.approx(numerical_gradient, abs=1e-5)


def test_scores_match_reference_softmax(spark, model):
    counts = Counter(
        token.encode() for text in TRAINING_TEXTS for token in [*tokenise(text), ""]
    )
    words = model.alphabet.words.to_pylist()
    prefixes = model.alphabet.prefixes.to_pylist()
    network = model.network

    def get_symbol_id(token):
        return (
            words.index(token)
            if token in words
            else len(words) + [*prefixes, token[:3]].index(token[:3])
        )

    symbol_counts = np.repeat([0, 1], [len(words), len(prefixes) + 1])
    np.add.at(
        symbol_counts,
        [get_symbol_id(token) for token in counts],
        [count + 1 for count in counts.values()],
    )

    *bounds, size = model.classes.bounds
    class_members = [range(start, stop) for start, stop in pairwise(bounds)]
    priors = np.array(
        [*symbol_counts, *(symbol_counts[members].sum() for members in class_members)]
    )
    assert len(class_members) > 1 and prefixes and len(priors) == size

    def compute_reference_scores(text):
        tokens = [token.encode() for token in [*tokenise(text), ""]]
        history = [0, 0]
        score = 0
        for token in tokens:
            prediction = (network.inputs[history[:-3:-1]] * network.positions).sum(
                axis=0
            )
            weights = np.exp(network.outputs @ prediction + network.bias[:, 0]) * priors
            history.append(get_symbol_id(token))
            (class_id,) = (
                n for n, members in enumerate(class_members) if history[-1] in members
            )
            probability = (
                weights[len(symbol_counts) + class_id]
                / weights[len(symbol_counts) :].sum()
            )
            probability *= weights[history[-1]] / weights[class_members[class_id]].sum()
            score += math.log10(
                probability * (counts[token] + 1) / symbol_counts[history[-1]]
            )
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(base_score),
            pytest.approx(score),
        )

    rows = [
        (None, "new"),
        (-1, chain(1)),
        (-1, chain(1)),
        *enumerate([*EDGE_CASE_TEXTS, chain(2).upper(), prose(0, 20_000)]),
    ]
    rows.append((100, "rare1 rarest"))
    docs_df = make_df(
        spark,
        [(*row, 1, 1) for row in rows],
        "doc_id long, text string, score int, row int",
    )
    actual = collect_sorted(
        model.score(docs_df), "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert actual == [
        (doc_id, *compute_reference_scores(text)) for doc_id, text in rows
    ]
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))


def test_held_out_texts_score_above_unigram_baseline_and_shuffled_texts(spark, model):
    texts = [chain(seed) for seed in range(1000, 1010)]
    texts += [" ".join(random.Random(0).sample(text.split(), 100)) for text in texts]
    _, base_score, score = np.array(
        collect_sorted(
            model.score(make_documents_df(spark, texts)),
            "doc_id",
            "base_score",
            "score",
        )
    ).T
    assert (score[:10] > base_score[:10] + 50).all() and (
        score[:10] > score[10:] + 50
    ).all()


def test_distinguishes_frequent_words_with_shared_prefix(spark):
    fillers = [
        " ".join(f"filler{n}" for n in range(start, start + 50))
        for start in range(0, 400, 50)
    ] * 320
    words = [f"same{n}" for n in range(20)]
    fitted = LanguageModel.fit(
        make_documents_df(spark, [*fillers, *[" ".join(words)] * 300]), ModelSettings()
    )
    assert set(fitted.alphabet.words.to_pylist()) == {
        b"",
        *" ".join([*fillers, *words]).encode().split(),
    }
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, 20))]
    (_, ordered_score), (_, shuffled_score) = collect_sorted(
        fitted.score(make_documents_df(spark, texts)), "doc_id", "score"
    )
    assert ordered_score > shuffled_score + 5


@pytest.mark.parametrize("scale", [10, 100])
def test_probabilities_sum_to_one_even_with_extreme_embeddings(scale):
    classes = SymbolClasses(1e4 / np.arange(1, 3001))
    network = LogBilinear.new(classes.shares, 16, 0)
    network.inputs *= scale
    network.outputs *= scale
    log_probs = network.log_probabilities(
        np.tile([7, 2500], (3000, 1)), np.arange(3000), classes
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-3)


def test_training_is_independent_of_partitioning(spark, model):
    refitted = LanguageModel.fit(
        make_documents_df(spark, TRAINING_TEXTS).repartition(7),
        replace(SETTINGS, broadcast_tokens=5),
    )
    assert np.array_equal(refitted.network.parameters, model.network.parameters)


def test_empty_tables(spark):
    untrained = LanguageModel.fit(make_documents_df(spark, []))
    actual = collect_sorted(
        untrained.score(make_documents_df(spark, ["a b"])),
        "n_tokens",
        "n_known",
        "base_score",
        "perplexity",
    )
    assert actual == [(3, 0, 0.0, pytest.approx(2, abs=0.1))]
    assert untrained.score(make_documents_df(spark, [])).collect() == []


def test_training_round_cleans_up_shuffle_files(spark, monkeypatch):
    add_average = language_model._add_average
    leaked_files = []

    def add_average_spy(*args):
        files_before = list_shuffle_files(spark)
        add_average(*args)
        leaked_files.append(list_shuffle_files(spark) - files_before)

    monkeypatch.setattr(language_model, "_add_average", add_average_spy)
    LanguageModel.fit(make_documents_df(spark, TRAINING_TEXTS[:20]), SETTINGS)
    assert leaked_files == [set()] * SETTINGS.rounds


def test_parameters_are_not_loaded_into_python_driver(spark):
    docs_df = make_documents_df(
        spark,
        [
            " ".join(f"w{n}" for n in range(start, start + 100))
            for start in range(0, 20_000, 100)
        ],
    )
    tracemalloc.start()
    fitted = LanguageModel.fit(
        docs_df, ModelSettings(min_count=1, dimensions=256, rounds=1)
    )
    scores = collect_sorted(fitted.score(docs_df), "score")
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(scores) == 200 and np.isfinite(scores).all()
    assert peak_bytes < fitted.network.parameters.nbytes / 2
