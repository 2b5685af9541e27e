import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm.subword_classifier import SubwordBags
from ebbwatch.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_df, prose
from tests.support import get_physical_plan, collect_sorted

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used as test data.
INSULTS = ["grumblewort", "snarfblatter", "dunderplonk"]


def make_text_with_insults(seed, insults):
    words = random.Random(seed).choices(prose(0, 400).split(), k=80) + insults
    return " ".join(random.Random(seed).sample(words, len(words)))


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        make_text_with_insults(n, random.Random(n).choices(INSULTS, k=2 * (n % 5 == 0)))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
        (400, 0),
    ]
    return make_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "x"), (400, None)]
    ), make_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def classifier(labelled):
    return fit_toxicity(*labelled)


def test_subword_bags_count_character_ngrams_of_each_word():
    texts = ["Éa, éa b", None, "banana", ""]
    text_indices, _, counts = SubwordBags(pa.array(texts)).counts()
    for text_index, words in enumerate([["éa", "éa", "b"], [], ["banana"], []]):
        ngrams = Counter(
            f" {w} "[i : i + n]
            for w in words
            for n in range(3, 7)
            for i in range(len(w) + 3 - n)
        )
        assert sorted(counts[text_indices == text_index]) == sorted(ngrams.values())


def test_classifies_new_texts_and_unseen_misspellings(spark, classifier):
    insult_variants = [
        [],
        INSULTS[:2],
        ["GRUMBLEWORRT", "snarfb1atter!", "dunnderplonk"],
    ]
    texts = [
        make_text_with_insults(1000 + n, insult_variants[n % 3]) for n in range(90)
    ]
    actual = collect_sorted(
        score_toxicity(make_documents_df(spark, texts), classifier),
        "doc_id",
        "predicted",
    )
    assert actual == [(n, int(n % 3 > 0)) for n in range(90)]


def test_detects_toxicity_at_end_of_long_text(spark, classifier):
    clean_text = " ".join(make_text_with_insults(n, []) for n in range(600))
    docs = make_documents_df(
        spark, [clean_text, f"{clean_text} {' '.join(INSULTS * 400)}"]
    )
    assert collect_sorted(score_toxicity(docs, classifier), "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
    ]


def test_training_sample_is_independent_of_partitioning(labelled):
    docs, labels = labelled
    settings = ToxicitySettings(sample_rows=60, sample_bytes=30_000)
    baseline = fit_toxicity(docs, labels, settings)
    repartitioned = fit_toxicity(docs.repartition(7), labels.coalesce(1), settings)
    assert len(baseline.buckets) and np.array_equal(
        baseline.embeddings, repartitioned.embeddings
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, classifier):
    rows = [(None, text, "old", "old") for text in EDGE_CASE_TEXTS * 2]
    docs = make_df(
        spark,
        [*rows, (1, INSULTS[0], "", "")],
        "doc_id long, text string, score string, predicted string",
    )
    scores = dict(collect_sorted(score_toxicity(docs, classifier), "text", "score"))
    assert 0 < scores[None] == scores[""] < 0.3 < scores[INSULTS[0]] <= 1
    filtered_df = drop_toxic(docs, classifier)
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        rows
    ) and "Exchange" not in get_physical_plan(filtered_df)


def test_handles_empty_tables(spark):
    untrained = fit_toxicity(
        make_documents_df(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_sorted(
        score_toxicity(make_documents_df(spark, ["any"]), untrained), "score"
    ) == [(pytest.approx(0.1),)]
    assert score_toxicity(make_documents_df(spark, []), untrained).collect() == []
