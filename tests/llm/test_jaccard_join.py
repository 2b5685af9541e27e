import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm.collisions import build_postings, find_shared_keys
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.count_tree import CountTree, count_vectors
from ebbwatch.llm.jaccard_join import JaccardJoin
from ebbwatch.llm.runs import mix64
from ebbwatch.llm.shingle_sets import ShingleSets, Similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_df,
    least_reachable,
    prose,
    shingle_set,
    similar_pairs,
)
from tests.support import get_physical_plan, collect_sorted


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Generate duplicates, a large near-threshold cluster, transitive matches, a shared passage, ties and edge cases."""
    near_duplicates = [
        replace_random_words(prose(1, 120), seed, seed % 6) for seed in range(90)
    ]
    transitive_matches = [
        " ".join(prose(2, 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    shared_passage_texts = [f"{prose(3, 60)} {prose(100 + n, n)}" for n in range(1, 30)]
    ties = [
        prose(4, 44),
        prose(4, 34),
        prose(4, 26),
        "One Two",
        "one\ntwo",
        "one two three",
        "ha " * 50,
        "ha " * 5,
    ]
    long_texts = [prose(5, 30_000), replace_random_words(prose(5, 30_000), 0, 500)]
    texts = [
        *near_duplicates,
        *transitive_matches,
        *shared_passage_texts,
        *ties,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(n, 40) for n in range(10, 30)),
    ]
    return dict(zip(random.Random(0).sample(range(-1000, 2**40), len(texts)), texts))


@pytest.mark.parametrize("slice_texts, percent", [(128, 75), (2, 75), (5, 40)])
def test_clusters_and_pairs_match_brute_force(spark, slice_texts, percent):
    texts = make_near_duplicate_corpus()
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    edges = similar_pairs(shingles, percent)
    component_ids = least_reachable(texts, edges)

    join = JaccardJoin(
        make_documents_df(spark, texts),
        Similarity(5, percent / 100),
        slice_texts=slice_texts,
    )
    assert collect_sorted(join.classes()) == sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in texts
    )

    representative = dict(collect_sorted(join.membership()))
    assert representative == {
        a: min(b for b in shingles if shingles[b] == shingles[a])
        for a in shingles
        if shingles[a]
    }
    expected_pairs = [
        (a, b, similarity)
        for (a, b), similarity in edges.items()
        if representative[a] == a and representative[b] == b
    ]
    pairs_df = join.pairs()
    assert "hashpartitioning(task" not in get_physical_plan(
        pairs_df
    ), "tiles are shuffled once more after they were dealt"
    assert collect_sorted(pairs_df) == sorted(expected_pairs)


def test_deduplication_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text_a = prose(1, 80)
    text_b = prose(2, 80)
    text_c = prose(3, 80)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, replace_random_words(text_a, 0, 1)),
        (None, text_a),
        (None, text_a),
        (3, None),
        (4, None),
        (5, text_b),
    ]
    rows += [(6, text_b), (6, text_c), (7, text_c)]
    schema = (
        "doc_id long, text string, item int, rank int, lookup_value int, component int"
    )
    join = JaccardJoin(make_df(spark, [(*row, 9, 9, 9, 9) for row in rows], schema))
    expected_components = [
        (None, None),
        (None, None),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
        (6, 5),
        (7, 5),
    ]
    assert (
        collect_sorted(join.classes(), "doc_id", "component_id") == expected_components
    )
    expected_rows = [
        (None, text_a),
        (None, text_a),
        (1, text_a),
        (3, None),
        (4, None),
        (5, text_b),
    ]
    assert collect_sorted(join.survivors()) == [
        (*row, 9, 9, 9, 9) for row in expected_rows
    ]


def test_empty_table_returns_no_clusters(spark):
    assert JaccardJoin(make_documents_df(spark, [])).classes().collect() == []


def test_count_tree_returns_exactly_the_pairs_allowed_by_count_bound():
    shingles = ShingleSets.of_texts(
        pa.array(
            [
                text
                for text in make_near_duplicate_corpus().values()
                if shingle_set(text)
            ]
        ),
        5,
    )
    vectors = count_vectors(shingles, 256)
    overlap_bound = np.minimum(vectors[:, None], vectors).sum(axis=2, dtype=np.int64)
    candidates = np.nonzero(
        Similarity().reached(overlap_bound, shingles.sizes[:, None], shingles.sizes)
    )
    assert sorted(zip(*CountTree(vectors).search(vectors, Similarity()))) == sorted(
        zip(*candidates)
    )
    assert len(candidates[0]) < len(vectors) ** 2 / 4


@pytest.mark.parametrize("limits", [{}, {"range_postings": 10, "fanout": 8}])
def test_shared_key_counts_are_exact_with_hot_key(spark, limits):
    rng = random.Random(1)
    rows = [
        (rng.randrange(2000) if position % 3 else 0, rng.randrange(-50, 900), position)
        for position in range(3000)
    ]
    owners_by_key = defaultdict(list)
    for key, owner, _ in rows:
        owners_by_key[key].append(owner)

    def emit_postings(batches):
        for batch in batches:
            key, owner, position = (column.to_numpy() for column in batch.columns)
            yield build_postings(mix64(key.view(np.uint64)), owner, position)

    result_df = find_shared_keys(
        make_df(spark, rows, "key long, owner long, place int"),
        emit_postings,
        len(rows),
        **limits,
    )
    expected = [
        (owner, position, len(owners_by_key[key]), min(owners_by_key[key]))
        for key, owner, position in rows
    ]
    assert collect_sorted(result_df) == sorted(row for row in expected if row[2] > 1)


@pytest.mark.parametrize("task_links", [10**6, 40])
def test_connected_components_of_path_star_and_random_graphs(spark, task_links):
    rng = random.Random(2)
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(999, node) for node in range(500, 700)]
        + [(800, 800)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    assert collect_sorted(
        connected_components(make_df(spark, edges, "a long, b long"), task_links)
    ) == sorted(expected.items())
