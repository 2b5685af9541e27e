import math
from dataclasses import replace

import numpy as np
import pytest

from ebbwatch.llm.neighbours import SearchSettings, VectorSearch
from ebbwatch.llm.stable_hashing import HashFamily, HashTables, perturbation_sets
from tests.llm.corpus import make_df
from tests.support import collect_sorted

SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count, dimensions=24):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 1, (count // 30, dimensions))[
        rng.integers(count // 30, size=count)
    ]
    return (centres + rng.normal(0, 0.2, (count, dimensions))).astype("f4")


def exact_neighbours(vectors, query):
    distances = np.sqrt(np.square(vectors.astype(float) - vectors[query]).sum(axis=1))
    nearest_rows = [
        row for row in np.argsort(distances, kind="stable").tolist() if row != query
    ][:10]
    return [
        (query, rank, row, distances[row]) for rank, row in enumerate(nearest_rows, 1)
    ]


def test_probes_are_distinct_valid_and_ordered_by_hit_rate():
    perturbations = perturbation_sets(4, 1000)
    assert (
        len(np.unique(perturbations, axis=0)) == len(perturbations) == 3**4
        and not (perturbations & perturbations[:, ::-1]).any()
    )
    assert not perturbations[0].any() and perturbations[1].tolist() == [1] + [0] * 7

    rng = np.random.default_rng(1)
    family = HashFamily.random(16, 8, 4, 3.0, 81, 0)
    queries = rng.normal(0, 5, (2000, 16))
    hits = (
        family.probes(queries)
        == family.keys(queries + rng.normal(0, 0.25, queries.shape))[:, :, None]
    )
    hit_rates = [
        hits[:, :, start:stop].mean()
        for start, stop in ((0, 1), (1, 2), (2, 5), (5, 15), (15, 81))
    ]
    assert hit_rates == sorted(hit_rates, reverse=True)


def test_tuned_hash_tables_reach_high_recall_with_few_candidates():
    vectors = make_clustered_vectors(6000)
    pairs = np.array(
        [
            (query, row)
            for query in range(200)
            for _, _, row, _ in exact_neighbours(vectors, query)
        ]
    )
    family = HashFamily.tuned(*vectors[pairs[:1000].T], len(vectors), 4, 0.97, 0)

    def find_candidates(hash_family):
        tables = HashTables(hash_family, vectors)
        return {
            query: set(tables.candidates(vectors[query])) for query in range(100, 200)
        }

    multi_probe = find_candidates(family)
    single_probe = find_candidates(replace(family, steps=family.steps[:1]))
    recall, single_probe_recall = (
        np.mean([row in candidates[query] for query, row in pairs[1000:]])
        for candidates in (multi_probe, single_probe)
    )
    assert (
        recall > 0.93 > single_probe_recall
        and np.mean([len(rows) for rows in multi_probe.values()]) < len(vectors) / 10
    )


def test_search_against_brute_force_with_heavily_duplicated_vector(spark):
    vectors = make_clustered_vectors(1500)
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    search = VectorSearch(vectors_df, SearchSettings(task_values=64 * 60))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    expected = [
        row for query in range(0, 1500, 20) for row in exact_neighbours(vectors, query)
    ]
    assert collect_sorted(search.exact(queries_df)) == expected
    actual = collect_sorted(search.nearest(queries_df))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    recall = len(
        {(q, *rest) for q, _, *rest in actual}
        & {(q, *rest) for q, _, *rest in expected}
    ) / len(expected)
    assert 0.9 <= recall == pytest.approx(search.recall(queries_df))


def test_handles_edge_case_rows_ties_and_fewer_than_k_neighbours(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, -2.0]),
        (3, [1.0, 1e6]),
        (3, [1.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = make_df(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{SCHEMA}, score string, shard string",
    )
    result_df = VectorSearch(vectors_df).nearest(
        vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted(result_df) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 3.0)]


def test_empty_table_returns_no_neighbours(spark):
    empty_df = make_df(spark, [], SCHEMA)
    assert VectorSearch(empty_df).nearest(empty_df).collect() == []
