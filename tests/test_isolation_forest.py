import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from ebbwatch.models.isolation_forest import (
    ForestSettings,
    IsolationForest,
    _sample_candidates,
)
from ebbwatch.models.isolation_trees import expected_path_length, grow_trees
from ebbwatch.models.series_forests import score_each_series
from ebbwatch.models.short_series import RandomBuffer, score_series_batch
from ebbwatch.operators.anomalies import flag_anomalies
from ebbwatch.operators.event_features import USER_ROUTE_SERIES, event_features
from ebbwatch.sources.stored import StoredTable
from tests.builders import make_requests_df
from tests.support import get_physical_plan, collect_sorted

FEATURES = ["x", "y", "constant"]


def make_points(count):
    rng = np.random.default_rng(0)
    kinds = rng.choice(["a", "A", "", None], count)
    points = {
        "x": rng.normal(size=count),
        "y": rng.integers(0, 3, count),
        "constant": 1,
        "kind": kinds,
    }
    return pd.DataFrame({"id": range(count), **points})


def collect_scores(forest, df):
    return dict(df.select("id", forest.score()).collect())


def trace_tree_path(nodes, tree_id, row):
    """Traverse the node table and return the row's root-to-leaf path in the given tree."""
    path = [nodes[tree_id, 0]]
    while (node := path[-1])["feature"] is not None:
        value = row.get(
            node["feature"], float(node["feature"] == f"kind={row['kind']}")
        )
        path.append(
            nodes[
                tree_id,
                node["left_id"] if value <= node["split_value"] else node["right_id"],
            ]
        )
    return path


def index_nodes(forest):
    return {
        (node["tree_id"], node["node_id"]): node for node in forest.nodes.to_pylist()
    }


def test_expected_path_lengths():
    assert expected_path_length(np.array([1, 2, 256])) == pytest.approx(
        [0, 1, 10.244771]
    )


def test_flags_outliers(spark):
    points = make_points(1001)
    points.loc[[5, 500, 900], ["x", "y"]] = [[40, 30], [-35, 50], [25, -60]]
    df = spark.createDataFrame(points)
    scored_df = df.select(
        "id", IsolationForest.fit(df, ["id"], FEATURES).score().alias("score")
    )
    assert collect_sorted(
        flag_anomalies(scored_df, 0.003).where("flag = -1"), "id"
    ) == [(5,), (500,), (900,)]
    assert scored_df.where("score < -1 OR score >= 0").isEmpty()


def test_scores_match_reference_tree_traversal(spark):
    points = make_points(400)
    df = spark.createDataFrame(points)
    forest = IsolationForest.fit(
        df, ["id"], FEATURES, ForestSettings(trees=15, feature_share=0.75), "kind"
    )
    nodes = index_nodes(forest)

    def compute_score(row):
        leaves = [trace_tree_path(nodes, tree_id, row)[-1] for tree_id in range(15)]
        mean_path_length = np.mean(
            [leaf["depth"] + expected_path_length(leaf["n_rows"]) for leaf in leaves]
        )
        return -(2 ** (-mean_path_length / expected_path_length(256)))

    assert {"kind=a", "kind=A", "kind="} < {node["feature"] for node in nodes.values()}
    assert {nodes[tree_id, 0]["n_rows"] for tree_id in range(15)} == {256}
    assert collect_scores(forest, df) == pytest.approx(
        {row["id"]: compute_score(row) for row in points.to_dict("records")}
    )


def test_feature_contributions_match_reference_tree_traversal(spark):
    points = make_points(300)
    points.loc[7, "y"] = 90
    df = spark.createDataFrame(points)
    forest = IsolationForest.fit(df, ["id"], FEATURES, ForestSettings(trees=15), "kind")
    nodes, expected = index_nodes(forest), {}
    for row in points.to_dict("records"):
        expected |= {(row["id"], feature): 0 for feature in ("x", "y", "kind")}
        for tree_id in range(15):
            for parent, child in pairwise(trace_tree_path(nodes, tree_id, row)):
                feature = parent["feature"].partition("=")[0]
                expected[row["id"], feature] += (
                    math.log2(parent["n_rows"] / child["n_rows"]) - 1
                ) / 15

    explanations = collect_sorted(forest.explain(df, ["id"]))
    assert {
        (row_id, feature): contribution
        for row_id, _, feature, _, contribution in explanations
    } == pytest.approx(expected)
    assert (7, 1, "y", 90) in [explanation[:4] for explanation in explanations]
    assert all(
        previous[4] >= current[4]
        for previous, current in pairwise(explanations)
        if previous[0] == current[0]
    )


def test_node_is_leaf_iff_rows_are_identical_or_max_depth_is_reached(spark):
    points = make_points(100).round(0)
    nodes = index_nodes(
        IsolationForest.fit(
            spark.createDataFrame(points), ["id"], FEATURES, ForestSettings(trees=20)
        )
    )
    points_by_node = {key: [] for key in nodes}
    for row in points.to_dict("records"):
        for tree_id in range(20):
            for node in trace_tree_path(nodes, tree_id, row):
                points_by_node[tree_id, node["node_id"]].append((row["x"], row["y"]))
    for key, node in nodes.items():
        assert node["n_rows"] == len(points_by_node[key]) > 0
        assert (node["feature"] is None) == (
            len(set(points_by_node[key])) == 1
            or node["depth"] == math.ceil(math.log2(100))
        )


def test_splits_are_uniform_over_allowed_non_constant_features_and_their_ranges():
    values = np.array([[0.0, 5, 0, 0, 0], [10, 5, 10, 10, 10]])
    feature_mask = np.tile([True, True, True, True, False], (6000, 1))
    nodes = grow_trees(
        values, np.tile([0, 1], (6000, 1)), feature_mask, np.random.default_rng(0)
    )
    assert Counter(nodes.column[:6000].tolist()) == pytest.approx(
        {0: 2000, 2: 2000, 3: 2000}, rel=0.08
    )
    assert np.histogram(nodes.threshold[:6000], 5, (0, 10))[0] == pytest.approx(
        1200, rel=0.1
    )


def test_large_table_is_sampled_uniformly(spark):
    forest = IsolationForest.fit(spark.range(500_000), ["id"], ["id"])
    nodes = index_nodes(forest)
    deviations = [
        nodes[tree_id, 1]["n_rows"] / 256 - nodes[tree_id, 0]["split_value"] / 500_000
        for tree_id in range(100)
    ]
    assert {nodes[tree_id, 0]["n_rows"] for tree_id in range(100)} == {256}
    assert abs(np.mean(deviations)) < 0.01


def test_forest_is_invariant_to_row_order_partitioning_and_save_load(spark, tmp_path):
    points = make_points(700)
    df = spark.createDataFrame(points)
    forest = IsolationForest.fit(df, ["id"], FEATURES, category="kind")
    refitted = IsolationForest.fit(
        spark.createDataFrame(points[::-1]).repartition(3),
        ["id"],
        FEATURES,
        category="kind",
    )
    forest.save(StoredTable(spark, str(tmp_path)))
    assert refitted.nodes.equals(forest.nodes)
    reloaded = IsolationForest.load(StoredTable(spark, str(tmp_path)))
    assert collect_scores(reloaded, df.coalesce(1)) == collect_scores(forest, df)


@pytest.mark.parametrize("count", [1, 300])
def test_identical_rows_get_neutral_score(spark, count):
    df = spark.range(count).selectExpr("id", "7 AS x")
    assert set(collect_scores(IsolationForest.fit(df, ["id"], ["x"]), df).values()) == {
        -0.5
    }


def test_fit_rejects_null_features(spark):
    with pytest.raises(PythonException, match="needs finite features"):
        IsolationForest.fit(
            spark.range(5).selectExpr("id", "nullif(id, 3) AS x"), ["id"], ["x"]
        )


def make_series_log(user, baseline, spike, length):
    counts = np.random.default_rng(baseline).integers(baseline, baseline + 3, length)
    counts[-1] = spike
    return [
        (600 * bucket, user, "/a")
        for bucket, count in enumerate(counts)
        for _ in range(count)
    ]


def collect_series_scores(spark, log):
    scored_df = score_each_series(
        event_features(make_requests_df(spark, log), USER_ROUTE_SERIES)
    )
    return collect_sorted(
        scored_df, "user_id", "score", "interval_window_600_sec", "user_size", "flag"
    )


def test_each_series_is_scored_against_its_own_baseline(spark):
    quiet_log = make_series_log("quiet", 1, 15, 70)
    scores = collect_series_scores(
        spark,
        quiet_log
        + make_series_log("busy", 40, 90, 70)
        + make_series_log("lone", 1, 50, 9),
    )
    assert [(user, size) for user, _, _, size, flag in scores if flag == -1] == [
        ("busy", 90),
        ("quiet", 15),
    ]
    assert [row[1] for row in scores if row[0] == "lone"] == [-0.5]
    assert [row for row in scores if row[0] == "quiet"] == collect_series_scores(
        spark, quiet_log
    )


def test_splitting_series_into_blocks_preserves_scores(spark, split_groups_above):
    log = make_series_log("long", 1, 15, 900) + make_series_log("short", 2, 9, 30)
    expected = collect_series_scores(spark, log)
    split_groups_above(200)
    assert collect_series_scores(spark, log) == expected


def test_trees_sample_independently_from_full_table(spark):
    row_count = 5_000_000
    candidates = _sample_candidates(
        spark.range(row_count), ["id"], row_count, ForestSettings()
    ).toPandas()
    samples = candidates.sort_values("draw").groupby("tree_id").head(256)
    assert len(samples) == 100 * 256 and samples.id.nunique() > 25_400
    assert samples.id.mean() == pytest.approx(row_count / 2, rel=0.02) and len(
        candidates
    ) < 2 * len(samples)


def test_batched_scores_match_per_series_scores():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 2, 256, *rng.integers(1, 40, 60)])
    feature_mask = rng.random((20, 11)) < 0.6
    series = [
        rng.poisson(rng.choice([0.005, 0.1, 3]), (length, 11)).astype(float)
        for length in lengths
    ]
    samples = [np.tile(np.arange(length), (20, 1)) for length in lengths]
    expected = [
        grow_trees(values, indices, feature_mask, np.random.default_rng(1)).scores(
            values
        )
        for values, indices in zip(series, samples)
    ]
    actual = score_series_batch(
        np.vstack(series), lengths, feature_mask, RandomBuffer(np.random.default_rng(1))
    )
    assert np.array_equal(actual, np.concatenate(expected))


def test_series_can_share_and_span_arrow_batches(spark, configure):
    log = [
        row
        for length in (9, 10, 30, 11, 300, 45)
        for row in make_series_log(f"user{length}", 2, 9, length)
    ]
    scored_df = score_each_series(
        event_features(make_requests_df(spark, log), USER_ROUTE_SERIES)
    )
    assert "FlatMapGroupsInArrow" not in get_physical_plan(scored_df)
    expected = collect_series_scores(spark, log)
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.execution.arrow.maxBytesPerBatch": "5k",
        }
    )
    assert collect_series_scores(spark, log) == expected
