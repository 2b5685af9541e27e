import math

import numpy as np
import pytest

from ebbwatch.models.detector import (
    ROUTE_DETECTOR,
    USER_DETECTOR,
    USER_ROUTE_DETECTOR,
    Detector,
)
from ebbwatch.plans.detection import compare_detectors, run_detector, score_new_traffic
from ebbwatch.queries import detection, files, panel, updates
from ebbwatch.sources.stored import TableFolder
from tests.builders import make_requests_df
from tests.support import data_dir, get_physical_plan, collect_sorted

BUCKET = "interval_window_600_sec"


def make_steady_traffic(user, route, steps):
    counts = np.random.default_rng(len((user or "") + route)).integers(1, 4, len(steps))
    return [
        (1000 + 600 * step, user, route)
        for step, count in zip(steps, counts)
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    """Return a request history ending in a spike for one user and route, along with the detector's output."""
    rows = [
        row
        for user in "abcde"
        for route in ("/x", "/yy")
        for row in make_steady_traffic(user, route, range(40))
    ]
    history = make_requests_df(spark, rows + [(1000 + 600 * 39, "c", "/x")] * 200)
    path = str(tmp_path_factory.mktemp("detection"))
    run_detector(history, USER_ROUTE_DETECTOR, path)
    return history, TableFolder(spark, path)


@pytest.fixture(scope="module")
def by_user(spark):
    return detection.user_anomalies(spark, data_dir("sf0.001")).toPandas()


@pytest.fixture(scope="module")
def by_user_route(spark):
    return detection.user_route_anomalies(spark, data_dir("sf0.001")).toPandas()


def assert_large_sizes_are_anomalous(sizes, scores):
    assert (scores[sizes > sizes.quantile(0.99)] < scores.median()).mean() >= 0.9


def assert_valid_anomaly_scores(pdf, size_col, score_col, flag_col, contamination):
    assert pdf[score_col].between(-1, 0, inclusive="left").all()
    assert (
        (pdf[flag_col] == -1)
        == (pdf[score_col] < pdf[score_col].quantile(contamination))
    ).all()
    assert_large_sizes_are_anomalous(pdf[size_col], pdf[score_col])


def test_traffic_spike_tops_leaderboard_and_its_series_is_written(fitted):
    _, output = fitted
    assert collect_sorted(
        output.read("leaderboard"), "rank", "user_id", "route", "irregulations"
    ) == [(1, "c", "/x", 1)]
    expected = [(position, -1 if position == 32 else 1) for position in range(1, 33)]
    assert (
        collect_sorted(output.read("anomalous_series"), "position", "flag") == expected
    )


def test_saved_detector_scores_new_traffic_using_its_bucket_origin(spark, fitted):
    history, output = fitted
    new_requests = [(1000 + 600 * 40, "a", "/x")] * 300 + make_steady_traffic(
        "z", "/new", range(-8, 1)
    )
    scored_df = score_new_traffic(
        history, make_requests_df(spark, new_requests), f"{output.path}/detector"
    )
    detector = Detector.load(spark, f"{output.path}/detector")
    assert (detector.origin, detector.cutoff) == (
        1000,
        output.read("scores").first()["cutoff"],
    )
    assert collect_sorted(scored_df, "user_id", BUCKET, "known_route", "flag") == [
        ("a", 25300, True, -1),
        ("z", 1300, False, 1),
    ]


def test_filtering_alerts_evaluates_scoring_udf_once(spark, fitted):
    history, output = fitted
    spike_df = make_requests_df(spark, [(1000 + 600 * 40, "a", "/x")] * 300)
    alerts = score_new_traffic(history, spike_df, f"{output.path}/detector").where(
        "flag = -1"
    )
    assert get_physical_plan(alerts).count("ArrowEvalPython") == 1
    assert alerts.count() == 1


def test_both_detectors_match_contamination_and_score_high_traffic_as_anomalous(
    by_user, by_user_route
):
    for pdf, keys, contamination in [
        (by_user, ["user_id"], 0.035),
        (by_user_route, ["user_id", "route"], 0.003),
    ]:
        assert_valid_anomaly_scores(
            pdf,
            "user_size",
            "global_anomaly_score",
            "global_anomaly_flag",
            contamination,
        )
        anomaly_counts = (
            pdf.assign(flagged=pdf.global_anomaly_flag == -1)
            .groupby(keys)
            .flagged.transform("sum")
        )
        assert (pdf.irregulations == anomaly_counts).all()


def test_detector_agreement_matches_flags_from_both_detectors(
    spark, by_user, by_user_route
):
    keys = ["user_id", BUCKET]
    agreement = (
        detection.detector_agreement(spark, data_dir("sf0.001"))
        .toPandas()
        .set_index(keys)
    )
    user_alerts = set(by_user.query("global_anomaly_flag == -1").set_index(keys).index)
    route_alerts = set(
        by_user_route.query("global_anomaly_flag == -1").set_index(keys).index
    )
    expected = {
        "both": user_alerts & route_alerts,
        "user": user_alerts - route_alerts,
        "route": route_alerts - user_alerts,
    }
    assert (len(agreement), agreement.scored_routes.sum()) == (
        len(by_user),
        len(by_user_route),
    )
    for verdict, expected_keys in expected.items():
        assert set(agreement.index[agreement.verdict == verdict]) == expected_keys


def test_anomaly_reasons_returns_exactly_three_rows_per_alert(spark, by_user):
    reasons = detection.anomaly_reasons(spark, data_dir("sf0.001"))
    alerts = by_user.query("global_anomaly_flag == -1")[
        ["user_id", BUCKET, "global_anomaly_score"]
    ]
    expected = sorted(
        (*alert, rank) for alert in alerts.itertuples(index=False) for rank in (1, 2, 3)
    )
    assert collect_sorted(reasons, "user_id", BUCKET, "score", "rank") == expected


def test_new_traffic_is_flagged_using_historical_cutoff(spark, by_user, by_user_route):
    for query, history, contamination in [
        (detection.score_recent_traffic, by_user_route, 0.003),
        (updates.stream_user_anomalies, by_user, 0.035),
    ]:
        pdf = query(spark, data_dir("sf0.001")).toPandas()
        assert pdf.cutoff.unique() == pytest.approx(
            [history.global_anomaly_score.quantile(contamination)]
        )
        assert ((pdf.flag == -1) == (pdf.score < pdf.cutoff)).all()
        assert_large_sizes_are_anomalous(pdf.user_size, pdf.score)


def test_saved_forest_has_100_trees_with_256_samples_each(spark):
    nodes = detection.isolation_forest_fit(spark, data_dir("sf0.001"))
    samples_per_tree = nodes.where("feature IS NULL").groupBy("tree_id").sum("n_rows")
    assert collect_sorted(samples_per_tree) == [
        (tree_id, 256) for tree_id in range(100)
    ]


def test_per_series_detector_scores_peaks_of_long_series_as_anomalous(spark):
    pdf = detection.per_series_anomalies(spark, data_dir("sf0.01")).toPandas()
    series = pdf.groupby(["user_id", "route"])
    peak_is_anomalous = [
        group.anomaly_score[group.user_size.idxmax()] < group.anomaly_score.median()
        for _, group in series
        if len(group) >= 50 and (group.user_size == group.user_size.max()).sum() == 1
    ]
    assert np.mean(peak_is_anomalous) >= 0.8
    assert (
        (pdf.anomaly_flag == -1)
        == (pdf.anomaly_score < series.anomaly_score.transform("quantile", 0.005))
    ).all()


def test_detection_from_files_matches_contamination_per_detector(spark):
    summary = files.detect_anomalies_from_files(spark, data_dir("sf0.01")).toPandas()
    for name, contamination in {"user_route": 0.003, "user": 0.035}.items():
        series = summary[summary.detector == name]
        assert series.irregulations.sum() == math.ceil(
            contamination * (series.n_scored.sum() - 1)
        )
        assert (
            series.min_score[series.irregulations > 0].max()
            < series.min_score[series.irregulations == 0].min()
        )


def test_high_equity_accounts_are_outliers(spark):
    pdf = panel.account_outliers(spark, data_dir("sf0.01")).toPandas()
    assert_valid_anomaly_scores(
        pdf, "eom_equity", "anomaly_score", "anomaly_flag", 0.003
    )


@pytest.mark.parametrize(
    "query",
    [
        detection.anomaly_reasons,
        detection.detector_agreement,
        detection.per_series_anomalies,
        detection.score_recent_traffic,
        files.detect_anomalies_from_files,
        panel.account_outliers,
        updates.stream_user_anomalies,
    ],
)
def test_isolation_forest_queries_handle_edge_case_and_empty_tables(
    spark, query, awkward_dir, empty_dir
):
    edge_case_df = query(spark, awkward_dir)
    empty_df = query(spark, empty_dir)
    assert edge_case_df.collect() and not empty_df.collect()
    assert edge_case_df.dtypes == empty_df.dtypes


def test_detector_comparison_matches_written_scores(spark, tmp_path):
    user_routes = [("a", "/x"), ("bb", "/x"), ("bb", "/yy"), (None, "/anonymous")]
    rows = [
        row
        for user, route in user_routes
        for row in make_steady_traffic(user, route, range(60))
    ]
    requests_df = make_requests_df(spark, rows + [(1000 + 600 * 59, "a", "/x")] * 200)
    requests_df.toDF("Timestamp", "User", "Route").write.csv(
        str(tmp_path / "logs"), header=True
    )
    detector_configs = [
        ("user", USER_DETECTOR),
        ("route", ROUTE_DETECTOR),
        ("route", ROUTE_DETECTOR.at_width(86_400)),
    ]
    comparison_df = compare_detectors(
        spark, str(tmp_path / "logs"), detector_configs, str(tmp_path)
    )

    requests_pdf = (
        requests_df.toPandas()
        .assign(**{BUCKET: lambda pdf: pdf.epoch_sec + 300})
        .reset_index()
    )
    expected, flagged_requests = [], []
    for name, key in (("route", "route"), ("user", "user_id")):
        scores = TableFolder(spark, f"{tmp_path}/{name}_600").read("scores").toPandas()
        flagged = scores[scores.flag == -1]
        flagged_requests.append(
            set(requests_pdf.merge(flagged, on=[key, BUCKET])["index"])
        )
        scored_counts, alert_counts = (
            (pdf[key].nunique(), len(pdf), pdf.user_size.sum())
            for pdf in (scores, flagged)
        )
        expected.append(
            (
                name,
                600,
                *scored_counts,
                pytest.approx(scores.score.quantile(0.035)),
                *alert_counts,
            )
        )
    overlap_count = len(set.intersection(*flagged_requests))
    unscored_row = ("route", 86_400, 0, 0, 0, None, 0, 0, 0, 0)
    assert overlap_count > 200 and collect_sorted(comparison_df) == [
        (*expected[0], overlap_count),
        unscored_row,
        (*expected[1], overlap_count),
    ]
