"""Check that sketch estimates match exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from ebbwatch.operators import sketches
from ebbwatch.operators.evaluation import ScoreCurve
from ebbwatch.queries import (
    detection,
    evaluation,
    panel,
    panel_sql,
    traffic,
    traffic_sql,
)
from ebbwatch.schemas import MEASURES
from tests.support import data_dir, connect_duckdb, roc_auc


@pytest.fixture(params=["generated", "awkward", "empty"])
def folder(request):
    return (
        data_dir("sf0.01")
        if request.param == "generated"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def exact(input_dir, sql):
    return connect_duckdb(input_dir).sql(sql).to_arrow_table().to_pandas()


def assert_near_rank(values, estimate, probability, relative_error):
    tolerance = relative_error * len(values) + 1
    assert estimate in values
    assert (
        (values < estimate).sum() - tolerance
        <= probability * len(values)
        <= (values <= estimate).sum() + tolerance
    )


def assert_heavy_hitters(actual, exact_counts):
    exact_counts["total"] = exact_counts.groupby("interval_window_600_sec").n.transform(
        "sum"
    )
    joined = exact_counts.dropna().merge(actual, how="outer")
    matched = joined.dropna()
    assert len(matched) == len(actual) and (matched.n_requests == matched.total).all()
    assert joined.approx_requests[joined.n >= 0.01 * joined.total].notna().all()
    assert (matched.n >= 0.005 * matched.total).all()
    assert ((matched.approx_requests - matched.n).abs() <= 0.002 * matched.total).all()


def test_distinct_users(spark, folder):
    actual = traffic.approx_route_users(spark, folder).toPandas()
    counts_sql = " UNION ALL ".join(
        f"""SELECT {width} AS width, route, interval_window_{width}_sec AS bucket, count(*) AS n_requests,
            count(DISTINCT user_id) AS users
        FROM {traffic_sql.bucketed_requests_sql(width)} WHERE route IS NOT NULL GROUP BY route, bucket"""
        for width in (300, 3600, 86400)
    )
    joined = exact(folder, counts_sql).merge(actual, how="outer")
    assert ((joined.approx_users - joined.users).abs() <= 0.03 * joined.users).all()


def test_distinct_users_with_high_cardinality(spark):
    requests_df = spark.range(600_000).selectExpr(
        "id % 900 AS epoch_sec", "STRING(id DIV 3) AS user_id", "'/a' AS route"
    )
    [row] = sketches.estimate_distinct_users(
        sketches.build_user_sketches(requests_df, origin=0), 0, [3600]
    ).collect()
    assert (row["n_requests"], row["approx_users"]) == (
        600_000,
        pytest.approx(200_000, rel=0.03),
    )


def test_heavy_hitters(spark, folder):
    counts_sql = f"SELECT interval_window_600_sec, user_id, count(*) AS n FROM {traffic_sql.bucketed_requests_sql(600)} GROUP BY ALL"
    assert_heavy_hitters(
        traffic.approx_heavy_callers(spark, folder).toPandas(),
        exact(folder, counts_sql),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_expr = "CASE WHEN id % 100 < 5 THEN 'heavy' || id % 100 WHEN id % 250 = 7 THEN 'light' ELSE STRING(id) END"
    requests_df = spark.range(300_000).selectExpr(
        "0L AS epoch_sec", f"IF(id % 10 = 9, NULL, {user_expr}) AS user_id"
    )
    counts_df = (
        requests_df.groupBy("user_id")
        .count()
        .selectExpr("300L AS interval_window_600_sec", "user_id", "count AS n")
    )
    assert_heavy_hitters(
        sketches.find_heavy_hitters(requests_df).toPandas(),
        counts_df.toArrow().to_pandas(),
    )


def test_score_cutoffs(spark, folder):
    actual = detection.approx_anomaly_cutoffs(spark, folder).toPandas()
    score_expr = "-8 * user_size / (8 * user_size + list_sum(user_size_lags))"
    scores_sql = (
        f"SELECT {score_expr} AS score FROM ({traffic_sql.USER_ROUTE_FEATURES})"
    )
    scores = exact(
        folder, f"{scores_sql} WHERE user_size_lags[8] IS NOT NULL"
    ).score.to_numpy()
    assert actual.per_mille.tolist() == [3, 5, 35]
    for row in actual.itertuples():
        assert (row.n_rows, row.n_flagged) == (len(scores), (scores < row.cutoff).sum())
        if len(scores):
            assert_near_rank(
                scores, row.cutoff, row.per_mille / 1000, 1 / sketches.CUTOFF_ACCURACY
            )
        else:
            assert pd.isna(row.cutoff)


def test_measure_quantiles(spark, folder):
    actual = panel.approx_measure_quantiles(spark, folder).toPandas()
    labelled = exact(folder, panel_sql.PREPARE_PANEL)
    nonzero = (
        labelled.set_index("active_date")[list(MEASURES)].replace(0, np.nan).stack()
    )
    assert set(zip(actual.active_date, actual.measure)) == set(nonzero.index)
    for (date, measure), estimates in actual.groupby(["active_date", "measure"]):
        values = (
            labelled[measure][labelled.active_date == date]
            .replace(0, np.nan)
            .dropna()
            .to_numpy()
        )
        assert estimates.n_values.tolist() == [len(values)] * 5
        for estimate in estimates.itertuples():
            assert_near_rank(
                values,
                estimate.value,
                estimate.percent / 100,
                1 / sketches.SPREAD_ACCURACY,
            )


def test_monthly_roc_auc(spark, folder):
    actual = (
        evaluation.approx_monthly_roc_auc(spark, folder)
        .toPandas()
        .set_index("active_date")
    )
    score_expr = (
        "CASE WHEN eom_equity >= 25 THEN 25 / (25 + eom_equity) ELSE 0 END AS score"
    )
    monthly_groups = exact(
        folder, f"SELECT *, {score_expr} FROM ({panel_sql.PREPARE_PANEL})"
    ).groupby("active_date")
    assert len(actual) == monthly_groups.ngroups
    for date, group in monthly_groups:
        auc = (
            roc_auc(group.score, group.target)
            if group.target.nunique() == 2
            else np.nan
        )
        expected = [len(group), group.target.sum(), auc]
        assert actual.loc[date].iloc[:3].tolist() == pytest.approx(
            expected, abs=0.002, nan_ok=True
        )


@pytest.mark.parametrize(
    "score",
    [
        "noise + target / 3",
        "round(noise + target / 3, 1)",
        "1 + (noise + target) / 1e12",
    ],
)
def test_ranking_quality_on_large_input_with_tied_or_near_equal_scores(spark, score):
    df = spark.range(200_000).selectExpr(
        "id % 2 AS part", "INT(id % 31 = 0) AS target", "abs(sin(id)) AS noise"
    )
    scored_df = df.selectExpr("part", "target", f"{score} AS score")
    estimates = sorted(
        sketches.estimate_ranking_quality(scored_df, "part", "score").collect()
    )
    for estimate, expected in zip(
        estimates,
        sorted(ScoreCurve.of(scored_df, ["part"], "score").ranking_quality().collect()),
    ):
        assert estimate[:4] == pytest.approx(expected[:4], abs=0.002)
        assert estimate["approx_best_f1"] == pytest.approx(
            expected["best_f1"], abs=0.005
        )
