from datetime import datetime

import pytest

from ebbwatch.operators.drift import feature_drift
from ebbwatch.operators.evaluation import ScoreCurve, confusion_matrix
from ebbwatch.operators.splits import SplitRule, chronological_split
from ebbwatch.queries import evaluation
from tests.builders import make_history, make_snapshots_df
from tests.support import collect_sorted


def make_dated_df(spark, sizes):
    rows = [
        (datetime(2021, month, 1), i % 2)
        for month, size in enumerate(sizes, 1)
        for i in range(size)
    ]
    return spark.createDataFrame(rows, "active_date timestamp_ntz, target int")


def make_score_curve(spark, rows):
    return ScoreCurve.of(
        spark.createDataFrame(rows, "score double, target int"), (), "score"
    )


@pytest.fixture(scope="module")
def curve(spark):
    valid_rows = [(0.9, 1), (0.8, 0), (0.6, 0), (0.6, 1), (0.3, 0), (0.1, 0)]
    return make_score_curve(
        spark, [*valid_rows, (None, 1), (float("nan"), 1), (0.7, None), (0.7, -1)]
    )


@pytest.mark.parametrize(
    ("sizes", "rule", "expected"),
    [
        (
            [30, 30, 20, 10, 10],
            SplitRule(),
            {"train": 80, "test": 10, "validation": 10},
        ),
        ([70, 25, 5], SplitRule(), {"train": 70, "validation": 30}),
        (
            [70, 25, 5],
            SplitRule(nearest=True),
            {"train": 70, "test": 25, "validation": 5},
        ),
        (
            [70, 20, 10],
            SplitRule(nearest=True),
            {"train": 70, "test": 20, "validation": 10},
        ),
        (
            [70, 10, 20],
            SplitRule(0.7, 0.1),
            {"train": 70, "test": 10, "validation": 20},
        ),
    ],
)
def test_chronological_split_uses_exact_fractions(spark, sizes, rule, expected):
    assert (
        dict(
            chronological_split(make_dated_df(spark, sizes), rule)
            .groupBy("split")
            .count()
            .collect()
        )
        == expected
    )


def test_split_raises_when_first_date_exceeds_train_fraction(spark):
    with pytest.raises(ValueError, match="no date fits the train share"):
        chronological_split(make_dated_df(spark, [85, 15]))


@pytest.mark.parametrize(
    ("weight", "expected"), [(2.5, [("train", 1, 2.5)]), (None, []), (0, [])]
)
def test_only_churners_in_train_are_weighted(spark, weight, expected):
    weighted_df = chronological_split(
        make_dated_df(spark, [16, 2, 2]), churner_weight=weight
    ).where("weight != 1")
    assert (
        collect_sorted(weighted_df.select("split", "target", "weight").distinct())
        == expected
    )


def test_tied_scores_produce_one_curve_point(curve):
    assert collect_sorted(curve.precision_recall(), "threshold", "tp", "fp") == [
        (0.1, 2, 4),
        (0.3, 2, 3),
        (0.6, 2, 2),
        (0.8, 1, 1),
        (0.9, 1, 0),
    ]


def test_best_f1_breaks_ties_by_lowest_threshold(curve):
    assert curve.best_threshold() == 0.6
    assert collect_sorted(curve.best_f1()) == [(0.6, 2, 2, 0, 0.5, 1.0, 2 / 3)]


def test_metrics_at_a_threshold(curve):
    assert collect_sorted(curve.metrics(0.6)) == [
        (6, 2, 0.6, 2, 2, 0, 2, 2 / 3, 0.5, 1.0, 2 / 3, 0.75, 0.8125)
    ]
    assert collect_sorted(confusion_matrix(curve.metrics(0.6), ())) == [
        (0, 0, 2),
        (0, 1, 2),
        (1, 0, 0),
        (1, 1, 2),
    ]
    assert curve.metrics(None).isEmpty()


def test_roc_curve_includes_both_endpoints(curve):
    points = collect_sorted(curve.roc(), "fpr", "tpr", "threshold")
    assert (len(points), points[0], points[-1]) == (
        6,
        (0.0, 0.0, None),
        (1.0, 1.0, 0.1),
    )


def test_roc_auc_is_null_for_single_class(spark):
    metrics = make_score_curve(spark, [(0.2, 0), (0.4, 0)]).metrics(0.9)
    assert collect_sorted(
        metrics, "precision", "recall", "f1", "roc_auc_label", "roc_auc_score"
    ) == [(0, 0, 0, None, None)]


def test_lift_keeps_equal_scores_in_one_band(curve):
    assert collect_sorted(curve.lift(bands=2)) == [
        (1, 0.8, 2, 1, 0.5, 1.5),
        (2, 0.1, 4, 1, 1.0, 1.0),
    ]


def test_feature_drift_detects_scaling_sign_change_and_nulls(spark):
    drift_exprs = {"steady": "x", "grown": "x * 9", "negated": "-x", "lost": "NULL"}
    base_df = spark.range(200).selectExpr("id >= 100 AS later", "id % 100 AS x")
    features_df = base_df.selectExpr(
        "later",
        *(f"IF(later, {expr}, x) AS {name}" for name, expr in drift_exprs.items()),
    )
    psi_by_feature = dict(
        collect_sorted(
            feature_drift(features_df, list(drift_exprs), features_df.later),
            "feature",
            "stability_index",
        )
    )
    assert psi_by_feature.pop("steady") == 0
    assert min(psi_by_feature.values()) > 0.25


def test_empty_train_split_reports_zero_metrics(spark, tmp_path):
    """The first date has 41 of the 50 labelled rows, which exceeds the train fraction."""
    rows = [
        row
        for i in range(41)
        for row in make_history(f"early-{i}", [25, 0] if i < 5 else [75, 75])
    ]
    rows += [
        row
        for i in range(9)
        for row in make_history(f"late-{i}", [25, 0 if i < 3 else 50], 2)
    ]
    make_snapshots_df(spark, rows).write.parquet(f"{tmp_path}/account_months.parquet")
    assert collect_sorted(evaluation.classification_metrics(spark, str(tmp_path))) == [
        ("train", 0.5, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, None, None),
        ("validation", 0.5, 3, 6, 0, 0, 1 / 3, 1 / 3, 1.0, 0.5, 0.5, 0.5),
    ]
    assert [
        row[-1]
        for row in collect_sorted(evaluation.confusion_matrix(spark, str(tmp_path)))
    ] == [0, 0, 0, 0, 0, 6, 0, 3]
    assert collect_sorted(evaluation.roc_curve(spark, str(tmp_path))) == [
        ("train", None, 0, 0, None, None),
        ("validation", None, 0, 0, 0.0, 0.0),
        ("validation", 0.5, 3, 6, 1.0, 1.0),
    ]
