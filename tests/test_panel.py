import math

import pytest

from ebbwatch.operators import histories, labels, panel_reports, profiles
from ebbwatch.operators.cleaning import parse_panel, cast_panel_columns
from ebbwatch.operators.labels import ChurnRule, prepare_panel
from ebbwatch.operators.panel_features import (
    PanelSpec,
    panel_features,
    build_scoring_features,
)
from ebbwatch.operators.repairs import repair_snapshots
from ebbwatch.plans import panel as jobs
from ebbwatch.schemas import SNAPSHOT_HEADERS, with_standard_names
from ebbwatch.sources.stored import TableFolder
from tests.builders import make_history, make_snapshot, make_snapshots_df
from tests.support import assert_same_table, collect_sorted

PANEL = [
    *make_history("complete", [100, 25, 24, 10, 50, 60]),
    *make_history("skips", [40, 40]),
    make_snapshot("skips", 4, 40),
    *make_history("late", [30, None, 5], first_month=4),
    make_snapshot("brief", 3, 70),
    *make_history("repeats", [50, 50, 50]),
    make_snapshot("repeats", 2, 50),
]


def targets(panel_df):
    return collect_sorted(
        panel_df.selectExpr("account_id", "month(active_date)", "target")
    )


@pytest.fixture
def raw(spark):
    return make_snapshots_df(spark, PANEL)


def test_parse_panel_drops_only_rows_with_all_values_missing(spark):
    rows = [{}, {"eom_equity": math.nan}, {"eom_equity": math.inf}, {"active_date": ""}]
    assert parse_panel(make_snapshots_df(spark, rows)).count() == 2


def test_late_starts_and_early_ends_are_not_gaps(raw):
    assert collect_sorted(histories.find_gapped_accounts(cast_panel_columns(raw))) == [
        ("repeats", "repeated_month", 4, 0),
        ("skips", "missing_month", 3, 1),
    ]


def test_globally_missing_month_is_not_a_gap_for_otherwise_complete_accounts(raw):
    gapped_df = histories.find_gapped_accounts(
        cast_panel_columns(raw.where("active_date != '2021-03-31'"))
    )
    assert collect_sorted(gapped_df, "account_id") == [("repeats",), ("skips",)]


def test_dormant_and_unlabelled_rows_are_dropped(raw):
    assert targets(prepare_panel(raw)) == [
        ("complete", 1, 0),
        ("complete", 2, 1),
        ("complete", 4, 0),
        ("complete", 5, 0),
        ("late", 5, 0),
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            ChurnRule(funded_only=True),
            [("complete", 1, 0), ("complete", 2, 1), ("complete", 5, 0)],
        ),
        (
            ChurnRule(threshold=55),
            [("complete", 1, 1), ("complete", 5, 0), ("late", 5, 0)],
        ),
        (
            ChurnRule(horizon=3),
            [("complete", 1, 1), ("complete", 2, 0), ("complete", 3, 0)],
        ),
    ],
)
def test_churn_rule_is_configurable(raw, rule, expected):
    assert targets(prepare_panel(raw, rule)) == expected


def test_lags_skip_dormant_months(raw):
    features_df = panel_features(raw).where("account_id = 'complete'")
    assert collect_sorted(
        features_df, "row_no", "eom_equity_lag_1", "pred_moving_ave_eom_equity"
    ) == [
        (1, None, 100.0),
        (2, 100.0, 62.5),
        (3, 25.0, 45.0),
        (4, 10.0, 46.25),
    ]


@pytest.mark.parametrize("horizon", [1, 2])
def test_scoring_features_match_training_features(spark, horizon):
    raw_df = make_snapshots_df(spark, make_history("a", [100, 9, 8, 7, 40, 50, 60, 70]))
    rule = ChurnRule(horizon=horizon)
    columns = ["account_id", "active_date", *PanelSpec(depth=1).catalog.names()]
    scoring_df = build_scoring_features(
        raw_df.where("active_date < '2021-07'"), PanelSpec(depth=1), rule
    ).select(*columns)
    training_df = (
        panel_features(raw_df, PanelSpec(depth=1), rule)
        .where("eom_equity = 50")
        .select(*columns)
    )
    assert collect_sorted(scoring_df, "eom_equity", "eom_equity_lag_1") == [(50, 40)]
    assert_same_table(scoring_df, training_df)


def test_scoring_and_training_both_skip_dormant_months(raw):
    columns = ["account_id", "active_date", *PanelSpec().catalog.names()]
    scoring_df = build_scoring_features(raw.where("active_date < '2021-06'")).select(
        *columns
    )
    assert scoring_df.count() == 1
    assert_same_table(
        scoring_df, panel_features(raw).where("eom_equity = 50").select(*columns)
    )


def test_get_account_history_returns_labelled_rows_for_exact_id(raw):
    assert targets(labels.get_account_history(raw, "late")) == [("late", 5, 0)]
    assert labels.get_account_history(raw, "skips").isEmpty()
    assert labels.get_account_history(raw, "LATE").isEmpty()


def test_export_column_names_are_standardised(raw):
    assert (
        with_standard_names(raw.withColumnsRenamed(SNAPSHOT_HEADERS)).columns
        == raw.columns
    )


def test_build_panel_error_lists_missing_columns(raw, tmp_path):
    with pytest.raises(ValueError, match="missing: country, revenue_total"):
        jobs.build_panel(raw.drop("country", "revenue_total"), str(tmp_path))


def test_stored_features_match_catalog(spark, raw, tmp_path):
    features_df = jobs.build_panel_features(raw, str(tmp_path), PanelSpec(depth=2))
    catalog_df = TableFolder(spark, str(tmp_path)).read("catalog")
    family_counts = dict(catalog_df.groupBy("family").count().collect())
    assert family_counts == {
        "measure": 28,
        "lag": 56,
        "moving_average": 28,
        "recency": 2,
    }
    assert {name for (name,) in collect_sorted(catalog_df, "name")} < set(
        features_df.columns
    )


def test_exploration_writes_profiles_and_previews(spark, raw, tmp_path):
    jobs.build_panel(raw, str(tmp_path))
    jobs.explore_panel(spark, str(tmp_path), str(tmp_path))
    output = TableFolder(spark, str(tmp_path))
    expected_counts = {
        "panel_preview": 5,
        "snapshot_preview": 2,
        "categorical_profile": 3,
        "category_shares": 0,
    }
    assert {
        name: output.read(name).count() for name in expected_counts
    } == expected_counts


def test_mean_holdings_ignore_zeros_and_nulls(spark):
    holdings = [(0.0, None, 0), (10.0, 0.0, 1), (30.0, None, 0)]
    df = spark.createDataFrame(holdings, "some double, none double, target int")
    assert collect_sorted(
        panel_reports.summarise_holdings(df, columns=["some", "none"])
    ) == [
        ("none", 0, 0.0, None, 0.0),
        ("some", 2, 40.0, 20.0, 10.0),
    ]


def test_profiles_default_to_all_string_columns_and_break_ties_by_value(spark):
    df = spark.createDataFrame(
        [(kind, 1) for kind in [*"bbaac", None]], "kind string, n int"
    )
    counts_df = profiles.category_counts(df)
    assert collect_sorted(profiles.categorical_profile(counts_df)) == [
        ("kind", 5, 3, "a", 2)
    ]
    assert collect_sorted(profiles.category_shares(counts_df, top=2)) == [
        ("kind", 1, "a", 2, 0.4),
        ("kind", 2, "b", 2, 0.4),
    ]


def test_features_include_lag_differences_when_enabled(spark):
    features_df = panel_features(
        make_snapshots_df(spark, make_history("a", [90, 70, 60])),
        PanelSpec(depth=1, differences=True),
    )
    assert collect_sorted(features_df, "row_no", "diff_eom_equity_lag_1") == [
        (1, None),
        (2, -20.0),
    ]


def test_repair_forward_fills_and_derives_from_totals_but_never_imputes_equity(spark):
    trades = dict.fromkeys(
        ["real_stocks", "cfd_stocks", "real_crypto", "cfd_crypto", "fx_comm_ind"], 1
    ) | {"total": 9}
    rows = [
        make_snapshot("a", 1, 50, country="Peru", last_logged_in="2021-01-20"),
        make_snapshot(
            "a",
            2,
            None,
            last_logged_in="2021-09-09",
            **{f"new_trades_{name}": n for name, n in trades.items()},
        ),
        make_snapshot("a", 3, 50, channel="radio"),
    ]
    repaired_df = repair_snapshots(
        cast_panel_columns(make_snapshots_df(spark, rows)), memory=1
    )
    select_exprs = [
        "month(active_date)",
        "eom_equity",
        "country",
        "channel",
        "day(last_logged_in)",
        "new_trades_copy",
    ]
    assert collect_sorted(
        repaired_df.selectExpr(*select_exprs, "repaired_columns")
    ) == [
        (1, 50, "Peru", None, 20, None, ""),
        (2, None, "Peru", None, 20, 4, "last_logged_in,country,new_trades_copy"),
        (3, 50, None, "radio", None, None, ""),
    ]
