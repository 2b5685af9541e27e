"""Check that every query with a reference SQL statement exactly matches DuckDB's result for that statement."""

import pytest

from ebbwatch.queries import (
    detection,
    detection_sql,
    evaluation,
    evaluation_sql,
    panel,
    panel_sql,
    traffic,
    traffic_sql,
    updates,
    updates_sql,
)
from tests.support import assert_same_table, data_dir, connect_duckdb

MODULES = {
    traffic: traffic_sql,
    detection: detection_sql,
    panel: panel_sql,
    evaluation: evaluation_sql,
    updates: updates_sql,
}
STATEMENTS = {
    query: getattr(sql_module, name.upper())
    for module, sql_module in MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
}
ORDER_DEPENDENT_QUERIES = [
    traffic.deep_lag_features,
    traffic.band_breach_episodes,
    detection.anomalous_series,
    panel.gapped_accounts,
    panel.repaired_snapshots,
    panel.churn_labels_by_horizon,
    panel.panel_features,
    panel.scoring_features,
    panel.account_profile_features,
    evaluation.split_cutoffs,
    evaluation.roc_curve,
    evaluation.metrics_by_segment,
    updates.route_features_refresh,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def assert_matches_sql(spark, query, input_dir):
    assert_same_table(
        query(spark, input_dir),
        connect_duckdb(input_dir).sql(STATEMENTS[query]).to_arrow_table(),
    )


@pytest.fixture(params=["generated", "awkward", "empty"])
def folder(request):
    return (
        data_dir("sf0.001")
        if request.param == "generated"
        else request.getfixturevalue(f"{request.param}_dir")
    )


@parametrize_queries(STATEMENTS)
def test_matches_sql_on_typical_and_edge_case_data(spark, query, folder):
    assert_matches_sql(spark, query, folder)


@parametrize_queries(ORDER_DEPENDENT_QUERIES)
def test_matches_sql_when_large_groups_are_split(
    spark, query, awkward_dir, split_groups_above
):
    split_groups_above(10)
    assert_matches_sql(spark, query, awkward_dir)
