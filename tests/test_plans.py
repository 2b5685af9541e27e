"""Test the physical plan properties that determine whether queries scale."""

import re

import pytest
from pyspark.sql import functions as F

from ebbwatch.incremental.tally import PartialCountTable
from ebbwatch.operators.event_features import USER_ROUTE_SERIES, event_features
from ebbwatch.operators.joins import prepare_lookup_table, prefilter_by_keys
from ebbwatch.operators.labels import get_account_history
from ebbwatch.operators.panel_features import panel_features
from ebbwatch.queries import detection, inputs, panel, traffic
from ebbwatch.sources.stored import TableFolder
from tests.support import data_dir, get_physical_plan


@pytest.fixture
def folder():
    return data_dir("sf0.001")


def test_gap_filter_labels_and_features_share_one_scan_shuffle_and_sort(spark, folder):
    plan = get_physical_plan(panel_features(inputs.account_months(spark, folder)))
    assert [
        plan.count(operator)
        for operator in ("FileScan", "Exchange ", "Sort [", "Join", "Python")
    ] == [1, 1, 1, 0, 0]


def test_requests_are_partially_aggregated_before_shuffle(spark, folder):
    plan = get_physical_plan(
        event_features(inputs.api_requests(spark, folder), USER_ROUTE_SERIES).rows()
    )
    assert [
        plan.count(operator)
        for operator in ("Exchange ", "Window [", "Expand", "Join", "Python")
    ] == [2, 1, 0, 0, 0]
    assert "partial_count" in plan.rpartition("Exchange ")[2]


def test_duplicate_and_constant_measures_add_no_lag_expressions(
    spark, folder, configure
):
    configure({"spark.sql.debug.maxToStringFields": "200"})
    assert (
        get_physical_plan(
            event_features(inputs.api_requests(spark, folder), USER_ROUTE_SERIES).rows()
        ).count("lag(")
        == 8
    )


def test_label_distribution_prunes_unused_columns(spark, folder):
    plan = get_physical_plan(panel.label_distribution(spark, folder))
    assert "struct<account_id:string,active_date:string,eom_equity:double>" in plan


def test_account_filter_is_pushed_down_to_scan(spark, folder):
    assert "EqualTo(account_id,abc)" in get_physical_plan(
        get_account_history(inputs.account_months(spark, folder), "abc")
    )


def test_top_users_use_materialised_counts_and_partial_window_group_limit(
    spark, folder
):
    plan = get_physical_plan(traffic.band_breach_top_users(spark, folder))
    assert "row_number(), 3, Partial" in plan and "epoch_sec" not in plan


def test_first_and_last_route_use_hash_aggregate_without_sorting_input(spark, folder):
    pre_shuffle_plan = get_physical_plan(
        traffic.aggregate_events(spark, folder)
    ).rpartition("Exchange ")[2]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_trimmed_control_bands_use_no_python_udfs(spark, folder):
    assert "Python" not in get_physical_plan(
        traffic.trimmed_control_bands(spark, folder)
    )


@pytest.mark.parametrize(
    "query",
    [
        traffic.request_control_bands,
        detection.anomaly_training_matrix,
        detection.score_recent_traffic,
    ],
)
def test_route_lookup_uses_broadcast_join_to_avoid_skew(
    spark, folder, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert re.findall(
        r"(\w+)Join \[route#\d+\]", get_physical_plan(query(spark, folder))
    ) == ["BroadcastHash"]


@pytest.mark.parametrize(
    ("limit", "join", "kept"),
    [(10_000, "BroadcastHashJoin", 100), (100, "SortMergeJoin", 500)],
)
def test_lookup_table_is_broadcast_only_within_size_limit(spark, limit, join, kept):
    assert join in get_physical_plan(
        spark.range(500).join(prepare_lookup_table(spark.range(100), limit), "id")
    )
    assert prefilter_by_keys(spark.range(500), spark.range(100), limit).count() == kept


def test_partial_counts_are_filtered_by_batch_keys_before_aggregation(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    count_table = PartialCountTable(TableFolder(spark, str(tmp_path)), ["bucket"])
    batch = count_table.add(
        spark.range(5, 8).selectExpr("id AS bucket", "1 AS n"), "first"
    )
    pre_aggregation_plan = get_physical_plan(
        count_table.totals(batch, [F.sum("n")])
    ).partition("partial_sum")[2]
    assert (
        "LeftSemi" in pre_aggregation_plan
        and "GreaterThanOrEqual(bucket,5)" in pre_aggregation_plan
    )
