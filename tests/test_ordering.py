import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.operators.ordering import (
    OrderedGroups,
    with_global_row_number,
    top_n_per_group,
)
from ebbwatch.operators.quantiles import exact_quantile, with_group_quantile
from tests.support import sort_rows, collect_sorted

GROUP_SIZES = {"dominant": 150, None: 40, "small": 4, "single": 1}
GROUPS = {
    key: sorted(random.Random(size).choices(range(25), k=size))
    for key, size in GROUP_SIZES.items()
}


@pytest.fixture(
    params=[1000, 20, 2], ids=["whole", "split", "blocks_shorter_than_lags"]
)
def rows(request, spark, split_groups_above):
    split_groups_above(request.param)
    records = [
        (key, value) for key, group_values in GROUPS.items() for value in group_values
    ]
    return spark.createDataFrame(
        random.Random(0).sample(records, len(records)), "key string, value long"
    )


def test_window_operations_match_python_reference(rows):
    groups = (
        OrderedGroups.of(rows, ["key"], ["value"])
        .with_running_sums({"so_far": "value"})
        .with_neighbours({"before": ("value", -5), "after": ("value", 2)})
        .with_position("position")
        .with_totals({"total": F.sum("value")})
    )
    expected = [
        (
            key,
            value,
            running_sum,
            ([None] * 5 + group_values)[i],
            (group_values + [None] * 2)[i + 2],
            i + 1,
            sum(group_values),
        )
        for key, group_values in GROUPS.items()
        for i, (value, running_sum) in enumerate(
            zip(group_values, accumulate(group_values))
        )
    ]
    assert collect_sorted(groups.rows()) == sort_rows(expected)


def test_filter_preserves_order_of_duplicate_rows(rows):
    groups = OrderedGroups.of(rows, ["key"], ["value"]).with_neighbours(
        {"after": ("value", 1)}
    )
    filtered_groups = (
        groups.where("after % 3 != 0")
        .with_position("position")
        .with_neighbours({"echo": ("after", -1)})
    )
    expected = []
    for key, group_values in GROUPS.items():
        pairs = [
            (value, next_value)
            for value, next_value in zip(group_values, group_values[1:])
            if next_value % 3
        ]
        expected += [
            (key, *pair, i + 1, pairs[i - 1][1] if i else None)
            for i, pair in enumerate(pairs)
        ]
    assert collect_sorted(filtered_groups.rows()) == sort_rows(expected)


def test_global_row_number_ranks_all_rows(rows):
    values = sorted(
        (value for group_values in GROUPS.values() for value in group_values),
        reverse=True,
    )
    assert collect_sorted(
        with_global_row_number(rows, [F.desc("value")]), "rank", "value"
    ) == list(enumerate(values, 1))


def test_quantile_is_computed_per_group(rows):
    result_df = with_group_quantile(
        OrderedGroups.of(rows, ["key"], ["value"]), "value", 0.35, "quantile"
    )
    expected = {
        key: np.quantile(group_values, 0.35) for key, group_values in GROUPS.items()
    }
    assert dict(
        result_df.select("key", "quantile").distinct().collect()
    ) == pytest.approx(expected)


def test_skewed_group_of_duplicates_is_split_across_partitions(
    spark, split_groups_above
):
    split_groups_above(100)
    duplicates_df = spark.range(0, 4000, 1, 8).selectExpr("'same' AS key", "1 AS value")
    lagged_df = (
        OrderedGroups.of(duplicates_df, ["key"], ["value"])
        .with_neighbours({"before": ("value", -1)})
        .rows()
    )
    partition_counts = [
        row["count"]
        for row in lagged_df.groupBy(F.spark_partition_id(), "before").count().collect()
    ]
    assert sum(partition_counts) == 4000
    assert max(partition_counts) < 2000


def test_top_n_with_and_without_group_keys(spark):
    df = spark.createDataFrame(
        [("a", 3), ("a", 1), ("a", 2), ("b", 9)], "key string, value int"
    )
    assert collect_sorted(top_n_per_group(df, ["key"], ["value"], 2)) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", 9, 1),
    ]
    assert collect_sorted(top_n_per_group(df, (), [F.desc("value")], 2)) == [
        ("a", 3, 2),
        ("b", 9, 1),
    ]


@pytest.mark.parametrize("share", [0.0, 0.003, 0.5, 1.0])
@pytest.mark.parametrize(
    "shape", ["sin(id)", "round(sin(id), 1)", "IF(id < 3, id, NULL)"]
)
def test_exact_quantile_matches_numpy(spark, shape, share):
    df = spark.range(60_000).selectExpr(f"DOUBLE({shape}) AS value")
    values = df.toArrow()["value"].drop_null().to_numpy()
    assert exact_quantile(df, "value", share) == pytest.approx(
        np.quantile(values, share), abs=1e-14
    )


def test_exact_quantile_has_no_rounding_error_at_integer_rank(spark):
    assert 0.035 * 200 != 7
    assert exact_quantile(spark.range(201), "id", 0.035) == 7


def test_exact_quantile_handles_empty_input_and_rejects_invalid_probability(spark):
    assert exact_quantile(spark.range(0), "id", 0.5) is None
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantile(spark.range(5), "id", 1.5)
