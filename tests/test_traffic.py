import pytest
from pyspark.sql import functions as F

from ebbwatch.operators import bands, encoding, events, rates
from ebbwatch.operators.event_features import (
    ROUTE_SERIES,
    USER_ROUTE_SERIES,
    SeriesSpec,
    event_features,
)
from ebbwatch.operators.features import (
    DIFFERENCE,
    LAG,
    MOVING_AVERAGE,
    select_feature_columns,
)
from ebbwatch.plans.traffic import build_event_features, build_training_matrix
from ebbwatch.sources.stored import TableFolder
from tests.builders import make_requests_df
from tests.support import collect_sorted

LOG = [
    (1000, "u1", "/a"),
    (1010, "u2", "/a"),
    (1029, "u1", "/a"),
    (1030, "u1", "/a"),
    (1095, "u3", "/a"),
    (1100, None, "/a"),
    (1031, "u1", "/b"),
    (1120, None, "/b"),
    (1040, "u2", None),
    (None, "u2", "/a"),
]


def make_requests_per_minute(spark, counts, route="/a"):
    return make_requests_df(
        spark,
        [
            (60 * minute, f"u{n}", route)
            for minute, count in enumerate(counts)
            for n in range(count)
        ],
    )


def test_window_features_skip_missing_buckets(spark):
    features_df = event_features(make_requests_df(spark, LOG), ROUTE_SERIES).rows()
    columns = ["user_size_lag_1", "diff_user_size_lag_1", "pred_moving_ave_user_size_3"]
    assert collect_sorted(features_df, *features_df.columns[:5], *columns) == [
        ("/a", 1015, 3, 2, 1.5, None, None, 3.0),
        ("/a", 1045, 1, 1, 1.0, 3, -2, 2.0),
        ("/a", 1105, 2, 1, 2.0, 1, 1, 2.0),
        ("/b", 1045, 1, 1, 1.0, None, None, 1.0),
        ("/b", 1135, 1, 0, None, 1, 0, 1.0),
    ]


@pytest.mark.parametrize(
    ("depth", "length", "average"),
    [(10, 3, 11.0), (2, 5, 11.0), (11, 12, 6.5), (3, 1, 12.0)],
)
def test_moving_averages_use_most_recent_lags_up_to_depth(
    spark, depth, length, average
):
    spec = SeriesSpec(width=60, depth=depth, average_lengths=[length])
    last_row = (
        event_features(make_requests_per_minute(spark, range(1, 13)), spec)
        .rows()
        .where("user_size = 12")
        .first()
    )
    assert last_row[f"pred_moving_ave_user_size_{length}"] == average
    assert last_row["diff_user_size_lag_2"] == 2


@pytest.mark.parametrize("aggregates", [["nunique"], ["nunique", "size"]])
def test_constant_measure_has_lags_and_warm_up_with_or_without_size_aggregate(
    spark, aggregates
):
    spec = SeriesSpec(width=60, aggregations={"route": aggregates}, depth=2)
    features = event_features(make_requests_per_minute(spark, [4, 5, 6]), spec)
    assert features.rows().columns == [*spec.keys, *spec.catalog.names()]
    assert collect_sorted(
        features.rows(), "route_nunique_lag_1", "route_nunique_lag_2"
    ) == [(None, None), (1, None), (1, 1)]
    assert collect_sorted(
        features.model_rows(), spec.bucket, "diff_route_nunique_lag_2"
    ) == [(150, 0)]


def test_catalog_lists_features_by_family_and_source():
    catalog = USER_ROUTE_SERIES.catalog
    assert (len(ROUTE_SERIES.catalog.names()), len(catalog.names())) == (41, 81)
    assert [
        len(catalog.names(family)) for family in (LAG, DIFFERENCE, MOVING_AVERAGE)
    ] == [32, 32, 12]
    assert catalog.names(LAG, source="route_size")[:2] == [
        "route_size_lag_1",
        "route_size_lag_2",
    ]
    with pytest.raises(ValueError, match="unknown feature families"):
        catalog.names("lags")


@pytest.mark.parametrize(
    "settings",
    [{"depth": 0}, {"average_lengths": [0]}, {"aggregations": {"route": ["mode"]}}],
)
def test_invalid_specs_raise_value_error(spark, settings):
    with pytest.raises(ValueError):
        event_features(make_requests_df(spark, LOG), SeriesSpec(**settings))


def test_feature_table_is_written_with_catalog_and_origin(spark, tmp_path):
    build_event_features(make_requests_df(spark, LOG), ROUTE_SERIES, str(tmp_path))
    output = TableFolder(spark, str(tmp_path))
    catalog_names = [
        name for _, name in collect_sorted(output.read("catalog"), "position", "name")
    ]
    assert catalog_names == output.read("features").columns[2:]
    assert output.table("features").properties() == {"origin": 1000}


def test_aggregate_events_accepts_custom_named_function(spark):
    def spread(column):
        return F.max(column) - F.min(column)

    series_df = events.aggregate_events(
        make_requests_df(spark, LOG), ["route"], 600, {"epoch_sec": [spread]}
    )
    assert collect_sorted(series_df, "route", "epoch_sec_spread") == [
        ("/a", 100),
        ("/b", 89),
    ]


def test_multi_width_series_match_single_width_series_for_coprime_widths(spark):
    requests_df = make_requests_df(spark, LOG)
    expected = [
        (width, *row)
        for width in (7, 45)
        for row in collect_sorted(events.route_series(requests_df, width))
    ]
    assert (
        collect_sorted(events.route_series_at_widths(requests_df, [7, 45])) == expected
    )


def test_event_table_converts_to_request_log_schema(spark):
    clicks_df = spark.sql(
        "SELECT TIMESTAMP_NTZ'1970-01-01 00:01:00.5' AS at, 7 AS who, 'view' AS what"
    )
    assert collect_sorted(events.as_request_log(clicks_df, "at", "who", "what")) == [
        (60, "7", "view")
    ]


def test_control_bands_use_population_stddev_and_do_not_flag_constant_series(spark):
    bands_df = bands.control_bands(
        events.route_series(make_requests_df(spark, LOG), 30), "n_requests", 30
    )
    varying_row, constant_row = collect_sorted(
        bands_df.drop("interval_window_30_sec", "bucket_time", "n_requests").distinct()
    )
    assert varying_row == pytest.approx(
        ("/a", 2, 0.816497, 0.399667, 3.600333, False), abs=1e-6
    )
    assert constant_row == ("/b", 1.0, 0.0, 1.0, 1.0, False)


def test_trimmed_bands_detect_outlier_masked_by_larger_outlier(spark):
    series_df = events.route_series(
        make_requests_per_minute(spark, [2] * 20 + [9, 200])
    )
    assert collect_sorted(bands.trimmed_bands(series_df, "n_requests")) == [
        ("/a", 22, 20, 2, 2.0, 0.0, 2.0, 2.0)
    ]


def test_breach_episode_ends_on_missing_bucket_or_direction_change(spark):
    series_df = events.route_series(
        make_requests_per_minute(spark, [10] * 40 + [19, 20, 0, 19, 1, 2])
    )
    assert collect_sorted(
        bands.breach_episodes(bands.control_bands(series_df, "n_requests"))
    ) == [
        ("/a", 2430, 2490, "above", 2, 39, 20),
        ("/a", 2610, 2610, "above", 1, 19, 19),
        ("/a", 2670, 2730, "below", 2, 3, 1),
    ]


def test_last_histogram_bin_includes_upper_edge(spark):
    histogram_df = rates.rate_histogram(
        spark.range(11).selectExpr("DOUBLE(id) AS rate")
    )
    assert [
        n_users for _, n_users in collect_sorted(histogram_df, "bin", "n_users")
    ] == [1] * 9 + [2]


def test_histogram_centers_unit_range_on_identical_rates(spark):
    histogram_rows = collect_sorted(
        rates.rate_histogram(spark.range(4).selectExpr("3D AS rate"), bins=2)
    )
    assert histogram_rows == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 4)]


def test_one_hot_distinguishes_case_and_whitespace_and_encodes_unseen_values_as_zeros(
    spark,
):
    vocabulary = encoding.vocabulary(
        spark.createDataFrame([("b",), ("B",), ("b ",), (None,)], "route string"),
        "route",
    )
    encoded_df = encoding.one_hot(
        spark.createDataFrame([("b",), ("new",)], "route string"), "route", vocabulary
    )
    assert collect_sorted(encoded_df) == [("b", 1, [0, 1, 0]), ("new", None, [0, 0, 0])]


def test_build_training_matrix_writes_sorted_feature_order(spark, tmp_path):
    requests = [
        (600 * step, "u", route)
        for route, length in {"/long": 10, "/short": 8}.items()
        for step in range(length)
    ]
    matrix_df = build_training_matrix(make_requests_df(spark, requests), str(tmp_path))
    feature_order = [
        name
        for _, name in collect_sorted(
            TableFolder(spark, str(tmp_path)).read("feature_order"), "position", "name"
        )
    ]
    assert (
        collect_sorted(matrix_df, "route", "route_indicators") == [("/long", [1])] * 2
    )
    assert feature_order == sorted([*USER_ROUTE_SERIES.catalog.names(), "route=/long"])


def test_select_feature_columns_drops_keys_and_sorts_by_name(spark):
    assert select_feature_columns(
        spark.sql("SELECT 1 AS z, 2 AS key, 3 AS `a.b`"), ["key"]
    ).columns == ["a.b", "z"]
