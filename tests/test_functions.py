import math
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ebbwatch.functions import numbers, times


def apply_to_values(spark, function, values, data_type):
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(
        [(value,) for value in values], f"`odd/name` {data_type}"
    )
    return [row[0] for row in df.select(function("odd/name")).collect()]


def assert_function_results(spark, function, expected, data_type="string"):
    assert apply_to_values(spark, function, list(expected), data_type) == list(
        expected.values()
    )


def assert_parser_results(spark, parser, expected):
    assert_function_results(spark, lambda name: parser(F.col(name)), expected)


@pytest.mark.parametrize(
    ("width", "expected"),
    [
        (30, {1000: 1015, 1029: 1015, 1030: 1045, 999: 985, -1: -5}),
        (5, {1000: 1003}),
        (1, {1000: 1001}),
    ],
)
def test_time_buckets_are_half_open_on_both_sides_of_origin(spark, width, expected):
    assert_function_results(
        spark,
        lambda name: times.time_bucket(name, width, origin=1000),
        expected,
        "long",
    )


def test_time_bucket_avoids_int64_overflow(spark):
    assert_function_results(
        spark,
        lambda name: times.time_bucket(name, 10, -9 * 10**18),
        {9 * 10**18 + 7: 9 * 10**18 + 5},
        "long",
    )


def test_time_bucket_rejects_zero_width():
    with pytest.raises(ValueError, match="at least one second"):
        times.time_bucket("t", 0, 0)


def test_epoch_to_timestamp_uses_utc_and_returns_null_out_of_range(spark):
    expected = {
        1615689000: datetime(2021, 3, 14, 2, 30),
        253402300799: datetime(9999, 12, 31, 23, 59, 59),
        253402300800: None,
        -62135596801: None,
        2**63 - 1: None,
    }
    assert_function_results(spark, times.epoch_to_timestamp, expected, "long")


@pytest.mark.parametrize(
    ("value", "seconds"),
    [
        ("12.9D", 12),
        ("'12.9'", 12),
        ("'soon'", None),
        ("7", 7),
        ("TIMESTAMP_NTZ'1970-01-02 00:00:01.9'", 86401),
        ("TIMESTAMP'1970-01-02 00:00:01.9Z'", 86401),
        ("DATE'1970-01-02'", 86400),
    ],
)
def test_epoch_seconds_converts_supported_types_to_whole_seconds(spark, value, seconds):
    df = spark.sql(f"SELECT {value} AS moment")
    assert (
        df.select(times.epoch_seconds("moment", df.schema["moment"].dataType)).first()[
            0
        ]
        == seconds
    )


def test_parse_date_accepts_only_the_two_default_formats(spark):
    invalid = [
        "",
        "2021-1-31",
        "2021-02-29",
        "2021-01-31T00:00:00",
        "2021-01-31 23:59:60",
        "2021-01-31\n",
        None,
    ]
    valid = {
        "2020-02-29": datetime(2020, 2, 29),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
    }
    assert_function_results(spark, times.parse_date, dict.fromkeys(invalid) | valid)


def test_parse_date_accepts_custom_format(spark):
    expected = {"31/01/2021": datetime(2021, 1, 31), "2021-01-31": None}
    assert_function_results(
        spark, lambda name: times.parse_date(name, "dd/MM/yyyy"), expected
    )


def test_strict_parse_date_accepts_nulls_and_rejects_malformed_dates(spark):
    assert_function_results(
        spark,
        lambda name: times.parse_date(name, strict=True),
        {None: None, "2021-01-31": datetime(2021, 1, 31)},
    )
    with pytest.raises(
        SparkRuntimeException, match="unreadable date in odd/name: soon"
    ):
        apply_to_values(
            spark, lambda name: times.parse_date(name, strict=True), ["soon"], "string"
        )


def test_elapsed_days_round_down(spark):
    start_times = [
        datetime(2021, 1, 30, 18),
        datetime(2021, 1, 31, 6),
        datetime(2021, 1, 29),
        None,
    ]
    pairs = [(start, datetime(2021, 1, 31)) for start in start_times]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    assert [row[0] for row in df.select(times.elapsed_days("a", "b")).collect()] == [
        0,
        -1,
        2,
        None,
    ]


def test_month_index_is_consecutive_across_year_boundary(spark):
    december, january = apply_to_values(
        spark, times.month_index, [date(2020, 12, 1), date(2021, 1, 31)], "date"
    )
    assert january - december == 1


def test_non_finite_values_become_null(spark):
    assert_function_results(
        spark,
        numbers.finite,
        {math.nan: None, math.inf: None, -math.inf: None, -1e308: -1e308},
        "double",
    )


def test_mean_ignores_nulls_and_ratio_handles_zero_denominator(spark):
    df = spark.createDataFrame(
        [(1, None, 4), (None, None, None)], "a long, b long, c long"
    )
    result_df = df.select(
        numbers.mean_of_non_null(["a", "b", "c"]),
        numbers.ratio_or_zero(F.col("a"), F.lit(0)),
    )
    assert list(map(tuple, result_df.collect())) == [(2.5, 0.0), (None, 0.0)]
