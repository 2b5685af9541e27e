"""Aggregate a request log into time series.

Series are sparse: a bucket without requests has no row. Every function here pre-aggregates before shuffling,
so a skewed user or route key reaches downstream steps as one row per bucket.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.columns import quoted
from ebbwatch.functions.times import bucket_column_name, epoch_seconds, time_bucket
from ebbwatch.schemas import ROUTE, TIME, USER, require_columns

MINUTE = 60
# Bucket widths, in seconds, used for traffic analysis.
STUDY_WIDTHS = (10, 30, 60, 180, 300)

Aggregate = str | Callable[[Column], Column]
Aggregations = Mapping[str, Sequence[Aggregate]]

BUILT_IN_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "size": lambda column: F.count("*"),
    "count": F.count,
    "nunique": F.count_distinct,
    "min": F.min,
    "max": F.max,
    "sum": F.try_sum,
    "mean": F.avg,
    "std": F.stddev_samp,
    "var": F.var_samp,
}
_ROLLUP_AGGREGATES = ("size", "count", "nunique", "min", "max", "sum", "mean")


@dataclass(frozen=True)
class TimeExtent:
    """A log's earliest and latest event times, in seconds. Bucket grids start at ``first``."""

    first: int
    last: int

    def most_buckets(self, width: int) -> int:
        """Return an upper bound on the buckets per series at this width, for any grid origin."""
        return (self.last - self.first) // width + 2


def as_request_log(
    events_df: DataFrame, time_col: str, user_col: str, route_col: str
) -> DataFrame:
    """Convert an event table to the request log schema. The time column may be numeric, string or timestamp."""
    require_columns(events_df, [time_col, user_col, route_col])
    return events_df.select(
        epoch_seconds(time_col, events_df.schema[time_col].dataType).alias(TIME),
        F.col(quoted(user_col)).cast("string").alias(USER),
        F.col(quoted(route_col)).cast("string").alias(ROUTE),
    )


def time_extent(requests_df: DataFrame) -> TimeExtent:
    """Return the log's time range, with both bounds 0 if no request has an event time."""
    min_time, max_time = requests_df.agg(F.min(TIME), F.max(TIME)).first()
    return TimeExtent(min_time or 0, max_time or 0)


def with_buckets(
    requests_df: DataFrame, widths: Sequence[int], origin: int | None = None
) -> DataFrame:
    """Add a time bucket column for each width, dropping requests with a null event time.

    Buckets align to the earliest event time, unless the ``origin`` of an existing grid is given.
    """
    if origin is None:
        origin = time_extent(requests_df).first
    bucket_exprs = {
        bucket_column_name(width): time_bucket(TIME, width, origin) for width in widths
    }
    return requests_df.where(F.isnotnull(TIME)).withColumns(bucket_exprs)


def bucket_series_requests(
    requests_df: DataFrame, dimensions: Sequence[str], width: int, origin: int | None
) -> DataFrame:
    """Assign requests to time buckets, dropping rows with a null event time or dimension."""
    not_null_sql = " AND ".join(
        f"{quoted(name)} IS NOT NULL" for name in [TIME, *dimensions]
    )
    return with_buckets(requests_df, [width], origin).where(not_null_sql)


def named_aggregates(aggregations: Aggregations) -> dict[str, tuple[str, Aggregate]]:
    """Map each output column name, such as ``user_size``, to its ``(column, aggregate)`` pair."""
    return {
        f"{column.removesuffix('_id')}_{getattr(aggregate, '__name__', aggregate)}": (
            column,
            aggregate,
        )
        for column, aggregates in aggregations.items()
        for aggregate in aggregates
    }


def aggregate_column(
    column: str, aggregate: Aggregate, dimensions: Sequence[str]
) -> Column:
    """Build an aggregate expression for a column, assuming rows are grouped by non-null ``dimensions``."""
    if aggregate == "nunique" and column in dimensions:
        return F.lit(1).cast("long")
    if not callable(aggregate) and aggregate not in BUILT_IN_AGGREGATES:
        raise ValueError(
            f"unknown aggregate {aggregate!r}; choose from {', '.join(BUILT_IN_AGGREGATES)}"
        )
    return BUILT_IN_AGGREGATES.get(aggregate, aggregate)(F.col(quoted(column)))


def aggregate_events(
    requests_df: DataFrame,
    dimensions: Sequence[str],
    width: int,
    aggregations: Aggregations,
    origin: int | None = None,
) -> DataFrame:
    """Compute the given aggregations, returning one row per series and bucket.

    Each aggregate is either a built-in name or a named function mapping a column to a Spark aggregate expression.
    ``size`` counts all rows; the others ignore nulls.
    """
    require_columns(requests_df, [TIME, *dimensions, *aggregations])
    keys = [*dimensions, bucket_column_name(width)]
    agg_specs = named_aggregates(aggregations)
    bucketed_df = bucket_series_requests(requests_df, dimensions, width, origin)
    dtypes = dict(requests_df.dtypes)
    has_string_min_max = any(
        dtypes[column] == "string" and agg in ("min", "max")
        for column, agg in agg_specs.values()
    )
    if has_string_min_max and all(
        agg in _ROLLUP_AGGREGATES for _, agg in agg_specs.values()
    ):
        return _aggregate_in_two_steps(bucketed_df, keys, agg_specs)
    agg_exprs = [
        aggregate_column(column, agg, dimensions).alias(name)
        for name, (column, agg) in agg_specs.items()
    ]
    return bucketed_df.groupBy(*keys).agg(*agg_exprs)


def _aggregate_in_two_steps(
    df: DataFrame, keys: list[str], agg_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pre-aggregate by distinct value, then roll up, so Spark does not sort the full input for string min/max."""
    dtypes = dict(df.dtypes)
    grain_cols = [
        column
        for column, agg in agg_specs.values()
        if dtypes[column] == "string" or agg == "nunique"
    ]
    partials = {"_rows": F.count("*")}
    final_exprs = []
    for index, (name, (column, agg)) in enumerate(agg_specs.items()):
        value = F.col(quoted(column))
        partial_col = f"_part_{index}"
        count_col = f"_present_{index}"
        is_integral = dtypes[column].endswith("int")
        if agg == "size":
            final_expr = F.sum("_rows")
        elif agg == "count":
            partials[count_col], final_expr = F.count(value), F.sum(count_col)
        elif agg == "mean":
            partials[count_col], partials[partial_col] = F.count(value), F.sum(
                value.cast("double")
            )
            final_expr = F.try_divide(F.sum(partial_col), F.sum(count_col))
        elif agg == "sum":
            partials[partial_col] = F.sum(
                value.cast("decimal(20)") if is_integral else value
            )
            final_expr = (
                F.sum(partial_col).try_cast("long")
                if is_integral
                else F.sum(partial_col)
            )
        elif column in grain_cols:
            final_expr = BUILT_IN_AGGREGATES[agg](value)
        else:
            partials[partial_col], final_expr = BUILT_IN_AGGREGATES[agg](
                value
            ), BUILT_IN_AGGREGATES[agg](partial_col)
        final_exprs.append(final_expr.alias(name))
    grouped = df.groupBy(*map(quoted, dict.fromkeys([*keys, *grain_cols])))
    return (
        grouped.agg(*(partial.alias(name) for name, partial in partials.items()))
        .groupBy(*keys)
        .agg(*final_exprs)
    )


def route_series(
    requests_df: DataFrame, width: int = MINUTE, origin: int | None = None
) -> DataFrame:
    """Count requests (``n_requests``) and distinct users (``n_users``) per route and bucket."""
    series_df = aggregate_events(
        requests_df, [ROUTE], width, {USER: ["size", "nunique"]}, origin
    )
    return series_df.withColumnsRenamed(
        {"user_size": "n_requests", "user_nunique": "n_users"}
    )


def route_series_at_widths(
    requests_df: DataFrame,
    widths: Sequence[int] = STUDY_WIDTHS,
    origin: int | None = None,
) -> DataFrame:
    """Compute :func:`route_series` at several widths without shuffling the log once per width.

    Requests are pre-aggregated into slots whose length divides every width. A user is counted only in their
    first slot of each bucket, which makes the distinct counts additive.
    """
    if origin is None:
        origin = time_extent(requests_df).first
    slot_width = math.gcd(*widths)
    cycle_width = math.lcm(*widths)
    slot_start = (F.col(bucket_column_name(slot_width)) - (slot_width + 1) // 2).alias(
        "slot"
    )
    slot_counts_df = (
        bucket_series_requests(requests_df, [ROUTE], slot_width, origin)
        .groupBy(ROUTE, USER, slot_start)
        .count()
    )
    cycle_window = Window.partitionBy(
        ROUTE, USER, time_bucket("slot", cycle_width, origin)
    ).orderBy("slot")

    def count_first_seen_users(width: int) -> Column:
        seen_in_bucket = time_bucket("previous", width, origin).eqNullSafe(
            time_bucket("slot", width, origin)
        )
        return F.count_if(F.isnotnull(USER) & ~seen_in_bucket).alias(f"new_at_{width}")

    def build_bucket_struct(width: int) -> Column:
        return F.struct(
            F.lit(width).alias("width"),
            time_bucket("slot", width, origin).alias("bucket"),
            F.col(f"new_at_{width}").alias("n_users"),
        )

    return (
        slot_counts_df.withColumn("previous", F.lag("slot").over(cycle_window))
        .groupBy(ROUTE, "slot")
        .agg(F.sum("count").alias("n_requests"), *map(count_first_seen_users, widths))
        .select(
            ROUTE, "n_requests", F.inline(F.array(*map(build_bucket_struct, widths)))
        )
        .groupBy("width", ROUTE, "bucket")
        .agg(F.sum("n_requests").alias("n_requests"), F.sum("n_users").alias("n_users"))
    )


def log_profile(requests_df: DataFrame) -> DataFrame:
    """Return a one-row profile of the log: row count, time range, null counts, cardinalities and duplicate count."""

    def sum_or_zero(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    def count_nulls(column: str) -> Column:
        return sum_or_zero(F.when(F.isnull(column), F.col("count")))

    user_route_stats_df = (
        requests_df.groupBy(TIME, USER, ROUTE)
        .count()
        .groupBy(USER, ROUTE)
        .agg(
            F.sum("count").alias("count"),
            F.count("*").alias("n_distinct"),
            F.min(TIME).alias("first_sec"),
            F.max(TIME).alias("last_sec"),
            count_nulls(TIME).alias("null_times"),
        )
    )
    return user_route_stats_df.agg(
        sum_or_zero("count").alias("n_rows"),
        F.min("first_sec").alias("first_sec"),
        F.max("last_sec").alias("last_sec"),
        sum_or_zero("null_times").alias("null_times"),
        count_nulls(USER).alias("null_users"),
        count_nulls(ROUTE).alias("null_routes"),
        F.count_distinct(USER).alias("n_users"),
        F.count_distinct(ROUTE).alias("n_routes"),
        (sum_or_zero("count") - sum_or_zero("n_distinct")).alias("n_repeats"),
    )
