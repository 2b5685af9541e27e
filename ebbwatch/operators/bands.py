"""Control bands: the expected range of a route's per-bucket counts around their mean."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import as_fraction
from ebbwatch.functions.times import bucket_column_name, epoch_to_timestamp
from ebbwatch.operators.events import MINUTE, bucket_series_requests
from ebbwatch.operators.joins import prepare_lookup_table
from ebbwatch.operators.ordering import OrderedGroups, top_n_per_group
from ebbwatch.schemas import ROUTE, USER
from ebbwatch.sources.scratch import materialise

# Band half-width in standard deviations; covers 95% of a normal distribution.
DEVIATIONS = 1.96

_EXACT_INTEGER_TYPE = "decimal(38)"


def route_bands(
    series_df: DataFrame, value_col: str, n_std: float = DEVIATIONS
) -> DataFrame:
    """Compute the ``mean``, population ``std``, ``lower_band`` and ``upper_band`` of a count column per route.

    The sums are exact, so the bands are independent of partitioning and a constant series has zero variance.
    """
    decimal_value = F.col(value_col).cast("decimal(18)")
    count = F.count(value_col)
    scaled_variance = F.sum(decimal_value * decimal_value) * count - F.sum(
        decimal_value
    ) * F.sum(decimal_value)
    stats_df = series_df.groupBy(ROUTE).agg(
        (F.sum(value_col) / count).alias("mean"),
        (F.sqrt(scaled_variance) / count).alias("std"),
    )
    return stats_df.withColumns(_band_edges(n_std))


def control_bands(
    series_df: DataFrame,
    value_col: str,
    bucket_width: int = MINUTE,
    n_std: float = DEVIATIONS,
) -> DataFrame:
    """Return each bucket with its timestamp, its route's bands, and whether it is strictly outside them.

    ``series_df`` is scanned twice.
    """
    bucket_col = bucket_column_name(bucket_width)
    points_df = series_df.select(
        ROUTE,
        bucket_col,
        epoch_to_timestamp(bucket_col).alias("bucket_time"),
        value_col,
    )
    is_outside = ~F.col(value_col).between(F.col("lower_band"), F.col("upper_band"))
    bands_df = prepare_lookup_table(route_bands(series_df, value_col, n_std))
    return points_df.join(bands_df, ROUTE).withColumn("outside_band", is_outside)


def breach_episodes(
    request_bands_df: DataFrame, bucket_width: int = MINUTE, longest: int | None = None
) -> DataFrame:
    """Merge a route's consecutive breaches on the same side of its request band into one row per episode."""
    bucket_col = bucket_column_name(bucket_width)
    side = F.when(F.col("n_requests") > F.col("upper_band"), "above").otherwise("below")
    breaches_df = request_bands_df.where("outside_band").select(
        ROUTE, bucket_col, "n_requests", side.alias("side")
    )
    numbered_df = (
        OrderedGroups.of(breaches_df, [ROUTE, "side"], [bucket_col], longest)
        .with_position("position")
        .rows()
    )
    # Gaps and islands: this difference is constant across consecutive buckets.
    episode_key = F.col(bucket_col) - F.col("position") * bucket_width
    extreme = F.when(F.col("side") == "above", F.max("n_requests")).otherwise(
        F.min("n_requests")
    )
    return (
        numbered_df.groupBy(ROUTE, "side", episode_key)
        .agg(
            F.min(bucket_col).alias("first_bucket"),
            F.max(bucket_col).alias("last_bucket"),
            F.count("*").alias("n_minutes"),
            F.sum("n_requests").alias("n_requests"),
            extreme.alias("extreme_requests"),
        )
        .select(
            ROUTE,
            "first_bucket",
            "last_bucket",
            "side",
            "n_minutes",
            "n_requests",
            "extreme_requests",
        )
    )


def breach_top_users(
    requests_df: DataFrame,
    bucket_width: int = MINUTE,
    top_n: int = 3,
    origin: int | None = None,
) -> DataFrame:
    """Return the top users in each bucket above its route's request band, with their share of its requests."""
    keys = [ROUTE, bucket_column_name(bucket_width)]
    grouped = bucket_series_requests(
        requests_df, [ROUTE], bucket_width, origin
    ).groupBy(*keys, USER)
    user_counts_df = materialise(grouped.agg(F.count("*").alias("user_requests")))
    series_df = user_counts_df.groupBy(*keys).agg(
        F.sum("user_requests").alias("n_requests")
    )
    breaches_df = (
        control_bands(series_df, "n_requests", bucket_width)
        .where("n_requests > upper_band")
        .select(*keys, "n_requests")
    )
    # Take the top N before the join to avoid skew from buckets with very many users.
    top_users_df = top_n_per_group(
        user_counts_df.where(F.isnotnull(USER)),
        keys,
        [F.desc("user_requests"), USER],
        top_n,
    )
    share = (F.col("user_requests") / F.col("n_requests")).alias("share")
    return top_users_df.join(breaches_df, keys).select(
        *keys, "rank", USER, "user_requests", "n_requests", share
    )


def trimmed_bands(
    series_df: DataFrame, value_col: str, n_std: float = DEVIATIONS
) -> DataFrame:
    """Compute each route's bands by sigma clipping: repeatedly drop out-of-band buckets until none remain.

    Clipping only needs a histogram of the counts. A route with ``r`` requests has fewer than
    ``sqrt(2 * r) + 1`` distinct counts, so the histogram stays small even for long or busy series.
    """
    numerator, denominator = (as_fraction(n_std) ** 2).as_integer_ratio()

    def build_state(histogram: Column, rounds: Column) -> Column:
        """Build a struct of the histogram with its exact ``count``, ``total`` and sum of ``squares``."""

        def power_sum(power: int) -> Column:
            terms = F.transform(
                histogram,
                lambda entry: math.prod([entry["value"]] * power, start=entry["count"]),
            )
            return F.aggregate(
                terms,
                F.lit(0).cast(_EXACT_INTEGER_TYPE),
                lambda acc, x: (acc + x).cast(_EXACT_INTEGER_TYPE),
            )

        sums = [
            power_sum(power).alias(name)
            for power, name in enumerate(("count", "total", "squares"))
        ]
        return F.struct(histogram.alias("tally"), rounds.alias("rounds"), *sums)

    def scaled_variance(state: Column) -> Column:
        return state["count"] * state["squares"] - state["total"] * state["total"]

    def trim_outliers(state: Column, iteration: Column) -> Column:
        def is_within_band(entry: Column) -> Column:
            scaled_deviation = entry["value"] * state["count"] - state["total"]
            return (
                scaled_deviation * scaled_deviation * denominator
                <= scaled_variance(state) * numerator
            )

        inliers = F.filter(state["tally"], is_within_band)
        should_trim = (state["rounds"] == iteration - 1) & F.size(inliers).between(
            1, F.size(state["tally"]) - 1
        )
        return F.when(should_trim, build_state(inliers, iteration)).otherwise(state)

    entry = F.struct(F.col(value_col).cast("decimal(18)").alias("value"), "count")
    histograms_df = (
        series_df.groupBy(ROUTE, value_col)
        .count()
        .groupBy(ROUTE)
        .agg(F.collect_list(entry).alias("tally"))
    )
    initial_df = histograms_df.select(
        ROUTE, build_state(F.col("tally"), F.lit(0)).alias("start")
    )
    iterations = F.sequence(F.lit(1), F.size("start.tally"))
    final_state = F.col("end")
    trimmed_df = initial_df.withColumn(
        "end", F.aggregate(iterations, "start", trim_outliers)
    ).select(
        ROUTE,
        F.col("start.count").cast("long").alias("n_minutes"),
        final_state["count"].cast("long").alias("n_kept"),
        final_state["rounds"].alias("n_rounds"),
        (final_state["total"].cast("double") / final_state["count"]).alias("mean"),
        (F.sqrt(scaled_variance(final_state)) / final_state["count"]).alias("std"),
    )
    return trimmed_df.withColumns(_band_edges(n_std))


def _band_edges(n_std: float) -> dict[str, Column]:
    half_width = F.col("std") * n_std
    return {
        "lower_band": F.col("mean") - half_width,
        "upper_band": F.col("mean") + half_width,
    }
