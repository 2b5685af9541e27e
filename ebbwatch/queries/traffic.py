"""Request log queries: time series, control bands, request rates and feature tables."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.times import epoch_to_timestamp
from ebbwatch.operators import bands, events, rates, sketches
from ebbwatch.operators.event_features import (
    ROUTE_SERIES,
    USER_ROUTE_SERIES,
    USER_SERIES,
    SeriesSpec,
    event_features,
)
from ebbwatch.plans.traffic import build_event_features
from ebbwatch.queries.inputs import api_requests
from ebbwatch.schemas import ROUTE, TIME, USER
from ebbwatch.sources.scratch import materialise, create_scratch_folder
from ebbwatch.sources.stored import StoredTable


def request_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log's time range, null counts, cardinalities and duplicates."""
    return events.log_profile(api_requests(spark, data_dir))


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an event timestamp and time buckets at five widths to each request."""
    requests = api_requests(spark, data_dir).withColumn(
        "event_time", epoch_to_timestamp(TIME)
    )
    return events.with_buckets(requests, events.STUDY_WIDTHS)


def aggregate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request routes and times per user and three-minute bucket."""
    aggregations = {
        ROUTE: ["size", "count", "nunique", "min", "max"],
        TIME: ["min", "max", "sum", "mean"],
    }
    return events.aggregate_events(
        api_requests(spark, data_dir), [USER], 180, aggregations
    )


def route_series_all_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct users per route and bucket, at five bucket widths."""
    return events.route_series_at_widths(api_requests(spark, data_dir))


def request_control_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's requests per minute with its control band."""
    return bands.control_bands(
        materialise(events.route_series(api_requests(spark, data_dir))), "n_requests"
    )


def user_control_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's distinct users per minute with its control band."""
    return bands.control_bands(
        materialise(events.route_series(api_requests(spark, data_dir))), "n_users"
    )


def trimmed_control_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's request control band, trimming outliers so that they do not widen it."""
    return bands.trimmed_bands(
        events.route_series(api_requests(spark, data_dir)), "n_requests"
    )


def band_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive minutes above, or below, a route's request control band into incidents."""
    requests = api_requests(spark, data_dir)
    extent = events.time_extent(requests)
    bands_df = bands.control_bands(
        materialise(events.route_series(requests, origin=extent.first)), "n_requests"
    )
    return bands.breach_episodes(bands_df, longest=extent.most_buckets(events.MINUTE))


def band_breach_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three users by request count for each minute a route exceeded its request control band."""
    return bands.breach_top_users(api_requests(spark, data_dir))


def user_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean requests per active minute."""
    return rates.user_rates(api_requests(spark, data_dir))


def rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of user request rates with ten equal-width bins."""
    return rates.rate_histogram(materialise(user_request_rate(spark, data_dir)))


def route_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 41 features per route and 30-second bucket."""
    return build_event_features(
        api_requests(spark, data_dir), ROUTE_SERIES, create_scratch_folder(spark)
    )


def user_route_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 81 features per user, route and ten-minute bucket, with lags and differences packed as arrays."""
    features = build_event_features(
        api_requests(spark, data_dir), USER_ROUTE_SERIES, create_scratch_folder(spark)
    )
    return USER_ROUTE_SERIES.pack(features)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 81 features per user and ten-minute bucket, with lags and differences packed as arrays."""
    features = build_event_features(
        api_requests(spark, data_dir), USER_SERIES, create_scratch_folder(spark)
    )
    return USER_SERIES.pack(features)


def deep_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per route and ten-second bucket, with twelve lags and differences and three moving averages."""
    spec = SeriesSpec(
        [ROUTE],
        width=10,
        aggregations={USER: ["size"]},
        depth=12,
        average_lengths=(3, 11, 20),
    )
    return event_features(api_requests(spark, data_dir), spec).rows()


def approx_route_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's distinct users per five minutes, hour and day from stored five-minute sketches."""
    requests = api_requests(spark, data_dir)
    origin = events.time_extent(requests).first
    table = StoredTable(spark, create_scratch_folder(spark))
    user_sketches = table.replace(
        sketches.build_user_sketches(requests, origin), {"origin": origin}
    )
    return sketches.estimate_distinct_users(
        user_sketches, origin, widths=(300, 3600, 86400)
    )


def approx_heavy_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who send roughly 1% or more of all requests in a ten-minute bucket."""
    return sketches.find_heavy_hitters(api_requests(spark, data_dir))
