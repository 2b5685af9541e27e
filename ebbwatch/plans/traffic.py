"""Jobs that analyse a request log and build its feature tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators import encoding
from ebbwatch.operators.bands import control_bands
from ebbwatch.operators.event_features import (
    USER_ROUTE_SERIES,
    SeriesSpec,
    event_features,
)
from ebbwatch.operators.events import (
    MINUTE,
    STUDY_WIDTHS,
    route_series,
    time_extent,
    with_buckets,
)
from ebbwatch.operators.rates import rate_histogram, user_rates
from ebbwatch.plans.ingest import load_request_archives
from ebbwatch.schemas import ROUTE
from ebbwatch.sources.stored import TableFolder


def analyse_archives(spark: SparkSession, folder: str, output_path: str) -> DataFrame:
    """Load a folder of zipped request logs and run :func:`analyse_traffic` on it."""
    return analyse_traffic(
        load_request_archives(spark, folder, output_path), output_path
    )


def analyse_traffic(requests: DataFrame, output_path: str) -> DataFrame:
    """Compute baseline traffic statistics and return a summary per route.

    Writes ``bucketed_requests``, ``route_series``, ``request_bands``, ``user_bands``, ``user_rates``,
    ``rate_histogram`` and ``route_summary``.
    """
    output = TableFolder(requests.sparkSession, output_path)
    origin = time_extent(requests).first
    base_tables = output.write_all(
        {
            "bucketed_requests": with_buckets(requests, STUDY_WIDTHS, origin),
            "route_series": route_series(requests, MINUTE, origin),
            "user_rates": user_rates(requests, origin),
        }
    )
    derived_tables = output.write_all(
        {
            "request_bands": control_bands(base_tables["route_series"], "n_requests"),
            "user_bands": control_bands(base_tables["route_series"], "n_users"),
            "rate_histogram": rate_histogram(base_tables["user_rates"]),
        }
    )
    count_aggs = [
        F.count("*").alias("n_minutes"),
        F.sum("n_requests").alias("n_requests"),
    ]
    request_summary = (
        derived_tables["request_bands"]
        .groupBy(ROUTE)
        .agg(*count_aggs, *_band_summary("request"))
    )
    user_summary = (
        derived_tables["user_bands"].groupBy(ROUTE).agg(*_band_summary("user"))
    )
    return output.write("route_summary", request_summary.join(user_summary, ROUTE))


def build_event_features(
    requests: DataFrame, spec: SeriesSpec, output_path: str
) -> DataFrame:
    """Write ``features``, with one column per feature and the bucket origin as metadata, and their ``catalog``."""
    output = TableFolder(requests.sparkSession, output_path)
    features = event_features(requests, spec)
    output.write("catalog", spec.catalog.to_frame(output.spark))
    return output.table("features").replace(
        features.rows(), {"origin": features.origin}
    )


def build_training_matrix(
    requests: DataFrame,
    output_path: str,
    spec: SeriesSpec = USER_ROUTE_SERIES,
    category_column: str = ROUTE,
) -> DataFrame:
    """Return the feature rows after the warm-up period, with ``category_column`` one-hot encoded.

    Writes ``vocabulary`` and ``feature_order``.
    """
    output = TableFolder(requests.sparkSession, output_path)
    features = event_features(requests, spec).model_rows()
    vocabulary = output.write(
        "vocabulary", encoding.vocabulary(features, category_column)
    )
    output.write(
        "feature_order",
        encoding.feature_order(spec.catalog.names(), category_column, vocabulary),
    )
    return encoding.one_hot(features, category_column, vocabulary)


def _band_summary(metric: str) -> list[Column]:
    return [
        F.first("mean").alias(f"mean_{metric}s"),
        F.first("std").alias(f"std_{metric}s"),
        F.count_if("outside_band").alias(f"{metric}_breaches"),
    ]
