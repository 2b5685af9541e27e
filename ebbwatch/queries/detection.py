"""Queries that detect traffic anomalies with isolation forests or the baseline surge score."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.models.detector import (
    USER_DETECTOR,
    USER_ROUTE_DETECTOR,
    DetectorSettings,
    detect_anomalies,
)
from ebbwatch.models.series_forests import score_each_series
from ebbwatch.operators import anomalies, sketches
from ebbwatch.operators.anomalies import FLAG, IRREGULATIONS, SCORE
from ebbwatch.operators.event_features import (
    USER_ROUTE_SERIES,
    USER_SERIES,
    SeriesSpec,
    event_features,
)
from ebbwatch.operators.events import time_extent
from ebbwatch.plans.detection import fit_forest, run_detector, score_new_traffic
from ebbwatch.plans.traffic import build_training_matrix
from ebbwatch.queries.inputs import api_requests, recent_requests
from ebbwatch.session import map_concurrently
from ebbwatch.sources.scratch import materialise, create_scratch_folder


def anomaly_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-route features after the warm-up period, with the route one-hot encoded."""
    return USER_ROUTE_SERIES.pack(
        build_training_matrix(
            api_requests(spark, data_dir), create_scratch_folder(spark)
        )
    )


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the per-user detector's isolation forest and return its nodes."""
    return fit_forest(
        api_requests(spark, data_dir), USER_DETECTOR, create_scratch_folder(spark)
    )


def user_route_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ten-minute buckets per user and route, using one forest fitted across all series."""
    return _score_with_forest(spark, data_dir, USER_ROUTE_DETECTOR, "user_size")


def user_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ten-minute buckets per user, aggregated over routes, using one forest fitted across all users."""
    return _score_with_forest(
        spark, data_dir, USER_DETECTOR, "user_size", "route_nunique"
    )


def anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each bucket flagged by :func:`user_anomalies`."""
    return detect_anomalies(api_requests(spark, data_dir), USER_DETECTOR).reasons()


def per_series_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ten-minute buckets per user and route, using a separate forest for each series."""
    scored = score_each_series(
        event_features(api_requests(spark, data_dir), USER_ROUTE_SERIES)
    )
    anomaly_columns = [f"{SCORE} AS anomaly_score", f"{FLAG} AS anomaly_flag"]
    return scored.selectExpr(*USER_ROUTE_SERIES.keys, "user_size", *anomaly_columns)


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which detectors flag each user's ten-minute bucket: per-user, user-route, both or neither."""
    requests = api_requests(spark, data_dir)
    user_flags, user_route_flags = map_concurrently(
        spark,
        lambda settings: detect_anomalies(requests, settings).flagged,
        [USER_DETECTOR, USER_ROUTE_DETECTOR],
    )
    return anomalies.detector_agreement(user_flags, user_route_flags, USER_SERIES.keys)


def score_recent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the buckets containing recent requests with a saved user-route detector fitted on the historical log."""
    history = api_requests(spark, data_dir)
    detector_path = create_scratch_folder(spark)
    detect_anomalies(history, USER_ROUTE_DETECTOR).detector.save(spark, detector_path)
    scored = score_new_traffic(history, recent_requests(spark, data_dir), detector_path)
    return scored.select(
        *USER_ROUTE_SERIES.keys, "user_size", "known_route", SCORE, "cutoff", FLAG
    )


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surge score per user and ten-minute bucket, and flag scores below the exact 3.5% quantile."""
    return anomalies.flag_anomalies(
        _compute_surge_scores(spark, data_dir, USER_SERIES), USER_DETECTOR.contamination
    )


def flagged_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts: only the rows flagged by :func:`anomaly_flags`."""
    return anomalies.filter_anomalies(anomaly_flags(spark, data_dir))


def anomalous_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full time series of each user flagged at least once by :func:`anomaly_flags`."""
    flagged = anomaly_flags(spark, data_dir)
    max_buckets = time_extent(api_requests(spark, data_dir)).most_buckets(
        USER_SERIES.width
    )
    series = anomalies.anomalous_series(
        flagged, USER_SERIES.dimensions, USER_SERIES.bucket, max_buckets
    )
    return series.select(
        *USER_SERIES.keys,
        "bucket_time",
        "position",
        "user_size",
        SCORE,
        FLAG,
        IRREGULATIONS,
    )


def anomaly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user-route series by their number of surge scores in the lowest 0.3%."""
    scored = _compute_surge_scores(spark, data_dir, USER_ROUTE_SERIES)
    flagged = anomalies.flag_anomalies(scored, USER_ROUTE_DETECTOR.contamination)
    return anomalies.leaderboard(flagged, USER_ROUTE_SERIES.dimensions)


def approx_anomaly_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the surge-score cutoff and resulting alert count for each of three contamination levels."""
    return sketches.estimate_score_cutoffs(
        _compute_surge_scores(spark, data_dir, USER_ROUTE_SERIES),
        SCORE,
        per_mille=(3, 5, 35),
    )


def _score_with_forest(
    spark: SparkSession, data_dir: str, settings: DetectorSettings, *measures: str
) -> DataFrame:
    scores = run_detector(
        api_requests(spark, data_dir), settings, create_scratch_folder(spark)
    )
    anomaly_columns = [
        f"{SCORE} AS global_anomaly_score",
        f"{FLAG} AS global_anomaly_flag",
        IRREGULATIONS,
    ]
    return scores.selectExpr(*settings.series.keys, *measures, *anomaly_columns)


def _compute_surge_scores(
    spark: SparkSession, data_dir: str, spec: SeriesSpec
) -> DataFrame:
    lag_features = spec.drop_warmup(
        event_features(api_requests(spark, data_dir), spec).lagged
    )
    return materialise(
        lag_features.select(
            *spec.keys, "user_size", anomalies.surge_score().alias(SCORE)
        )
    )
