"""Jobs that fit and apply traffic anomaly detectors."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.models.detector import (
    DETECTORS,
    Detector,
    DetectorSettings,
    detect_anomalies,
)
from ebbwatch.operators.anomalies import ANOMALOUS, FLAG, IRREGULATIONS, SCORE
from ebbwatch.operators.event_features import event_features
from ebbwatch.operators.events import bucket_series_requests, time_extent
from ebbwatch.operators.joins import prepare_lookup_table, prefilter_by_keys
from ebbwatch.plans.ingest import load_request_files
from ebbwatch.schemas import REQUEST_SCHEMA
from ebbwatch.session import map_concurrently, run_concurrently
from ebbwatch.sources.scratch import materialise, scratch_scope
from ebbwatch.sources.stored import StoredTable, TableFolder


@scratch_scope()
def run_detector(
    requests: DataFrame, settings: DetectorSettings, output_path: str
) -> DataFrame:
    """Fit a detector on a request log and return the scored buckets.

    Writes ``scores``, a ``leaderboard`` of flagged series and ``anomalous_series`` (those series in full), and
    saves the fitted ``detector`` for scoring new traffic.
    """
    spark = requests.sparkSession
    output = TableFolder(spark, output_path)
    result = detect_anomalies(requests, settings)
    scores, *_ = run_concurrently(
        spark,
        lambda: output.write("scores", result.counted()),
        lambda: output.write("leaderboard", result.leaderboard()),
        lambda: output.write("anomalous_series", result.anomalous_series()),
        lambda: result.detector.save(spark, f"{output_path}/detector"),
    )
    return scores


def detect_in_files(
    spark: SparkSession,
    folder: str,
    output_path: str,
    detectors: Mapping[str, DetectorSettings] = DETECTORS,
) -> DataFrame:
    """Load a folder of CSV logs and run the ``detectors``, writing each one's output to a subfolder named after it.

    Writes and returns ``series_summary``, with one row per detector and scored series.
    """
    requests = load_request_files(spark, folder, output_path)

    def run_and_summarise(name: str) -> DataFrame:
        scores = run_detector(requests, detectors[name], f"{output_path}/{name}")
        return scores.groupBy(
            F.lit(name).alias("detector"), *detectors[name].series.dimensions
        ).agg(
            F.count("*").alias("n_scored"),
            F.max("user_size").alias("peak_requests"),
            F.count_if(F.col(FLAG) == ANOMALOUS).alias(IRREGULATIONS),
            F.min(SCORE).alias("min_score"),
        )

    summaries = map_concurrently(spark, run_and_summarise, detectors)
    summary = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return TableFolder(spark, output_path).write("series_summary", summary)


@scratch_scope()
def compare_detectors(
    spark: SparkSession,
    folder: str,
    trials: Sequence[tuple[str, DetectorSettings]],
    output_path: str,
) -> DataFrame:
    """Run each ``(name, settings)`` trial on a folder of CSV logs, writing to the subfolder ``<name>_<width>``.

    Writes and returns ``comparison``: the number of series, buckets and requests that each trial scored and flagged,
    its ``cutoff``, and ``shared_requests``, the number of its flagged requests also flagged by another trial.
    """
    if len({(name, settings.series.width) for name, settings in trials}) < len(trials):
        raise ValueError("settings of the same width need different names")
    requests = load_request_files(spark, folder, output_path)
    origin = time_extent(requests).first
    request_counts = materialise(requests.groupBy(*REQUEST_SCHEMA.names).count())

    def run_trial(trial: tuple[str, DetectorSettings]) -> tuple[DataFrame, DataFrame]:
        name, spec = trial[0], trial[1].series
        scores = run_detector(requests, trial[1], f"{output_path}/{name}_{spec.width}")
        trial_columns = F.lit(name).alias("detector"), F.lit(spec.width).alias("width")
        is_flagged = F.col(FLAG) == ANOMALOUS
        series_key = F.struct(*spec.dimensions)
        summary = scores.agg(
            *trial_columns,
            F.count_distinct(series_key).alias("n_series"),
            F.count("*").alias("n_scored"),
            F.sum("user_size").alias("scored_requests"),
            F.max("cutoff").alias("cutoff"),
            F.count_distinct(F.when(is_flagged, series_key)).alias("flagged_series"),
            F.count_if(is_flagged).alias("n_flagged"),
            F.sum(F.when(is_flagged, F.col("user_size"))).alias("flagged_requests"),
        )
        buckets = prepare_lookup_table(scores.where(is_flagged).select(*spec.keys))
        flagged = bucket_series_requests(
            request_counts, spec.dimensions, spec.width, origin
        ).join(buckets, spec.keys)
        return summary, flagged.select(*trial_columns, *request_counts.columns)

    summaries, flagged = (
        reduce(DataFrame.union, dfs)
        for dfs in zip(*map_concurrently(spark, run_trial, trials))
    )
    alerts = flagged.withColumn(
        "alerts", F.count("*").over(Window.partitionBy(*REQUEST_SCHEMA.names))
    )
    overlap = (
        alerts.where("alerts > 1")
        .groupBy("detector", "width")
        .agg(F.sum("count").alias("shared_requests"))
    )
    comparison = summaries.join(overlap, ["detector", "width"], "left")
    count_columns = ["scored_requests", "flagged_requests", "shared_requests"]
    return TableFolder(spark, output_path).write(
        "comparison", comparison.fillna(0, count_columns)
    )


@scratch_scope()
def fit_forest(requests: DataFrame, settings: DetectorSettings, path: str) -> DataFrame:
    """Fit only a detector's forest, save it with its feature order and bucket origin, and return its nodes."""
    features = event_features(requests, settings.series)
    table = StoredTable(requests.sparkSession, path)
    settings.fit_forest(features.model_rows()).save(table, {"origin": features.origin})
    return table.read()


def score_new_traffic(
    history: DataFrame, new_requests: DataFrame, detector_path: str
) -> DataFrame:
    """Apply a saved detector to the buckets that contain new requests.

    ``history`` supplies the earlier requests in those buckets and the data for their lag features.
    """
    detector = Detector.load(history.sparkSession, detector_path)
    spec = detector.series
    columns = REQUEST_SCHEMA.names
    updated_keys = bucket_series_requests(
        new_requests, spec.dimensions, spec.width, detector.origin
    ).select(*spec.keys)
    updated_keys = materialise(updated_keys.distinct())
    requests = history.select(*columns).union(new_requests.select(*columns))
    filtered_requests = prefilter_by_keys(
        requests, updated_keys.select(*spec.dimensions).distinct()
    )
    features = event_features(filtered_requests, spec, detector.origin).rows()
    return detector.apply(features.join(updated_keys, spec.keys, "left_semi"))
