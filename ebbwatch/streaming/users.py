"""Streaming per-user rates, features and anomaly scores. Late-arriving requests are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import bucket_column_name
from ebbwatch.incremental.series import RECENT_COUNT, SeriesStore
from ebbwatch.incremental.tally import PartialCountTable, daily_table
from ebbwatch.models.detector import Detector
from ebbwatch.operators.event_features import USER_SERIES, SeriesSpec
from ebbwatch.operators.events import MINUTE, bucket_series_requests
from ebbwatch.schemas import TIME, USER
from ebbwatch.sources.stored import TableFolder
from ebbwatch.streaming.runner import LiveTable

USER_PARTITIONS = 16


def live_user_rates(requests: DataFrame, origin: int, output_path: str) -> LiveTable:
    """Maintain ``user_rates``: each user's requests per active minute, peak per-minute count and last request time."""
    output = TableFolder(requests.sparkSession, output_path)
    keys = [USER, bucket_column_name(MINUTE)]
    counts_table = PartialCountTable(output, keys)
    rates_table = output.table(
        "user_rates", [USER], part=f"pmod(hash({USER}), {USER_PARTITIONS})"
    )

    def apply_batch(batch_df: DataFrame, batch_name: str) -> None:
        by_minute = bucket_series_requests(batch_df, [USER], MINUTE, origin).groupBy(
            *keys, F.lit(batch_name).alias("batch")
        )
        batch_counts_df = counts_table.add(
            by_minute.agg(F.count("*").alias("count"), F.max(TIME).alias("last_sec")),
            batch_name,
        )
        batch_count_agg = F.sum(
            F.when(F.col("batch") == batch_name, F.col("count"))
        ).alias("n_requests")
        cumulative_aggs = [
            F.sum("count").alias("peak_requests"),
            F.max("last_sec").alias("last_sec"),
        ]
        totals_df = counts_table.totals(
            batch_counts_df, [batch_count_agg, *cumulative_aggs]
        )
        # A minute is newly active if all of its requests are in this batch.
        partials_df = totals_df.withColumn(
            "active_minutes", F.expr("IF(n_requests = peak_requests, 1L, 0L)")
        )
        if rates_table.exists():
            existing_df = rates_table.read_parts_of(batch_counts_df).join(
                batch_counts_df, USER, "left_semi"
            )
            partials_df = partials_df.unionByName(existing_df, allowMissingColumns=True)
        updated_df = partials_df.groupBy(USER).agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum("active_minutes").alias("active_minutes"),
            (F.sum("n_requests") / F.sum("active_minutes")).alias("rate"),
            F.max("peak_requests").alias("peak_requests"),
            F.max("last_sec").alias("last_sec"),
        )
        rates_table.upsert(updated_df, batch_name)

    return LiveTable(requests, apply_batch, output, "user_rates")


def live_features(
    requests: DataFrame,
    history: DataFrame,
    output_path: str,
    spec: SeriesSpec = USER_SERIES,
) -> LiveTable:
    """Maintain ``features``: time series initialised from ``history`` and updated with new and late requests."""
    store = SeriesStore.create(history, spec, output_path)
    return LiveTable(requests, store.merge, store.folder, "features")


def live_anomalies(
    requests: DataFrame, history: DataFrame, detector_path: str, output_path: str
) -> LiveTable:
    """Maintain ``scores``: apply a saved detector to every bucket that contains a streamed request.

    A bucket is rescored whenever a late-arriving request changes its features.
    """
    detector = Detector.load(requests.sparkSession, detector_path)
    store = SeriesStore.create(history, detector.series, output_path, detector.origin)

    def apply_batch(batch_df: DataFrame, batch_name: str) -> None:
        changed_df = store.merge(batch_df, batch_name).where(F.col(RECENT_COUNT) > 0)
        daily_table(store.folder, "scores", detector.series.keys).upsert(
            detector.apply(changed_df), batch_name
        )

    return LiveTable(requests, apply_batch, store.folder, "scores")
