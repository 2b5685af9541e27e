"""Queries that incrementally update stored tables from a batch or from a stream run to completion."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.incremental.series import RECENT_COUNT, SeriesStore
from ebbwatch.incremental.snapshots import LabelStore, SnapshotStore
from ebbwatch.models.detector import USER_DETECTOR, detect_anomalies
from ebbwatch.operators.anomalies import FLAG, SCORE
from ebbwatch.operators.event_features import ROUTE_SERIES, USER_SERIES
from ebbwatch.operators.events import time_extent
from ebbwatch.queries.inputs import (
    account_months,
    account_updates,
    api_requests,
    export_file_table,
    stream_recent_requests,
    recent_requests,
)
from ebbwatch.schemas import REQUEST_SCHEMA, UPDATE_SCHEMA
from ebbwatch.sources.archives import ARCHIVE
from ebbwatch.sources.folders import original_name
from ebbwatch.sources.scratch import create_scratch_folder
from ebbwatch.sources.tables import stream_table
from ebbwatch.streaming.accounts import live_churn_events
from ebbwatch.streaming.archives import live_archive_ingest
from ebbwatch.streaming.routes import live_band_alerts, live_route_counts
from ebbwatch.streaming.users import live_anomalies, live_features, live_user_rates


def route_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recent requests into the stored route features and return the updated table."""
    store = SeriesStore.create(
        api_requests(spark, data_dir), ROUTE_SERIES, create_scratch_folder(spark)
    )
    store.merge(recent_requests(spark, data_dir), "recent")
    return store.read()


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all account updates and return the current snapshot for each account and date."""
    store = SnapshotStore.create(
        account_months(spark, data_dir), create_scratch_folder(spark)
    )
    store.merge(account_updates(spark, data_dir), "updates")
    return store.table.read()


def label_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels added, removed or flipped by the account updates."""
    snapshot_store = SnapshotStore.create(
        account_months(spark, data_dir), create_scratch_folder(spark)
    )
    label_store = LabelStore.create(snapshot_store)
    snapshot_store.merge(account_updates(spark, data_dir), "updates")
    return label_store.refresh()


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each request archive once and return the ingestion ledger."""
    ingest = live_archive_ingest(
        spark,
        export_file_table(spark, data_dir, "request_archives"),
        create_scratch_folder(spark),
    )
    return ingest.catch_up().withColumn(ARCHIVE, original_name(ARCHIVE))


def stream_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed requests, distinct users and late requests per route and minute."""
    origin = time_extent(api_requests(spark, data_dir)).first
    return live_route_counts(
        stream_recent_requests(spark, data_dir), origin, create_scratch_folder(spark)
    ).catch_up()


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for streamed minutes in which a route exceeded its historical control bands or was new."""
    stream = stream_recent_requests(spark, data_dir)
    history = api_requests(spark, data_dir)
    return live_band_alerts(stream, history, create_scratch_folder(spark)).catch_up()


def stream_user_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return each user's running request rate."""
    origin = time_extent(api_requests(spark, data_dir)).first
    stream = stream_table(spark, data_dir, "api_requests", REQUEST_SCHEMA)
    return live_user_rates(stream, origin, create_scratch_folder(spark)).catch_up()


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each user's streamed buckets, using the historical log as initial state."""
    stream = stream_recent_requests(spark, data_dir)
    history = api_requests(spark, data_dir)
    features = live_features(stream, history, create_scratch_folder(spark)).catch_up()
    return USER_SERIES.pack(features.where(f"{RECENT_COUNT} > 0").drop(RECENT_COUNT))


def stream_user_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's streamed buckets with an anomaly detector fitted on the historical log."""
    history = api_requests(spark, data_dir)
    model_path = create_scratch_folder(spark)
    detect_anomalies(history, USER_DETECTOR).detector.save(spark, model_path)
    scores = live_anomalies(
        stream_recent_requests(spark, data_dir),
        history,
        model_path,
        create_scratch_folder(spark),
    ).catch_up()
    return scores.select(
        *USER_SERIES.keys, "user_size", "route_nunique", SCORE, "cutoff", FLAG
    )


def stream_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all account updates and return churn events for accounts that fell below the equity threshold."""
    updates = stream_table(spark, data_dir, "account_updates", UPDATE_SCHEMA)
    return live_churn_events(
        updates, account_months(spark, data_dir), create_scratch_folder(spark)
    ).catch_up()
