"""Queries that ingest raw CSV files and ZIP archives."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.models.detector import DETECTORS, ROUTE_DETECTOR
from ebbwatch.plans import detection, ingest, panel, traffic
from ebbwatch.queries.inputs import export_file_table
from ebbwatch.sources.archives import ARCHIVE
from ebbwatch.sources.csv_files import FILE
from ebbwatch.sources.folders import original_name
from ebbwatch.sources.scratch import create_scratch_folder


def read_request_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from the CSV request logs, with typed columns."""
    requests = ingest.load_request_files(
        spark,
        export_file_table(spark, data_dir, "request_files"),
        create_scratch_folder(spark),
    )
    return requests.withColumn(FILE, original_name(FILE))


def read_request_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from the zipped request logs, with typed columns."""
    folder = export_file_table(spark, data_dir, "request_archives")
    requests = ingest.load_request_archives(spark, folder, create_scratch_folder(spark))
    return requests.withColumn(ARCHIVE, original_name(ARCHIVE))


def read_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from the CSV snapshot exports, with typed measures."""
    snapshots = ingest.load_snapshot_files(
        spark,
        export_file_table(spark, data_dir, "account_files"),
        create_scratch_folder(spark),
    )
    return snapshots.withColumn(FILE, original_name(FILE))


def traffic_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the zipped logs by route: requests and users per minute, and control band breach counts."""
    return traffic.analyse_archives(
        spark,
        export_file_table(spark, data_dir, "request_archives"),
        create_scratch_folder(spark),
    )


def detect_anomalies_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both detectors on the CSV request logs and return a summary per detector and series."""
    return detection.detect_in_files(
        spark,
        export_file_table(spark, data_dir, "request_files"),
        create_scratch_folder(spark),
    )


def compare_detector_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coverage, alerts and overlap of three detectors on the CSV request logs, with 30s and 600s buckets."""
    detectors = DETECTORS | {"route": ROUTE_DETECTOR}
    trials = [
        (name, settings.at_width(width))
        for name, settings in detectors.items()
        for width in (30, 600)
    ]
    folder = export_file_table(spark, data_dir, "request_files")
    return detection.compare_detectors(
        spark, folder, trials, create_scratch_folder(spark)
    )


def prepare_panel_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled panel from the CSV snapshot exports."""
    return panel.prepare_files(
        spark,
        export_file_table(spark, data_dir, "account_files"),
        create_scratch_folder(spark),
    ).panel
