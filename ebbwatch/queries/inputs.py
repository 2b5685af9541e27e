"""Readers for the input tables that the queries expect in their data folder."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.histories import select_leading_columns
from ebbwatch.operators.labels import prepare_panel
from ebbwatch.schemas import RECEIVED_REQUEST_SCHEMA, REQUEST_SCHEMA, UPDATE_SCHEMA
from ebbwatch.sources.folders import export_files
from ebbwatch.sources.scratch import create_scratch_folder
from ebbwatch.sources.tables import read_table, stream_table

# Tables that store one file per row, mapped to their (file name, file content) columns.
FILE_TABLES = {
    "request_files": ("file_name", "csv_text"),
    "request_archives": ("archive_name", "zip_bytes"),
    "account_files": ("file_name", "csv_text"),
}


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log."""
    return read_table(spark, data_dir, "api_requests", REQUEST_SCHEMA)


def recent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests that arrived after the request log's cutoff."""
    return read_table(spark, data_dir, "recent_requests", RECEIVED_REQUEST_SCHEMA)


def stream_recent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same table as :func:`recent_requests` as a streaming DataFrame."""
    return stream_table(spark, data_dir, "recent_requests", RECEIVED_REQUEST_SCHEMA)


def account_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw monthly snapshots. The schema is inferred from the files so that missing columns are detected."""
    return read_table(spark, data_dir, "account_months")


def account_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshots that arrived after the export."""
    return read_table(spark, data_dir, "account_updates", UPDATE_SCHEMA)


def load_labelled_panel(
    spark: SparkSession, data_dir: str, last_column: str
) -> DataFrame:
    """Build the labelled panel using only the snapshot columns up to ``last_column``."""
    return prepare_panel(
        select_leading_columns(account_months(spark, data_dir), last_column)
    )


def export_file_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export the files in one of the ``FILE_TABLES`` unchanged to a scratch folder, and return its path."""
    folder = create_scratch_folder(spark)
    export_files(
        read_table(spark, data_dir, table_name), *FILE_TABLES[table_name], folder
    )
    return folder
