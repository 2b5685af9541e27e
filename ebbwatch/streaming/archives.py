"""Streaming ingestion of ZIP archives of request logs from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.sources.archives import (
    ARCHIVE,
    SOURCE,
    build_archive_ledger,
    parse_archives,
    with_event_time,
)
from ebbwatch.sources.csv_lines import ParsedLines
from ebbwatch.sources.folders import HIDDEN_NAME, Folder, list_files, relative_path
from ebbwatch.sources.scratch import materialise
from ebbwatch.sources.stored import TableFolder
from ebbwatch.sources.tables import BATCH_BYTES
from ebbwatch.streaming.runner import LiveTable

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def live_archive_ingest(
    spark: SparkSession, folder: str, output_path: str, batch_bytes: int = BATCH_BYTES
) -> LiveTable:
    """Ingest each new archive exactly once into ``requests``, ``quarantine`` and ``ledger``, which is written last.

    Archives must appear atomically, via a rename or a completed upload, since each is read only once. Spark's file
    source skips empty and hidden files, so each micro-batch lists the folder to find them.
    """
    source = Folder.at(spark, folder)
    output = TableFolder(spark, output_path)
    ledger = output.table("ledger")
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    file_stream = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).load(folder)

    def apply_batch(batch: DataFrame, batch_label: str) -> None:
        is_skipped = (F.col("size") == 0) | F.col("name").rlike(HIDDEN_NAME)
        skipped = (
            list_files(spark, source)
            .where(is_skipped)
            .select(F.col("name").alias(ARCHIVE))
        )
        if ledger.exists() and not skipped.isEmpty():
            skipped = skipped.subtract(
                ledger.read().join(skipped, ARCHIVE, "left_semi").select(ARCHIVE)
            )
        parsed = ParsedLines(
            materialise(parse_archives(source, batch.union(skipped).distinct()).lines),
            SOURCE,
        )
        output.table("requests").append(with_event_time(parsed.accepted()), batch_label)
        output.table("quarantine").append(parsed.quarantine(), batch_label)
        ledger.append(build_archive_ledger(parsed), batch_label)

    archive_names = file_stream.select(
        relative_path(spark, folder, "_metadata.file_path").alias(ARCHIVE)
    )
    return LiveTable(archive_names, apply_batch, output, "ledger")
