"""Read ZIP archives of CSV request logs.

Spark has no ZIP codec, so members are decompressed into text chunks in Python. The lines are then parsed in the JVM
using the same rules as uncompressed files.
"""

import io
import lzma
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ebbwatch.functions.times import epoch_to_timestamp
from ebbwatch.schemas import ROUTE, TIME, USER
from ebbwatch.session import cpu_bound_partition_count
from ebbwatch.sources.csv_files import REQUEST_CSV
from ebbwatch.sources.csv_lines import (
    ACCEPTED,
    HEADER,
    OUTCOME,
    REJECTED,
    CsvFormat,
    ParsedLines,
)
from ebbwatch.sources.folders import Folder, list_files
from ebbwatch.sources.pieces import PIECE_BYTES, in_batches

ARCHIVE = "archive_name"
MEMBER = "member_name"
# Member names are not unique within an archive, so the key includes the member number.
SOURCE = (ARCHIVE, MEMBER, "member_no")
OPENED = "opened"
UNREADABLE = "unreadable_archive"
# Maximum number of chunks buffered while an archive is validated. Larger archives are decompressed twice.
HELD_PIECES = 64

# Exceptions raised by corrupt, encrypted, unsupported or incorrectly encoded content.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _ArchiveChunk(NamedTuple):
    """A chunk of complete lines from one member, or the archive's status record if no member is set."""

    archive_name: str
    member_name: str | None = None
    member_no: int | None = None
    header: str = ""
    text: str = ""
    damage: str | None = None


_PIECE_SCHEMA = pa.schema(
    {
        name: pa.int32() if name == "member_no" else pa.string()
        for name in _ArchiveChunk._fields
    }
)


def read_archive_folder(
    spark: SparkSession, folder: str, csv_format: CsvFormat = REQUEST_CSV
) -> ParsedLines:
    """Parse the CSV members of every archive under ``folder``."""
    source = Folder.at(spark, folder)
    return parse_archives(source, list_files(spark, source).select("name"), csv_format)


def parse_archives(
    folder: Folder, names: DataFrame, csv_format: CsvFormat = REQUEST_CSV
) -> ParsedLines:
    """Parse the ``.csv`` members of the named archives. Any unreadable content rejects the entire archive.

    Each archive is streamed by one task regardless of size. Parsing costs far more, so chunks are rebalanced first.
    """

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive_names = (
            name for batch in batches for name in batch.column(0).to_pylist()
        )
        chunks = (
            chunk._asdict()
            for name in archive_names
            for chunk in _read_validated_chunks(folder, name)
        )
        return in_batches(chunks, _PIECE_SCHEMA)

    chunks_df = names.repartition(
        cpu_bound_partition_count(names.sparkSession)
    ).mapInArrow(extract_chunks, from_arrow_schema(_PIECE_SCHEMA))
    parsed = csv_format.parse(chunks_df.hint("rebalance"), [*SOURCE, "damage"])

    def override_on_status_rows(column: str, status_value: Column) -> Column:
        return F.when(F.isnull(MEMBER), status_value).otherwise(F.col(column))

    status_columns = {
        OUTCOME: override_on_status_rows(
            OUTCOME, F.nvl2("damage", F.lit(REJECTED), F.lit(OPENED))
        ),
        "reason": override_on_status_rows(
            "reason", F.when(F.isnotnull("damage"), UNREADABLE)
        ),
        "line": override_on_status_rows("line", F.col("damage")),
    }
    return ParsedLines(parsed.withColumns(status_columns).drop("damage"), SOURCE)


def with_event_time(requests: DataFrame) -> DataFrame:
    """Select the source and request columns of accepted lines, adding ``event_time`` from the epoch seconds."""
    return requests.select(
        ARCHIVE, MEMBER, TIME, epoch_to_timestamp(TIME).alias("event_time"), USER, ROUTE
    )


def build_archive_ledger(parsed: ParsedLines) -> DataFrame:
    """Return one row per request archive with its read status, member and line counts, and time range."""
    is_header = F.col(OUTCOME) == HEADER
    is_accepted = F.col(OUTCOME) == ACCEPTED
    member_stats = parsed.lines.groupBy(*SOURCE).agg(
        F.count("*").alias("lines"),
        F.count_if(is_accepted).alias("accepted"),
        F.bool_or(is_header & F.isnotnull("reason")).alias("bad"),
        F.bool_or(F.col("reason").eqNullSafe(UNREADABLE)).alias("unreadable"),
        F.min(F.when(is_accepted, F.col(TIME))).alias("first_sec"),
        F.max(F.when(is_accepted, F.col(TIME))).alias("last_sec"),
    )
    rejected_count = F.expr(f"IF({MEMBER} IS NULL OR bad, 0, lines - 1 - accepted)")
    return member_stats.groupBy(ARCHIVE).agg(
        (~F.bool_or("unreadable")).alias("readable"),
        F.count(MEMBER).alias("n_members"),
        F.count_if("bad").alias("n_bad_members"),
        F.sum("accepted").alias("n_accepted"),
        F.sum(rejected_count).alias("n_rejected"),
        F.min("first_sec").alias("first_sec"),
        F.max("last_sec").alias("last_sec"),
    )


def _read_validated_chunks(folder: Folder, name: str) -> Iterator[_ArchiveChunk]:
    """Yield an archive's status record, then its chunks. Validation finishes before any line is emitted."""
    with folder.open(name) as stream:
        try:
            chunks = _pieces(name, stream)
            buffered = list(islice(chunks, HELD_PIECES))
            overflow = deque(chunks, maxlen=1)
        except _DAMAGE as error:
            yield _ArchiveChunk(name, damage=f"{type(error).__name__}: {error}")
        else:
            yield _ArchiveChunk(name)
            yield from _pieces(name, stream) if overflow else buffered


def _pieces(name: str, stream: BinaryIO) -> Iterator[_ArchiveChunk]:
    with zipfile.ZipFile(stream) as archive:
        for member_no, member in enumerate(archive.infolist(), 1):
            if not member.filename.lower().endswith(".csv"):
                continue
            with io.TextIOWrapper(
                archive.open(member), "utf-8", newline="\n"
            ) as reader:
                first_line = (
                    reader.readline()
                    .removeprefix("\N{BYTE ORDER MARK}")
                    .removesuffix("\n")
                )
                header = first_line.removesuffix("\r")
                yield _ArchiveChunk(
                    name, member.filename, member_no, header, first_line
                )
                while body := reader.read(PIECE_BYTES):
                    yield _ArchiveChunk(
                        name,
                        member.filename,
                        member_no,
                        header,
                        body + reader.readline(),
                    )
