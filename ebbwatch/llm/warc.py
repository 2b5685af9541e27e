"""Write web pages to WARC archives and read archives into DataFrames. Tasks stream the files record by record."""

import io
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ebbwatch.llm.documents import with_lookup
from ebbwatch.llm.warc_records import labelled_digest, read_records, build_record_member
from ebbwatch.session import cpu_bound_partition_count
from ebbwatch.sources.filesystem import Location
from ebbwatch.sources.scratch import materialise

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**30
MAX_RECORD_BYTES = 2**28

_BUFFER_BYTES = 4 * 2**20
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MANIFEST_SCHEMA = "path string, records long, length long"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the archive manifest.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response record and the
    others as revisit records. Rows that tie for that id are all responses, null ids sort lowest, and a null URL
    becomes ``about:blank``. Other columns are ignored, and empty input produces no archives. Records are timestamped
    with ``captured_at``, which defaults to the current time.

    Each task writes files of about ``archive_bytes`` under ``output_dir/archives``, which must be accessible to
    PyArrow. Spark commits the manifest to ``output_dir/manifest``, which must not already exist. Read the archives
    through the manifest, as it excludes orphan files from failed or retried tasks.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    original = F.max(F.struct("page_id", "url")).alias("value")
    duplicate_payloads = (
        df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy(F.unhex(F.sha2("payload", 256)).alias("key"))
        .agg(original, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    df, lookup_col = with_lookup(
        df, F.unhex(F.sha2("payload", 256)), duplicate_payloads
    )

    archives_uri = Location(spark, f"{output_dir}/archives").uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        members = (
            _build_page_member(date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first_member in members:
            yield pa.RecordBatch.from_pylist(
                [_write_archive(archives_uri, first_member, members, archive_bytes)]
            )

    df.withColumnRenamed(lookup_col, "original").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{output_dir}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{output_dir}/manifest")


def list_archives(
    spark: SparkSession, directory: str, with_content: bool = False
) -> DataFrame:
    """Recursively list the ``.warc.gz`` files in a directory.

    ``with_content`` makes Spark load each file in full, up to 2 GB. Use it for storage that PyArrow can't access.
    """
    files = spark.read.format("binaryFile").load(
        directory, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select(
        F.col("_metadata.file_path").alias("path"), *["content"] * with_content
    )


def read_archives(
    archives: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read one row per record from ``archives``, which has a ``path`` column and an optional ``content`` column.

    The output columns are ``path``, the gzip member's ``offset``, ``record_type``, the header ``fields`` keyed by
    lower-case name, ``http_status``, ``payload`` (null for a revisit) and ``problem``. ``problem`` is null for a
    valid record, and ``block_digest`` or ``payload_digest`` on a digest mismatch. Unreadable records have only a
    path, an offset and a problem of ``bad_gzip``, ``truncated``, ``bad_header``, ``bad_length`` or ``too_large``.
    """
    has_content = "content" in archives.columns

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            with (
                io.BytesIO(archive["content"] or b"")
                if has_content
                else _open(archive["path"])
            ) as stream:
                for record in read_records(stream, max_record_bytes):
                    rows.append({"path": archive["path"], **record})
                    buffered_bytes += 1024 + len(record.get("payload") or b"")
                    if buffered_bytes >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    num_partitions = cpu_bound_partition_count(archives.sparkSession)
    files = (
        archives.select("path", "content")
        if has_content
        else archives.select("path").dropna().repartition(num_partitions)
    )
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per record, resolving each revisit to the response that holds its payload.

    The columns are ``page_id``, the full payload's ``payload_bytes`` and SHA-1 ``payload_digest``, ``record_type``,
    ``refers_to`` (the referenced response's page id), ``url``, ``offset`` and ``problem``. A revisit whose response
    is missing has the problem ``no_response``.
    """
    fields = F.col("fields")
    index = materialise(
        records.select(
            fields["page-id"].try_cast("long").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            fields["warc-record-id"].alias("record_id"),
            fields["warc-refers-to"].alias("response_id"),
            fields["warc-target-uri"].alias("url"),
            *("record_type", "offset", "problem"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = index.where(is_revisit).drop("payload_bytes", "payload_digest")
    responses = materialise(
        index.where("record_type = 'response'")
        .selectExpr(
            "record_id AS response_id",
            "page_id AS refers_to",
            "payload_bytes",
            "payload_digest",
        )
        .join(revisits.select("response_id").distinct(), "response_id", "left_semi")
        .distinct()
    )
    problem = F.coalesce(
        "problem", F.when(F.col("payload_digest").isNull(), "no_response")
    )
    resolved_revisits = revisits.join(responses, "response_id", "left").withColumn(
        "problem", problem
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "offset",
        "problem",
    )
    return (
        index.where(~is_revisit)
        .unionByName(resolved_revisits, allowMissingColumns=True)
        .select(*columns)
    )


def _build_page_member(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = labelled_digest(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None or original["page_id"] == page_id:
        return build_record_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], date, digest
        ),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return build_record_member(fields | revisit_fields, http_header)


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters so that the URL is safe in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _write_archive(
    directory: str, first_member: bytes, members: Iterator[bytes], archive_bytes: int
) -> dict[str, Any]:
    """Write gzip members until the file reaches ``archive_bytes``. It keeps a temporary name until it is complete."""
    fs, path = _resolve_filesystem(directory)
    fs.create_dir(path)
    name = f"{uuid.uuid4().hex}.warc.gz"
    record_count = 1
    with fs.open_output_stream(
        f"{path}/{name}.open", compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        bytes_written = stream.write(first_member)
        while bytes_written < archive_bytes and (member := next(members, None)):
            bytes_written, record_count = (
                bytes_written + stream.write(member),
                record_count + 1,
            )
    fs.move(f"{path}/{name}.open", f"{path}/{name}")
    return {
        "path": f"{directory}/{name}",
        "records": record_count,
        "length": bytes_written,
    }


def _open(uri: str) -> BinaryIO:
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
