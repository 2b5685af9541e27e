"""List and read files on executors, and export DataFrame rows as individual files."""

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ebbwatch.sources.filesystem import Location
from ebbwatch.sources.scratch import materialise

# Spark's built-in readers skip paths with a component that starts with a dot or underscore.
HIDDEN_NAME = r"(^|/)[._]"

_DATA_NAME = r"(?i)\.(csv(\.gz|\.bz2|\.zst)?|zip)$"
_UNFINISHED_NAME = r"(^|/)(_temporary|\.(spark|hive)-staging[^/]*)/|\._COPYING_$"
_LISTING = pa.schema({"name": pa.string(), "size": pa.int64()})
_PORTABLE_NAME = re.compile(r"[a-z0-9][a-z0-9._-]{0,200}\.(csv|zip)")
_ESCAPED_PREFIX = "escaped/"


class StoreError(Exception):
    """A storage read failed. This doesn't mean the file is corrupt, so the task should be retried."""


class _StoreReader(io.BufferedReader):
    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StoreError(error) from error

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Seek, raising ``OSError`` for a negative position like built-in files do. ``zipfile`` relies on this."""
        try:
            return super().seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise OSError(error) from error


@dataclass(frozen=True)
class Folder:
    """A folder on a mounted disk, HDFS or cloud storage that tasks access through Arrow."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Folder":
        """Resolve a Spark path to a folder, converting Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
        return cls(re.sub(r"^s3a:", "s3:", Location(spark, path).uri()))

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        return filesystem, f"{root.rstrip('/')}/"

    def entries(self, subfolder: str, recursive: bool) -> pa.RecordBatch:
        """List the relative ``name`` and the ``size`` of each entry in a subfolder. Folders have a null size."""
        filesystem, root = self._opened
        file_infos = filesystem.get_file_info(
            fs.FileSelector(root + subfolder, recursive=recursive)
        )
        names = [info.path.removeprefix(root) for info in file_infos]
        sizes = [info.size for info in file_infos]
        return pa.record_batch([names, sizes], schema=_LISTING)

    def open(self, name: str, decompress: bool = False) -> io.BufferedReader:
        """Open a file for random access, or as a stream that is decompressed according to its extension."""
        filesystem, root = self._opened
        opener = (
            filesystem.open_input_stream if decompress else filesystem.open_input_file
        )
        return _StoreReader(opener(root + name), 2**16)

    def write(self, name: str, content: pa.Buffer) -> None:
        """Write a file, creating parent folders as needed."""
        filesystem, root = self._opened
        if "/" in name:
            filesystem.create_dir(root + name.rpartition("/")[0])
        with filesystem.open_output_stream(root + name, compression=None) as stream:
            stream.write(content)


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """List the relative ``name`` and the ``size`` of every file under a folder, distributing subfolders across tasks.

    Excludes in-progress writes, and hidden files that aren't CSV or ZIP, such as markers and checksums.
    """

    def expand_subfolders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            for subfolder in batch["name"].filter(batch["size"].is_null()).to_pylist():
                yield folder.entries(subfolder, recursive=True)

    schema = from_arrow_schema(_LISTING)
    name = F.col("name")
    top_level = spark.range(1, numPartitions=1).mapInArrow(
        lambda seed: (folder.entries("", False) for _ in seed), schema
    )
    files = top_level.hint("rebalance").mapInArrow(expand_subfolders, schema).dropna()
    return materialise(
        files.where(
            (~name.rlike(HIDDEN_NAME) | name.rlike(_DATA_NAME))
            & ~name.rlike(_UNFINISHED_NAME)
        )
    )


def relative_path(spark: SparkSession, folder: str, uri_col: str) -> Column:
    """Convert the file URI in ``uri_col`` to a path relative to ``folder``."""
    prefix_pattern = rf"^[^/]*(//[^/]*)?(/[^/]+){{{Location(spark, folder).depth()}}}/"
    return F.url_decode(
        F.replace(
            F.regexp_replace(uri_col, prefix_pattern, ""), F.lit("+"), F.lit("%2B")
        )
    )


def export_files(
    files: DataFrame, name_col: str, content_col: str, folder: str
) -> None:
    """Write each row's text or bytes as a file in a new shared ``folder``, from the executors.

    A name that isn't safe on every file system is escaped; :func:`original_name` restores it.
    """
    target = Folder.at(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, data in zip(*batch.columns, strict=True):
                target.write(_to_portable_name(file_name.as_py()), data.as_buffer())
            yield pa.record_batch({"written": [batch.num_rows]})

    write_counts = files.select(name_col, F.col(content_col).cast("binary")).mapInArrow(
        write_partition, "written long"
    )
    write_counts.write.format("noop").mode("append").save()


def original_name(name_col: str) -> Column:
    """Restore the original file name by reversing any escaping applied by :func:`export_files`."""
    decoded = F.unhex(
        F.regexp_replace(name_col, f"^{_ESCAPED_PREFIX}|content$|/", "")
    ).cast("string")
    return F.when(F.col(name_col).startswith(_ESCAPED_PREFIX), decoded).otherwise(
        F.col(name_col)
    )


def _to_portable_name(name: str) -> str:
    if _PORTABLE_NAME.fullmatch(name):
        return name
    return _ESCAPED_PREFIX + "/".join(
        [*re.findall(".{1,200}", name.encode().hex()), "content"]
    )
