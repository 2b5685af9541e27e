"""Versioned Parquet tables with atomic replace, append and upsert.

Each write goes to a new versioned subfolder and is committed only once its marker file exists. A job that
fails mid-write therefore leaves the table unchanged, and files are never deleted or overwritten. Concurrent
writers to the same table are not supported.

Frequently updated tables are split into logical partitions (``parts``), for example by day. The commit marker lists
each partition's folders so readers can prune partitions. A partition with too many folders is compacted into one.
"""

import json
import math
import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from ebbwatch.session import map_concurrently
from ebbwatch.sources.filesystem import Location

# Partitions with more folders than this are compacted, at most one in MAX_FOLDERS per write to amortise the cost.
MAX_FOLDERS = 12
# Partition numbers are taken modulo this value.
MAX_PARTS = 1024
# Append-only tables without a partition expression start a new partition after this many writes.
WRITES_PER_PART = 128

_MARKER = "_COMMITTED.json"
_FULL = "full"
_ADDED = "added"
_CHANGED = "changed"
_FOLDED = "folded"
_FOLDER_NAME = re.compile(
    rf"(\d{{9}})-({_FULL}|{_ADDED}|{_CHANGED}|{_FOLDED})(?:-([^/]+))?"
)
_DELETED, _PART = "_deleted", "_part"


class _WriteAttempt(NamedTuple):
    """A committed or uncommitted write to a table, as encoded in its folder name."""

    version: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"{self.version:09d}-{self.kind}" + (
            f"-{quote(self.label, safe='')}" if self.label else ""
        )


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table stored in a folder.

    Use :meth:`append` for tables without ``keys`` and :meth:`upsert` for tables with non-null ``keys``. Both
    are idempotent: they take a label that identifies the batch and skip the write if it is already committed.
    Readers need only the path.

    ``part`` is a SQL expression that derives an integer partition number from a row's keys. ``partition_by`` lists
    partition columns for a table that is only ever replaced.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    part: str | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(map(self._finished, self._attempts()))

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._labelled(label) is not None

    def version(self) -> int:
        """Return the latest committed version."""
        return self._latest().version

    def properties(self) -> dict[str, Any]:
        """Return the JSON properties stored with the latest commit."""
        return self._description(self._latest())["properties"]

    def read(
        self, version: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (latest by default), optionally limited to the partitions in ``parts``."""
        metadata = self._description(self._latest(version))
        folder_groups = [
            group
            for part, group in metadata["parts"].items()
            if parts is None or int(part) in parts
        ]
        folders = [folder for group in folder_groups for folder in group]
        base = self._scan(
            metadata, [folder for folder in folders if not _is_change_folder(folder)]
        )
        change_folders = list(filter(_is_change_folder, folders))
        keys = metadata["keys"]
        if not change_folders:
            return base
        changes = self._scan(metadata, change_folders)
        if len({folder.partition("/")[0] for folder in change_folders}) > 1:
            changes = _get_latest_changes(changes, keys)
        return (
            base.join(changes, keys, "left_anti")
            .unionByName(_drop_deleted_rows(changes))
            .select(*base.columns)
        )

    def part_number(self, offset: int = 0) -> Column:
        """Return an expression for each row's partition number, shifted by ``offset``."""
        return F.expr(f"INT(pmod(({self.part}) % {MAX_PARTS} + {offset}, {MAX_PARTS}))")

    def parts_of(self, df: DataFrame, offsets: Iterable[int] = (0,)) -> list[int]:
        """Return the sorted, distinct partition numbers for the keys in ``df``, shifted by each of ``offsets``."""
        part_numbers = df.select(F.explode(F.array(*map(self.part_number, offsets))))
        return sorted(number for (number,) in part_numbers.distinct().collect())

    def read_parts_of(self, df: DataFrame) -> DataFrame:
        """Read the current rows of only the partitions that the keys in ``df`` map to."""
        return self.read(parts=self.parts_of(df))

    def written_by(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the commit with this label."""
        commit = self._labelled(label)
        return _drop_deleted_rows(
            self._scan(self._description(commit), [commit.folder])
        )

    def keys_changed_since(self, version: int) -> DataFrame:
        """Return the keys changed by upserts after ``version``. The result may contain duplicates."""
        newer_attempts = takewhile(
            lambda attempt: attempt.version > version, self._attempts()
        )
        folders = [
            attempt.folder
            for attempt in newer_attempts
            if attempt.kind == _CHANGED and self._finished(attempt)
        ]
        return self._scan(self._description(self._latest()), folders).select(*self.keys)

    def replace(
        self, df: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write(df, _FULL, "", properties)

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` idempotently and return the written rows."""
        if self.has(label):
            return self.written_by(label)
        written = self._write(df, _ADDED, label, None)
        self._fold_crowded_parts()
        return written

    def upsert(
        self,
        df: DataFrame,
        label: str,
        deletes: DataFrame | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Idempotently upsert ``df`` and delete the keys in ``deletes``. Return the upserted rows as stored.

        Only the changes are written, so the cost scales with the batch size rather than the table size.
        """
        if not self.keys:
            raise ValueError(
                f"open the table at {self.path} with its keys to upsert into it"
            )
        if self.has(label):
            return self.written_by(label)
        changes = df.withColumn(_DELETED, F.lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, F.lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        written = self._write(changes, _CHANGED, label, properties)
        self._fold_crowded_parts()
        return written

    def _fold_crowded_parts(self) -> None:
        metadata = self._description(self._latest())
        folder_counts = {
            int(part): len(folders) for part, folders in metadata["parts"].items()
        }
        candidates = sorted(folder_counts, key=folder_counts.get, reverse=True)[
            : math.ceil(len(folder_counts) / MAX_FOLDERS)
        ]
        if parts_to_compact := [
            part for part in candidates if folder_counts[part] > MAX_FOLDERS
        ]:
            df = self.read(parts=parts_to_compact).hint("rebalance")
            self._write(df, _FOLDED, "", metadata["properties"], parts_to_compact)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        properties: Mapping | None,
        compacted_parts: Sequence[int] = (),
    ) -> DataFrame:
        previous_parts = (
            self._description(self._latest())["parts"]
            if kind != _FULL and self.exists()
            else {}
        )
        parts = {
            int(part): folders
            for part, folders in previous_parts.items()
            if int(part) not in compacted_parts
        }
        attempt = _WriteAttempt(
            1 + next((previous.version for previous in self._attempts()), 0),
            kind,
            label,
        )
        if self.part:
            df.withColumn(_PART, self.part_number()).write.parquet(
                self._path_of(attempt), partitionBy=_PART
            )
            subfolders = Location(self.spark, self._path_of(attempt)).children(
                f"{_PART}=*"
            )
            new_folders = {
                int(name.partition("=")[2]): f"{attempt.folder}/{name}"
                for name in subfolders
            }
        else:
            df.write.parquet(
                self._path_of(attempt), partitionBy=list(self.partition_by)
            )
            new_folders = {
                min(
                    compacted_parts,
                    default=0 if self.keys else attempt.version // WRITES_PER_PART,
                ): attempt.folder
            }
        for part, folder in new_folders.items():
            parts.setdefault(part, []).append(folder)
        metadata = {
            "schema": df.drop(_DELETED).schema.jsonValue(),
            "keys": list(self.keys),
            "partition_by": list(self.partition_by),
            "parts": parts,
            "properties": dict(properties or {}),
        }
        self._marker(attempt).publish_text(json.dumps(metadata))
        return _drop_deleted_rows(self._scan(metadata, [attempt.folder]))

    def _attempts(self, pattern: str = "*") -> Iterator[_WriteAttempt]:
        """Return write attempts, including uncommitted ones, newest first."""
        matches = filter(
            None,
            map(
                _FOLDER_NAME.fullmatch,
                Location(self.spark, self.path).children(pattern),
            ),
        )
        return (
            _WriteAttempt(int(match[1]), match[2], unquote(match[3] or ""))
            for match in matches
        )

    def _latest(self, version: int | None = None) -> _WriteAttempt:
        """Return the latest committed write, at or before ``version`` if given."""
        for attempt in self._attempts():
            if (version is None or attempt.version <= version) and self._finished(
                attempt
            ):
                return attempt
        raise FileNotFoundError(f"no table has been stored at {self.path}")

    def _labelled(self, label: str) -> _WriteAttempt | None:
        if not label:
            raise ValueError("a delivery needs a label")
        candidates = self._attempts(f"*-{quote(label, safe='')}")
        return next(
            (
                attempt
                for attempt in candidates
                if attempt.label == label and self._finished(attempt)
            ),
            None,
        )

    def _path_of(self, attempt: _WriteAttempt) -> str:
        return f"{self.path}/{attempt.folder}"

    def _marker(self, attempt: _WriteAttempt) -> Location:
        return Location(self.spark, f"{self._path_of(attempt)}/{_MARKER}")

    def _finished(self, attempt: _WriteAttempt) -> bool:
        return self._marker(attempt).exists()

    def _description(self, commit: _WriteAttempt) -> dict[str, Any]:
        return json.loads(self._marker(commit).read_text())

    def _scan(self, metadata: Mapping[str, Any], folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        if any(map(_is_change_folder, folders)):
            schema.add(_DELETED, BooleanType())
        reader = self.spark.read.schema(schema).option(
            "recursiveFileLookup", not metadata["partition_by"]
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))


@dataclass(frozen=True)
class TableFolder:
    """A job's output folder, which holds one :class:`StoredTable` per name."""

    spark: SparkSession
    path: str

    def table(
        self,
        name: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        part: str | None = None,
    ) -> StoredTable:
        """Open the named table, which need not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", keys, partition_by, part)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of the named table."""
        return self.table(name).read()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the named table and return the written rows."""
        return self.table(name).replace(df)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        written = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written, strict=True))


def _is_change_folder(folder: str) -> bool:
    return _FOLDER_NAME.match(folder)[2] == _CHANGED


def _get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    version = F.regexp_extract(
        "_metadata.file_path", rf"/(\d+)-[^/]*(/{_PART}=\d+)?/[^/]*$", 1
    ).cast("long")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("_version")))
    return (
        changes.withColumn("_version", version)
        .withColumn("_age", rank)
        .where("_age = 1")
        .drop("_version", "_age")
    )


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.where(f"NOT {_DELETED}").drop(_DELETED) if _DELETED in df.columns else df
