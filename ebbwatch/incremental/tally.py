"""Partial counts that are appended in batches and re-aggregated only for the buckets a batch affects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import day_number_sql
from ebbwatch.sources.stored import StoredTable, TableFolder


def daily_table(folder: TableFolder, name: str, keys: Sequence[str]) -> StoredTable:
    """Return a table partitioned by day. The last of ``keys`` must be the time bucket."""
    return folder.table(name, keys, part=day_number_sql(keys[-1]))


@dataclass(frozen=True)
class PartialCountTable:
    """The append-only ``tally`` table of partial counts. The last of ``keys`` must be the time bucket.

    It replaces streaming state. Counts are stored in files rather than in executor memory, so no state
    has to be evicted and late-arriving rows are always counted.
    """

    folder: TableFolder
    keys: Sequence[str]

    def add(self, counts: DataFrame, batch_id: str) -> DataFrame:
        """Append a batch's counts idempotently and return them as stored."""
        return self._table.append(counts, batch_id)

    def totals(self, batch_df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
        """Aggregate across all batches for the keys in ``batch_df``, reading only their daily partitions."""
        bucket = self.keys[-1]
        day_ranges = (
            batch_df.groupBy(self._table.part_number())
            .agg(F.min(bucket), F.max(bucket))
            .collect()
        )
        days, min_buckets, max_buckets = (
            zip(*day_ranges) if day_ranges else ((), (0,), (0,))
        )
        counts = self._table.read(parts=days).where(
            F.col(bucket).between(min(min_buckets), max(max_buckets))
        )
        return (
            counts.join(self.touched(batch_df), list(self.keys), "left_semi")
            .groupBy(*self.keys)
            .agg(*aggregates)
        )

    def touched(self, batch_df: DataFrame) -> DataFrame:
        """Return the distinct keys in a batch."""
        return batch_df.select(*self.keys).distinct()

    @property
    def _table(self) -> StoredTable:
        return self.folder.table("tally", part=day_number_sql(self.keys[-1]))
