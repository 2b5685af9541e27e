"""A persisted feature table of traffic series, updated incrementally with new and late-arriving requests."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.functions.times import day_number_sql
from ebbwatch.incremental.tally import PartialCountTable, daily_table
from ebbwatch.operators.event_features import COUNTS, SeriesSpec
from ebbwatch.operators.events import (
    aggregate_column,
    bucket_series_requests,
    named_aggregates,
    time_extent,
)
from ebbwatch.operators.ordering import top_n_per_group
from ebbwatch.session import run_concurrently
from ebbwatch.sources.scratch import materialise
from ebbwatch.sources.stored import StoredTable, TableFolder

RECENT_COUNT = "n_recent"


@dataclass(frozen=True)
class SeriesStore:
    """The ``features`` table, plus the ``tally`` table of partial counts that keeps its distinct counts exact.

    Regardless of batch order, the features match a full rebuild from all requests with the original bucket
    alignment. ``n_recent`` counts a bucket's requests that arrived in incremental batches. Both tables are
    partitioned by day, and the small ``days`` table tracks row counts per series and day, so a merge reads only
    the partitions it needs.
    """

    folder: TableFolder
    spec: SeriesSpec
    origin: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "SeriesStore":
        """Open an existing store."""
        folder = TableFolder(spark, path)
        properties = folder.table("features").properties()
        return cls(folder, SeriesSpec(**properties["spec"]), properties["origin"])

    @classmethod
    def create(
        cls, history: DataFrame, spec: SeriesSpec, path: str, origin: int | None = None
    ) -> "SeriesStore":
        """Build the store from a request log, or open it if it already exists."""
        folder = TableFolder(history.sparkSession, path)
        if folder.table("features").exists():
            store = cls.open(history.sparkSession, path)
            if (store.spec.keys, store.spec.catalog) != (
                spec.keys,
                spec.catalog,
            ) or origin not in (None, store.origin):
                raise ValueError(
                    f"{path} already holds other series, features or buckets"
                )
            return store
        if any(
            aggregate not in COUNTS
            for _, aggregate in named_aggregates(spec.aggregations).values()
        ):
            raise ValueError(f"only {' and '.join(COUNTS)} can be kept up to date")
        extent = time_extent(history)
        store = cls(folder, spec, extent.first if origin is None else origin)
        counts = store._tally.add(store._count(history, is_recent=False), "history")
        series = spec.ordered(
            counts.groupBy(*spec.keys).agg(*store._measures()),
            extent.most_buckets(spec.width),
        )
        store._count_days(store._tally.touched(counts), "history")
        store._features.replace(
            store._in_order(spec.lag_features.apply(series)), store._properties()
        )
        return store

    def read(self) -> DataFrame:
        """Read the current feature table."""
        return self._features.read()

    def merge(self, requests: DataFrame, batch_id: str) -> DataFrame:
        """Merge a batch of requests and return the inserted or updated feature rows. Idempotent per ``batch_id``.

        Only those rows are written: the buckets containing the requests, and the rows whose lags depend on them.
        """
        label = f"delivery-{batch_id}"
        if self._features.has(label):
            return self._features.written_by(label)
        batch_counts = self._tally.add(self._count(requests, is_recent=True), label)
        affected_keys = materialise(self._tally.touched(batch_counts))
        new_keys = affected_keys.join(
            self._features.read_parts_of(affected_keys), self.spec.keys, "left_anti"
        )
        self._count_days(new_keys, label)
        totals, neighbour_rows = run_concurrently(
            self.folder.spark,
            lambda: self._tally.totals(batch_counts, self._measures()).withColumn(
                "touched", F.lit(True)
            ),
            lambda: self.neighbours(affected_keys),
        )
        series = self.spec.ordered(
            materialise(totals.unionByName(neighbour_rows, allowMissingColumns=True))
        )

        lagged_flags = {
            f"touched_{lag}": ("touched", -lag) for lag in range(1, self.spec.depth + 1)
        }
        features = self.spec.lag_features.apply(series.with_neighbours(lagged_flags))
        updates = self._in_order(features.where(F.coalesce("touched", *lagged_flags)))
        return self._features.upsert(updates, label, properties=self._properties())

    def neighbours(self, affected_keys: DataFrame) -> DataFrame:
        """Return the stored rows around ``affected_keys``, excluding the affected rows themselves.

        For each day, the range runs from one lag depth before the first affected bucket to one after the last.
        """
        dimensions = list(self.spec.dimensions)
        bucket = self.spec.bucket
        depth = self.spec.depth
        day_keys = [*dimensions, "day"]
        day = F.expr(day_number_sql(bucket)).alias("day")
        ranges = affected_keys.groupBy(*dimensions, day).agg(
            F.min(bucket).alias("start"), F.max(bucket).alias("stop")
        )
        day_index = self.folder.read("days").join(ranges, dimensions, "left_semi")
        days = day_index.groupBy(*day_keys).agg(
            F.sum("rows").alias("rows"), F.min(bucket).alias(bucket)
        )
        window = Window.partitionBy(*dimensions).orderBy("day")
        offsets = days.withColumn("up_to", F.sum("rows").over(window)).withColumn(
            "before", F.expr("up_to - rows")
        )
        nearby_days = F.collect_list(F.struct("day", bucket, "before", "up_to")).over(
            window.rowsBetween(-depth, depth)
        )
        filter_sql = f"filter(nearby, other -> other.up_to > before - {depth} AND other.before < up_to + {depth})"
        affected_days = offsets.withColumn("nearby", nearby_days).join(ranges, day_keys)
        scan_days = materialise(
            affected_days.selectExpr(
                *dimensions, "start", "stop", f"inline({filter_sql})"
            )
        )

        columns = [*self.spec.keys, *self.spec.measures, RECENT_COUNT]
        stored = (
            self._features.read_parts_of(scan_days)
            .select(*columns, day)
            .join(scan_days.drop(bucket), day_keys)
        )
        candidates = stored.join(affected_keys, self.spec.keys, "left_anti")
        distance = F.greatest(
            F.col("start") - F.col(bucket), F.col(bucket) - F.col("stop")
        )
        outside_range = candidates.where(distance > 0).withColumn(
            "earlier", F.col(bucket) < F.col("start")
        )
        nearest = top_n_per_group(
            outside_range, [*dimensions, "start", "earlier"], [distance], depth
        )
        return (
            nearest.select(*columns)
            .union(candidates.where(distance <= 0).select(*columns))
            .distinct()
        )

    def _count_days(self, new_keys: DataFrame, label: str) -> None:
        by_day = new_keys.groupBy(
            *self.spec.dimensions, F.expr(day_number_sql(self.spec.bucket)).alias("day")
        )
        counts = by_day.agg(
            F.count("*").alias("rows"), F.min(self.spec.bucket).alias(self.spec.bucket)
        )
        self.folder.table("days").append(counts, label)

    @property
    def _features(self) -> StoredTable:
        return daily_table(self.folder, "features", self.spec.keys)

    @property
    def _tally(self) -> PartialCountTable:
        return PartialCountTable(self.folder, self.spec.keys)

    def _properties(self) -> dict:
        return {"spec": asdict(self.spec), "origin": self.origin}

    def _count(self, requests: DataFrame, is_recent: bool) -> DataFrame:
        grain = dict.fromkeys([*self.spec.keys, *self.spec.aggregations])
        counts = (
            bucket_series_requests(
                requests, self.spec.dimensions, self.spec.width, self.origin
            )
            .groupBy(*grain)
            .count()
        )
        return counts.withColumn(RECENT_COUNT, F.col("count") * int(is_recent))

    def _measures(self) -> list[Column]:
        measures = [
            (
                F.sum("count")
                if agg == "size"
                else aggregate_column(column, agg, self.spec.dimensions)
            ).alias(name)
            for name, (column, agg) in named_aggregates(self.spec.aggregations).items()
        ]
        return [*measures, F.sum(RECENT_COUNT).alias(RECENT_COUNT)]

    def _in_order(self, features: DataFrame) -> DataFrame:
        return features.select(
            *self.spec.keys, *self.spec.catalog.names(), RECENT_COUNT
        )
