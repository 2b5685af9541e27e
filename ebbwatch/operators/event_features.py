"""Feature tables for traffic time series: counts per bucket with their lags, differences and moving averages."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.columns import quoted
from ebbwatch.functions.times import bucket_column_name
from ebbwatch.operators.events import (
    Aggregations,
    aggregate_events,
    named_aggregates,
    time_extent,
)
from ebbwatch.operators.features import (
    DIFFERENCE,
    LAG,
    MEASURE,
    RATIO,
    FeatureMetadata,
    FeatureCatalog,
    DerivedMeasure,
    LagFeatures,
    pack_columns,
)
from ebbwatch.operators.ordering import OrderedGroups
from ebbwatch.schemas import ROUTE, USER
from ebbwatch.sources.scratch import materialise

REQUESTS_PER_USER = "requests_per_user"
COUNTS = ("size", "nunique")


@dataclass(frozen=True)
class SeriesSpec:
    """Configuration of the time series and features to build from a request log."""

    dimensions: Sequence[str] = (ROUTE,)
    width: int = 30
    aggregations: Aggregations = field(
        default_factory=lambda: {USER: COUNTS, ROUTE: COUNTS}
    )
    depth: int = 8
    average_lengths: Sequence[int] = (3, 5, 8)

    @property
    def bucket(self) -> str:
        """The name of the bucket column."""
        return bucket_column_name(self.width)

    @property
    def keys(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.dimensions, self.bucket]

    @property
    def measures(self) -> list[str]:
        """The names of the aggregated columns."""
        return list(named_aggregates(self.aggregations))

    @property
    def lag_features(self) -> LagFeatures:
        """The lag feature configuration for the measures. The requests-per-user ratio is not lagged."""
        window_sizes = {f"_{size}": size for size in self.average_lengths}
        return LagFeatures(
            self.measures,
            self.depth,
            window_sizes,
            differences=True,
            implied=self._implied,
        )

    @property
    def catalog(self) -> FeatureCatalog:
        """The catalog of all features, with their families and source measures."""
        measure_features = [
            FeatureMetadata(name, MEASURE, name) for name in self.measures
        ]
        ratio_features = (
            [FeatureMetadata(REQUESTS_PER_USER, RATIO, "user_size")]
            if self._counts_users
            else []
        )
        return FeatureCatalog(
            [*measure_features, *ratio_features, *self.lag_features.features()]
        )

    @property
    def _implied(self) -> dict[str, DerivedMeasure]:
        """The redundant measures: every ``size`` is the same row count, and a dimension's ``nunique`` is always 1."""
        agg_specs = named_aggregates(self.aggregations)
        size_cols = [name for name, (_, agg) in agg_specs.items() if agg == "size"]
        if not size_cols:
            return {}
        constant_cols = [
            name
            for name, (col, agg) in agg_specs.items()
            if agg == "nunique" and col in self.dimensions
        ]
        row_count = DerivedMeasure(size_cols[0])
        constant_one = DerivedMeasure(size_cols[0], "IF({} IS NULL, NULL, 1L)")
        return dict.fromkeys(size_cols[1:], row_count) | dict.fromkeys(
            constant_cols, constant_one
        )

    @property
    def _counts_users(self) -> bool:
        return {"user_size", "user_nunique"} <= set(self.measures)

    def ordered(
        self, aggregated_df: DataFrame, max_length: int | None = None
    ) -> OrderedGroups:
        """Group aggregated buckets into time-ordered series, adding requests per user if both counts exist."""
        if self._counts_users:
            aggregated_df = aggregated_df.withColumn(
                REQUESTS_PER_USER, F.try_divide("user_size", "user_nunique")
            )
        return OrderedGroups.of(
            aggregated_df, self.dimensions, [self.bucket], max_length
        )

    def drop_warmup(self, df: DataFrame) -> DataFrame:
        """Drop rows with incomplete lags. A series of ``depth`` buckets or fewer is dropped entirely."""
        return df.where(F.isnotnull(quoted(self.lag_features.deepest_lag())))

    def pack(self, df: DataFrame) -> DataFrame:
        """Pack the lags and differences of each measure ``f`` into the arrays ``f_lags`` and ``diff_f_lags``."""
        catalog = self.catalog
        columns_by_array = {
            f"{prefix}{measure}_lags": catalog.names(family, source=measure)
            for prefix, family in (("", LAG), ("diff_", DIFFERENCE))
            for measure in self.measures
        }
        return pack_columns(df, columns_by_array)


ROUTE_SERIES = SeriesSpec(dimensions=(ROUTE,), width=30, aggregations={USER: COUNTS})
USER_ROUTE_SERIES = SeriesSpec(dimensions=(USER, ROUTE), width=600)
USER_SERIES = SeriesSpec(dimensions=(USER,), width=600)


@dataclass(frozen=True)
class EventFeatures:
    """A feature table with its bucket grid's ``origin`` and an upper bound on series length (``longest``)."""

    spec: SeriesSpec
    origin: int
    longest: int
    lagged: DataFrame

    def rows(self) -> DataFrame:
        """Return one row per series and bucket, with one column per feature."""
        return self.spec.lag_features.with_derived(self.lagged)

    def model_rows(self) -> DataFrame:
        """Return the rows after each series' warm-up period, materialised for reuse in fitting and scoring.

        Only the lags are stored; the derived features are cheaper to recompute than to read.
        """
        return self.spec.lag_features.with_derived(
            materialise(self.spec.drop_warmup(self.lagged))
        )


def event_features(
    requests_df: DataFrame, spec: SeriesSpec, origin: int | None = None
) -> EventFeatures:
    """Build a request log's feature table. Buckets align to ``origin``, by default the earliest event time."""
    time_range = time_extent(requests_df)
    origin = time_range.first if origin is None else origin
    aggregated_df = aggregate_events(
        requests_df, spec.dimensions, spec.width, spec.aggregations, origin
    )
    max_length = time_range.most_buckets(spec.width)
    return EventFeatures(
        spec,
        origin,
        max_length,
        spec.lag_features.with_lags(spec.ordered(aggregated_df, max_length)),
    )
