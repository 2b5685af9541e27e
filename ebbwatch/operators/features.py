"""Lags, differences and moving averages, shared by traffic series and account histories.

All use row offsets rather than time intervals, and none looks ahead to later rows.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.columns import aliased_columns, quoted
from ebbwatch.functions.numbers import mean_of_non_null
from ebbwatch.operators.ordering import OrderedGroups

MEASURE = "measure"
RATIO = "ratio"
LAG = "lag"
DIFFERENCE = "difference"
MOVING_AVERAGE = "moving_average"
RECENCY = "recency"
INSTRUMENT_MIX = "instrument_mix"
CATEGORY_RATE = "category_rate"
FEATURE_FAMILIES = (
    MEASURE,
    RATIO,
    LAG,
    DIFFERENCE,
    MOVING_AVERAGE,
    RECENCY,
    INSTRUMENT_MIX,
    CATEGORY_RATE,
)


@dataclass(frozen=True)
class FeatureMetadata:
    """A feature's column name, family and source column."""

    name: str
    family: str
    source: str


@dataclass(frozen=True)
class FeatureCatalog:
    """The features of a table, in column order."""

    features: Sequence[FeatureMetadata]

    def names(self, *families: str, source: str | None = None) -> list[str]:
        """Return the feature names, optionally filtered by family and source column."""
        unknown = sorted(set(families) - set(FEATURE_FAMILIES))
        if unknown:
            raise ValueError(
                f"unknown feature families {unknown}; choose from {', '.join(FEATURE_FAMILIES)}"
            )
        return [
            feature.name
            for feature in self.features
            if feature.family in (families or FEATURE_FAMILIES)
            and source in (None, feature.source)
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the catalog as a DataFrame of ``position``, ``name``, ``family`` and ``source``."""
        records = [
            {"position": index, **vars(feature)}
            for index, feature in enumerate(self.features, 1)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(records)).coalesce(1)


def lag_column_name(measure: str, periods: int) -> str:
    """Return the column name for a measure lagged by ``periods`` rows."""
    return f"{measure}_lag_{periods}"


class DerivedMeasure(NamedTuple):
    """A measure computed by a SQL ``formula``, where ``{}`` is a placeholder for the same row's ``source`` measure."""

    source: str
    formula: str = "{}"


@dataclass(frozen=True)
class LagFeatures:
    """Configuration of the features derived from the previous ``depth`` values of each measure.

    ``average_lengths`` maps each moving average's name suffix to its window size, including the current row.
    Averages ignore nulls, and windows are capped at ``depth + 1`` rows. Lags of ``implied`` measures are derived
    from their sources' lags, so they are never fetched, shuffled or stored in intermediate results.
    """

    measures: Sequence[str]
    depth: int
    average_lengths: Mapping[str, int]
    differences: bool
    implied: Mapping[str, DerivedMeasure] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.depth < 1:
            raise ValueError(f"the lag depth must be at least 1, not {self.depth}")
        if any(window_size < 1 for window_size in self.average_lengths.values()):
            raise ValueError("a moving average must span at least one row")

    def features(self) -> list[FeatureMetadata]:
        """Return metadata for the lags, differences and moving averages, in that order."""
        return [
            *(
                FeatureMetadata(name, LAG, measure)
                for name, (measure, _) in self._lags().items()
            ),
            *(
                FeatureMetadata(name, DIFFERENCE, measure)
                for name, (measure, _) in self._differences().items()
            ),
            *(
                FeatureMetadata(name, MOVING_AVERAGE, input_cols[0])
                for name, input_cols in self._averages().items()
            ),
        ]

    def deepest_lag(self) -> str:
        """Return the name of a :meth:`with_lags` column that is null for the first ``depth`` rows of a series."""
        return lag_column_name(
            next(name for name in self.measures if name not in self.implied), self.depth
        )

    def with_lags(self, series: OrderedGroups) -> DataFrame:
        """Add the lags of measures not in ``implied``. These are the only features that read other rows."""
        lag_specs = {
            name: spec
            for name, spec in self._lags().items()
            if spec[0] not in self.implied
        }
        return series.with_neighbours(lag_specs).rows()

    def with_derived(self, lagged_df: DataFrame) -> DataFrame:
        """Add the implied lags, differences and moving averages to the output of :meth:`with_lags`."""
        lags = {
            name: self._lag_sql(measure, -offset)
            for name, (measure, offset) in self._lags().items()
        }
        differences = {
            name: f"{quoted(measure)} - {quoted(lag)}"
            for name, (measure, lag) in self._differences().items()
        }
        averages = {
            name: mean_of_non_null(input_cols)
            for name, input_cols in self._averages().items()
        }
        other_cols = [quoted(name) for name in lagged_df.columns if name not in lags]
        return (
            lagged_df.select(*other_cols, *aliased_columns(lags))
            .select("*", *aliased_columns(differences))
            .withColumns(averages)
        )

    def apply(self, series: OrderedGroups) -> DataFrame:
        """Add all configured features."""
        return self.with_derived(self.with_lags(series))

    def _lags(self) -> dict[str, tuple[str, int]]:
        lags = range(1, self.depth + 1)
        return {
            lag_column_name(measure, lag): (measure, -lag)
            for measure in self.measures
            for lag in lags
        }

    def _lag_sql(self, measure: str, periods: int) -> str:
        source, formula = self.implied.get(measure, DerivedMeasure(measure))
        return formula.format(quoted(lag_column_name(source, periods)))

    def _differences(self) -> dict[str, tuple[str, str]]:
        lag_specs = self._lags() if self.differences else {}
        return {
            f"diff_{lag_col}": (measure, lag_col)
            for lag_col, (measure, _) in lag_specs.items()
        }

    def _averages(self) -> dict[str, list[str]]:
        return {
            f"pred_moving_ave_{measure}{suffix}": [
                measure,
                *(
                    lag_column_name(measure, lag)
                    for lag in range(1, min(window_size, self.depth + 1))
                ),
            ]
            for measure in self.measures
            for suffix, window_size in self.average_lengths.items()
        }


def select_feature_columns(df: DataFrame, exclude: Collection[str]) -> DataFrame:
    """Select all columns except the excluded keys or labels, sorted by name."""
    return df.select(
        *(quoted(name) for name in sorted(df.columns) if name not in exclude)
    )


def pack_columns(
    df: DataFrame, columns_by_array: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Replace each list of columns with one array column, at the position of the list's first column."""
    select_exprs = {name: quoted(name) for name in df.columns}
    for array_col, (first_col, *other_cols) in columns_by_array.items():
        elements = ", ".join(
            [select_exprs[first_col], *map(select_exprs.pop, other_cols)]
        )
        select_exprs[first_col] = f"array({elements}) AS {quoted(array_col)}"
    return df.selectExpr(*select_exprs.values())
