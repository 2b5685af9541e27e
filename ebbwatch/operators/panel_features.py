"""Feature engineering for the churn model, shared by training and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import elapsed_days
from ebbwatch.operators.cleaning import cast_panel_columns
from ebbwatch.operators.features import (
    LAG,
    MEASURE,
    RECENCY,
    FeatureMetadata,
    FeatureCatalog,
    LagFeatures,
    pack_columns,
)
from ebbwatch.operators.histories import Calendar
from ebbwatch.operators.labels import (
    ChurnRule,
    build_gap_free_histories,
    build_labelled_histories,
    with_churn_label,
)
from ebbwatch.operators.ordering import OrderedGroups
from ebbwatch.schemas import (
    ACTIVITY_DATES,
    DATE,
    MEASURES,
    NEXT_EQUITY,
    TARGET,
    require_columns,
)


@dataclass(frozen=True)
class PanelSpec:
    """Feature configuration: ``depth`` lags and a rolling mean per measure, and recency in days per activity date.

    The mean covers the current value and its lags. ``differences`` adds each measure's change since every lag.
    """

    measures: Sequence[str] = MEASURES
    depth: int = 3
    activity_dates: Sequence[str] = ACTIVITY_DATES
    differences: bool = False

    @property
    def catalog(self) -> FeatureCatalog:
        """The catalog of all features, with each one's family and source column."""
        return FeatureCatalog(
            [
                *(FeatureMetadata(name, MEASURE, name) for name in self.measures),
                *self._lag_features.features(),
                *(
                    FeatureMetadata(name, RECENCY, date_col)
                    for name, date_col in self._recencies.items()
                ),
            ]
        )

    @property
    def _lag_features(self) -> LagFeatures:
        return LagFeatures(
            self.measures, self.depth, {"": self.depth + 1}, self.differences
        )

    @property
    def _recencies(self) -> dict[str, str]:
        return {f"{DATE}_diff_{date_col}": date_col for date_col in self.activity_dates}

    def with_recencies(self, df: DataFrame) -> DataFrame:
        """Add the days elapsed from each activity date to the snapshot date, negative for future dates."""
        return df.withColumns(
            {
                name: elapsed_days(date_col, DATE)
                for name, date_col in self._recencies.items()
            }
        )

    def apply(self, histories: OrderedGroups) -> DataFrame:
        """Add all configured features to the account histories."""
        require_columns(histories.rows(), [*self.measures, *self.activity_dates])
        return self.with_recencies(self._lag_features.apply(histories))

    def pack(self, df: DataFrame) -> DataFrame:
        """Pack the measures and their lags into the array columns ``measures`` and ``lags``."""
        return pack_columns(
            df, {"measures": self.measures, "lags": self.catalog.names(LAG)}
        )


def panel_features(
    raw: DataFrame, spec: PanelSpec = PanelSpec(), rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Build the labelled panel with its features. Lags skip dormant months, which the panel excludes."""
    return spec.apply(build_labelled_histories(raw, rule))


def build_scoring_features(
    raw: DataFrame,
    spec: PanelSpec = PanelSpec(),
    rule: ChurnRule = ChurnRule(),
    calendar: Calendar | None = None,
) -> DataFrame:
    """Build features for the accounts funded on the panel's latest date, matching those later used in training."""
    calendar = calendar or Calendar.of(cast_panel_columns(raw))
    lead_dates = {"_next_date": (DATE, 1), "_outcome_date": (DATE, rule.horizon)}
    histories = with_churn_label(
        build_gap_free_histories(raw, calendar), rule
    ).with_neighbours(lead_dates)
    # A funded row can't be classed as dormant, so it will be included in the panel once its outcome is known.
    is_label_pending = F.isnull("_outcome_date") & rule.is_funded()
    features_df = spec.apply(histories.where(rule.is_learned_from() | is_label_pending))
    is_current = F.isnull("_next_date") & (
        F.col(DATE) == F.lit(calendar.latest).cast("timestamp_ntz")
    )
    return features_df.where(is_current).drop(*lead_dates, NEXT_EQUITY, TARGET)
