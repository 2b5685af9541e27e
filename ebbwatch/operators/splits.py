"""Chronological panel splits, so that a model is always evaluated on later months than it was trained on.

``train`` is the earliest split. ``test`` is the middle split, used for early stopping and threshold selection,
and ``validation`` is the final holdout. Rows with the same date always belong to the same split.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import as_fraction
from ebbwatch.operators.ordering import OrderedGroups
from ebbwatch.schemas import DATE, TARGET
from ebbwatch.sources.scratch import materialise

SPLIT = "split"
TRAIN, TEST, VALIDATION = SPLITS = ("train", "test", "validation")


@dataclass(frozen=True)
class SplitRule:
    """Target row shares for train and test. Each cutoff is the last date within its share, or the ``nearest``."""

    train_share: float = 0.8
    test_share: float = 0.1
    nearest: bool = False

    def __post_init__(self) -> None:
        train_end, test_end = self.ends()
        if not 0 < train_end <= test_end <= 1:
            raise ValueError(
                f"shares of {self.train_share} and {self.test_share} don't divide a panel"
            )

    def ends(self) -> tuple[Fraction, Fraction]:
        """Return the cumulative shares at which the train and test splits end."""
        train_end = as_fraction(self.train_share)
        return train_end, train_end + as_fraction(self.test_share)


@dataclass(frozen=True)
class CutoffDates:
    """Inclusive end dates of the train and test splits as strings, or ``None`` if no date qualifies."""

    train_end: str | None
    test_end: str | None

    def split(self) -> Column:
        """Return an expression that assigns each row to a split by date."""

        def is_on_or_before(cutoff: str | None) -> Column:
            return F.col(DATE) <= F.lit(cutoff).cast("timestamp_ntz")

        return (
            F.when(is_on_or_before(self.train_end), TRAIN)
            .when(is_on_or_before(self.test_end), TEST)
            .otherwise(VALIDATION)
        )


def cumulative_date_counts(panel: DataFrame) -> DataFrame:
    """Return each date's ``n_rows``, the running total ``rows_so_far`` and the panel total ``all_rows``."""
    counts = materialise(panel.groupBy(DATE).agg(F.count("*").alias("n_rows")))
    dates = OrderedGroups.of(counts, (), [DATE])
    return (
        dates.with_running_sums({"rows_so_far": "n_rows"})
        .with_totals({"all_rows": F.sum("n_rows")})
        .rows()
    )


def find_cutoff_dates(
    date_counts: DataFrame, rule: SplitRule = SplitRule()
) -> CutoffDates:
    """Find the train and test cutoffs from :func:`cumulative_date_counts`, comparing shares as exact fractions."""

    def build_cutoff_expr(share: Fraction) -> Column:
        excess = F.expr(
            f"CAST(rows_so_far AS DECIMAL(19)) * {share.denominator}"
            f" - CAST(all_rows AS DECIMAL(19)) * {share.numerator}"
        )
        if rule.nearest:
            return F.min(F.struct(F.abs(excess), DATE))[DATE]
        return F.max(F.when(excess <= 0, F.col(DATE)))

    return CutoffDates(
        *date_counts.agg(
            *(build_cutoff_expr(end).cast("string") for end in rule.ends())
        ).first()
    )


def split_cutoffs(
    panel: DataFrame, train_share: float = 0.8, test_share: float = 0.1
) -> DataFrame:
    """Return each date's ``cumulative_share``, default ``split``, and ``nearest_split`` under the nearest rule."""
    date_counts = cumulative_date_counts(panel)
    cutoffs, nearest_cutoffs = (
        find_cutoff_dates(date_counts, SplitRule(train_share, test_share, nearest))
        for nearest in (False, True)
    )
    return date_counts.select(
        DATE,
        "n_rows",
        (F.col("rows_so_far") / F.col("all_rows")).alias("cumulative_share"),
        cutoffs.split().alias(SPLIT),
        nearest_cutoffs.split().alias("nearest_split"),
    )


def class_weight(churner_weight: float | None) -> Column:
    """Return ``churner_weight`` for churners in the train split and 1 otherwise. ``None`` or 0 disables weighting."""
    is_weighted = (F.col(SPLIT) == TRAIN) & (F.col(TARGET) == 1)
    return F.when(is_weighted, float(churner_weight or 1)).otherwise(1.0)


def chronological_split(
    panel: DataFrame, rule: SplitRule = SplitRule(), churner_weight: float | None = 1.5
) -> DataFrame:
    """Add ``split`` and ``weight`` columns to a labelled panel. Scans ``panel`` twice."""
    cutoffs = find_cutoff_dates(cumulative_date_counts(panel), rule)
    if cutoffs.train_end is None and not panel.isEmpty():
        raise ValueError(
            f"no date fits the train share: the first date alone has more than {rule.train_share:.0%} of the rows"
        )
    return panel.withColumn(SPLIT, cutoffs.split()).withColumn(
        "weight", class_weight(churner_weight)
    )
