"""Order each account's snapshots and detect gaps in its history.

Labels and lags use row offsets, so they are only correct for accounts with one row per month.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.columns import quoted
from ebbwatch.functions.times import month_index
from ebbwatch.operators.joins import prepare_lookup_table
from ebbwatch.operators.ordering import GroupAggregates, OrderedGroups
from ebbwatch.schemas import ACCOUNT, DATE, EQUITY, require_columns

_MISSING_MONTHS = "_last - _first + 1 - _months"


@dataclass(frozen=True)
class Calendar:
    """The number of distinct snapshot dates in a panel, and the ``latest`` date as a string."""

    n_dates: int
    latest: str | None

    @classmethod
    def of(cls, panel_df: DataFrame) -> "Calendar":
        """Compute the calendar of a typed panel, including rows with a null account ID."""
        return cls(
            *panel_df.agg(F.count_distinct(DATE), F.max(DATE).cast("string")).first()
        )


def get_sort_columns(panel_df: DataFrame) -> list[str]:
    """Return the sort columns for an account's rows: date, equity, then all others in schema order."""
    tiebreaker_cols = [
        quoted(name) for name in panel_df.columns if name not in (ACCOUNT, DATE, EQUITY)
    ]
    return [DATE, EQUITY, *tiebreaker_cols]


def select_leading_columns(panel_df: DataFrame, last_col: str) -> DataFrame:
    """Prune to account, date, equity and the columns through ``last_col`` to reduce scan and shuffle size.

    Sort ties are broken in schema order, so dropping trailing columns does not change the results.
    """
    required_cols = {
        ACCOUNT,
        DATE,
        EQUITY,
        *panel_df.columns[: panel_df.columns.index(last_col) + 1],
    }
    return panel_df.drop(
        *(name for name in panel_df.columns if name not in required_cols)
    )


def group_by_account(panel_df: DataFrame) -> OrderedGroups:
    """Group a typed panel by account, ordered by :func:`get_sort_columns`. Drop rows with a null account ID."""
    require_columns(panel_df, [ACCOUNT, DATE, EQUITY])
    return OrderedGroups.of(
        panel_df.where(F.isnotnull(ACCOUNT)), [ACCOUNT], get_sort_columns(panel_df)
    )


def drop_gapped_accounts(histories: OrderedGroups, calendar: Calendar) -> OrderedGroups:
    """Drop the accounts reported by :func:`find_gapped_accounts`, reusing the shuffle that orders the rows."""
    return histories.having(_history_aggregates(), _gap_reason(calendar).isNull())


def find_gapped_accounts(panel_df: DataFrame) -> DataFrame:
    """Return the accounts with an invalid history, each with the first ``reason`` that applies.

    ``null_date`` means a row has no date. Accounts that don't appear on all of the panel's dates are also
    checked for a ``repeated_month`` or a ``missing_month``. Starting late or ending early is not a gap.
    """
    stats_df = (
        panel_df.where(F.isnotnull(ACCOUNT))
        .groupBy(ACCOUNT)
        .agg(*_history_aggregates().aggregates())
    )
    gapped_df = stats_df.withColumn("reason", _gap_reason(Calendar.of(panel_df))).where(
        "reason IS NOT NULL"
    )
    return gapped_df.selectExpr(
        ACCOUNT,
        "reason",
        "_rows AS n_rows",
        f"coalesce({_MISSING_MONTHS}, 0L) AS missing_months",
    )


def exclude_accounts(panel_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Remove all rows for the given accounts."""
    return panel_df.join(
        prepare_lookup_table(accounts_df.select(ACCOUNT)), ACCOUNT, "left_anti"
    )


def compute_period_coverage(panel_df: DataFrame) -> DataFrame:
    """Count each account's distinct dates and flag it as ``partial`` if it has fewer than the panel."""
    grouped = panel_df.where(F.isnotnull(ACCOUNT)).groupBy(ACCOUNT)
    coverage_df = grouped.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(DATE).alias("n_dates"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.lit(Calendar.of(panel_df).n_dates).cast("long").alias("table_dates"),
    )
    return coverage_df.withColumn("partial", F.col("n_dates") < F.col("table_dates"))


def get_partial_history_rows(panel_df: DataFrame) -> DataFrame:
    """Return the rows of accounts that are missing at least one of the panel's dates."""
    return panel_df.join(
        prepare_lookup_table(
            compute_period_coverage(panel_df).where("partial").select(ACCOUNT)
        ),
        ACCOUNT,
        "left_semi",
    )


def _history_aggregates() -> GroupAggregates:
    month = month_index(DATE)
    return GroupAggregates(
        totals={
            "_rows": F.count("*"),
            "_dated": F.count(DATE),
            "_first": F.min(month),
            "_last": F.max(month),
        },
        distinct={"_dates": F.col(DATE), "_months": month},
    )


def _gap_reason(calendar: Calendar) -> Column:
    return F.expr(f"""CASE
            WHEN _dated < _rows THEN 'null_date'
            WHEN _dates >= {calendar.n_dates} THEN NULL
            WHEN _months < _rows THEN 'repeated_month'
            WHEN {_MISSING_MONTHS} > 0 THEN 'missing_month'
        END""")
