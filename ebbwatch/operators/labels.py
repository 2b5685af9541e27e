"""Build churn labels for account snapshots, based on whether future equity falls below a threshold."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.times import month_index
from ebbwatch.operators.cleaning import has_any_value, cast_panel_columns
from ebbwatch.operators.features import lag_column_name
from ebbwatch.operators.histories import (
    Calendar,
    group_by_account,
    drop_gapped_accounts,
    select_leading_columns,
)
from ebbwatch.operators.ordering import OrderedGroups
from ebbwatch.schemas import (
    ACCOUNT,
    DATE,
    EQUITY,
    NEXT_EQUITY,
    ROW_NO,
    TARGET,
    UPDATE_ID,
)
from ebbwatch.session import run_concurrently

CHURNS, STAYS, DORMANT = 1, 0, -1


@dataclass(frozen=True)
class ChurnRule:
    """An account churns if its equity is at least ``threshold`` now and below it ``horizon`` snapshots later.

    Accounts that stay below the threshold are dormant and are excluded from training. Those that recover count as
    retained, unless ``funded_only`` limits the panel to the accounts that would be scored in production.
    """

    threshold: float = 25.0
    horizon: int = 1
    funded_only: bool = False

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError(
                f"the horizon must be at least one snapshot, not {self.horizon}"
            )

    def is_funded(self, equity_col: str = EQUITY) -> Column:
        """Return whether equity is at or above the threshold, or null if equity is null."""
        return F.col(equity_col) >= self.threshold

    def target(self) -> Column:
        """Return the label: 1 for churn, -1 for dormant and 0 otherwise, including when current equity is null."""
        funded = self.is_funded()
        ends_unfunded = ~self.is_funded(NEXT_EQUITY)
        return (
            F.when(ends_unfunded & funded, CHURNS)
            .when(ends_unfunded & ~funded, DORMANT)
            .otherwise(STAYS)
        )

    def is_learned_from(self) -> Column:
        """Return whether a labelled row is eligible for training."""
        is_eligible = F.isnotnull(NEXT_EQUITY) & (F.col(TARGET) != DORMANT)
        return is_eligible & self.is_funded() if self.funded_only else is_eligible


def build_gap_free_histories(
    raw_df: DataFrame, calendar: Calendar | None = None
) -> OrderedGroups:
    """Cast raw snapshots and keep the gap-free histories. For a subset, pass the full panel's ``calendar``."""
    panel_df = cast_panel_columns(raw_df)
    histories_and_calendar = run_concurrently(
        raw_df.sparkSession,
        lambda: group_by_account(panel_df),
        lambda: calendar or Calendar.of(panel_df),
    )
    return drop_gapped_accounts(*histories_and_calendar)


def with_churn_label(histories: OrderedGroups, rule: ChurnRule) -> OrderedGroups:
    """Add ``next_eom_equity`` and ``target`` to every row."""
    with_next_equity = histories.with_neighbours({NEXT_EQUITY: (EQUITY, rule.horizon)})
    return with_next_equity.transform(lambda df: df.withColumn(TARGET, rule.target()))


def build_labelled_histories(
    raw_df: DataFrame, rule: ChurnRule = ChurnRule(), calendar: Calendar | None = None
) -> OrderedGroups:
    """Return the :func:`prepare_panel` rows, still grouped so that downstream steps can reuse the shuffle."""
    histories = with_churn_label(
        build_gap_free_histories(raw_df, calendar), rule
    ).where(rule.is_learned_from())
    return _with_row_number(histories, ROW_NO)


def prepare_panel(
    raw_df: DataFrame, rule: ChurnRule = ChurnRule(), calendar: Calendar | None = None
) -> DataFrame:
    """Build the typed, gap-free panel with ``next_eom_equity``, ``target`` and a per-account ``row_no``.

    Dormant rows and rows with unknown future equity are dropped.
    """
    return build_labelled_histories(raw_df, rule, calendar).rows()


def build_labels_by_horizon(
    raw_df: DataFrame, horizons: Sequence[int] = (1, 2, 3), threshold: float = 25.0
) -> DataFrame:
    """Label every gap-free row once per horizon with known future equity, keeping the dormant class."""
    lead_specs = {f"_ahead_{horizon}": (EQUITY, horizon) for horizon in horizons}
    leads_df = (
        _with_row_number(
            build_gap_free_histories(select_leading_columns(raw_df, DATE)), "position"
        )
        .with_neighbours(lead_specs)
        .rows()
    )
    stack_args = ", ".join(
        f"{horizon}, {name}" for name, (_, horizon) in lead_specs.items()
    )
    unpivoted_df = leads_df.selectExpr(
        "*", f"stack({len(lead_specs)}, {stack_args}) AS (months_ahead, {NEXT_EQUITY})"
    )
    target = ChurnRule(threshold).target().alias(TARGET)
    known_outcomes_df = unpivoted_df.where(F.isnotnull(NEXT_EQUITY))
    return known_outcomes_df.select(
        ACCOUNT, "position", "months_ahead", DATE, EQUITY, NEXT_EQUITY, target
    )


def compute_preparation_funnel(
    raw_df: DataFrame, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Count the rows and accounts remaining and removed at each stage of :func:`prepare_panel`."""
    raw_filters = {
        "raw": F.lit(True),
        "non_empty": has_any_value(raw_df),
        "with_id": F.isnotnull(ACCOUNT),
    }
    label_filters = {
        "gap_free": F.lit(True),
        "labelled": F.isnotnull(NEXT_EQUITY),
        "kept": rule.is_learned_from(),
    }
    labelled_df = with_churn_label(
        build_gap_free_histories(select_leading_columns(raw_df, DATE)), rule
    ).rows()
    funnel_df = _count_by_stage(raw_df, raw_filters, first=1).union(
        _count_by_stage(labelled_df, label_filters, first=1 + len(raw_filters))
    )

    def count_removed(column: str) -> Column:
        return F.coalesce(
            F.lag(column).over(Window.orderBy("stage_no")) - F.col(column), F.lit(0)
        )

    return funnel_df.withColumns(
        {
            "rows_removed": count_removed("n_rows"),
            "accounts_removed": count_removed("n_accounts"),
        }
    )


def get_account_history(
    raw_df: DataFrame, account_id: str | None, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Return one account's labelled rows. The account filter is pushed down to the scan."""
    panel_df = cast_panel_columns(select_leading_columns(raw_df, DATE))
    labelled_df = prepare_panel(
        panel_df.where(F.col(ACCOUNT) == F.lit(account_id)), rule, Calendar.of(panel_df)
    )
    return labelled_df.select(ACCOUNT, ROW_NO, DATE, EQUITY, NEXT_EQUITY, TARGET)


def find_reactivated_rows(
    raw_df: DataFrame, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Return account reactivations: labelled rows whose previous labelled row had equity below the threshold."""
    lag_col = lag_column_name(EQUITY, 1)
    lagged_df = (
        build_labelled_histories(select_leading_columns(raw_df, DATE), rule)
        .with_neighbours({lag_col: (EQUITY, -1)})
        .rows()
    )
    return lagged_df.where(~rule.is_funded(lag_col)).select(
        ACCOUNT, ROW_NO, DATE, lag_col, EQUITY, NEXT_EQUITY, TARGET
    )


def churn_events(snapshots_df: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Return the funded snapshots whose account is below the threshold in the next calendar month.

    ``snapshots_df`` must be typed and have one row per account and date, with a null ``update_id`` unless the row
    was delivered as an update. Accounts with gaps are not dropped.
    """
    projected_df = snapshots_df.select(
        ACCOUNT, DATE, EQUITY, F.isnotnull(UPDATE_ID).alias("updated")
    )
    lead_specs = {
        "churn_date": (DATE, 1),
        NEXT_EQUITY: (EQUITY, 1),
        "next_updated": ("updated", 1),
    }
    leads_df = group_by_account(projected_df).with_neighbours(lead_specs).rows()
    is_next_month = month_index("churn_date") - month_index(DATE) == 1
    from_update = (F.col("updated") | F.col("next_updated")).alias("from_update")
    events_df = leads_df.where(
        is_next_month & (ChurnRule(threshold).target() == CHURNS)
    )
    return events_df.select(
        ACCOUNT, DATE, EQUITY, "churn_date", NEXT_EQUITY, from_update
    )


def _count_by_stage(
    df: DataFrame, filters: Mapping[str, Column], first: int
) -> DataFrame:
    """Count the rows and accounts that pass each stage's filter, numbering the stages from ``first``."""
    counts_df = df.groupBy(ACCOUNT).agg(
        *(F.count_if(condition).alias(stage) for stage, condition in filters.items())
    )
    stage_structs = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.coalesce(F.sum(stage), F.lit(0)).alias("n_rows"),
            F.count(F.when(F.col(stage) > 0, F.col(ACCOUNT))).alias("n_accounts"),
        )
        for stage_no, stage in enumerate(filters, first)
    ]
    return counts_df.agg(F.array(*stage_structs).alias("sizes")).select(
        F.inline("sizes")
    )


def _with_row_number(histories: OrderedGroups, col_name: str) -> OrderedGroups:
    return histories.with_position(col_name).transform(
        lambda df: df.withColumn(col_name, F.col(col_name).cast("int"))
    )
