"""Snapshot imputation using only the same account's current and earlier rows, to avoid look-ahead bias."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.columns import aliased_columns, with_expressions
from ebbwatch.operators.features import lag_column_name
from ebbwatch.operators.histories import group_by_account
from ebbwatch.schemas import (
    CATEGORIES,
    DATE,
    HOLDINGS,
    INSTRUMENTS,
    REPORTED_DATES,
    SNAPSHOT_COLUMNS,
    require_columns,
)

# Account state columns, which rarely change from month to month.
FORWARD_FILL_COLUMNS = (*REPORTED_DATES, *CATEGORIES, *HOLDINGS)
# Monthly activity measures, each with one column per instrument and a total column.
FLOW_MEASURES = ("amount_in_new_trades", "new_trades", "revenue")


def repair_snapshots(panel: DataFrame, memory: int = 3) -> DataFrame:
    """Impute missing values in typed snapshots with an account and date, listing changes in ``repaired_columns``.

    Dates on a later day than their snapshot are treated as missing. Missing dates, categories and holdings are
    forward-filled from the account's previous ``memory`` rows. If a flow is missing only its total or only one
    instrument, that value is derived from the others. Total equity is never imputed because labels depend on it.
    """
    require_columns(panel, SNAPSHOT_COLUMNS)
    if memory < 1:
        raise ValueError(f"the memory must be at least one row, not {memory}")
    lags = range(1, memory + 1)
    cleaned_exprs = {
        f"_{name}": _null_if_future_sql(name) for name in FORWARD_FILL_COLUMNS
    }
    lag_specs = {
        lag_column_name(name, lag): (name, -lag)
        for name in cleaned_exprs
        for lag in lags
    }
    histories = group_by_account(
        panel.select(*SNAPSHOT_COLUMNS).where(F.isnotnull(DATE))
    )
    lagged = (
        histories.transform(lambda df: with_expressions(df, cleaned_exprs))
        .with_neighbours(lag_specs)
        .rows()
    )

    candidates = {
        name: [f"_{name}", *(lag_column_name(f"_{name}", lag) for lag in lags)]
        for name in FORWARD_FILL_COLUMNS
    }
    candidates |= {
        name: [name, expr]
        for flow in FLOW_MEASURES
        for name, expr in _balancing_expressions(flow).items()
    }
    repair_exprs = {
        name: f"coalesce({', '.join(exprs)})" for name, exprs in candidates.items()
    }
    changed_sql = ", ".join(
        f"IF({name} <=> {expr}, NULL, '{name}')" for name, expr in repair_exprs.items()
    )
    columns = {name: repair_exprs.get(name, name) for name in SNAPSHOT_COLUMNS}
    return lagged.select(
        *aliased_columns(
            columns | {"repaired_columns": f"concat_ws(',', {changed_sql})"}
        )
    )


def _null_if_future_sql(column: str) -> str:
    return (
        f"IF(datediff({column}, {DATE}) > 0, NULL, {column})"
        if column in REPORTED_DATES
        else column
    )


def _balancing_expressions(flow: str) -> dict[str, str]:
    """Return SQL that derives each flow column from the others, given that the instruments sum to the total."""
    components = [f"{flow}_{instrument}" for instrument in INSTRUMENTS]
    total = f"{flow}_total"
    residuals = {
        name: f"try_subtract({total}, {_try_sum_sql(other for other in components if other != name)})"
        for name in components
    }
    return residuals | {total: _try_sum_sql(components)}


def _try_sum_sql(columns: Iterable[str]) -> str:
    return reduce("try_add({}, {})".format, columns)
