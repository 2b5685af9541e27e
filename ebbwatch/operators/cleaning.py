"""Type casting for raw snapshots: parse dates as timestamps and replace non-finite numbers with null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.columns import quoted
from ebbwatch.functions.numbers import finite
from ebbwatch.functions.times import parse_date
from ebbwatch.schemas import DATE_COLUMNS

_FLOAT_TYPES = ("float", "double")


def has_any_value(df: DataFrame) -> Column:
    """Return a predicate that is true if at least one column is neither null nor NaN."""
    conditions = [
        f"{quoted(name)} IS NOT NULL"
        + (f" AND NOT isnan({quoted(name)})" if dtype in _FLOAT_TYPES else "")
        for name, dtype in df.dtypes
    ]
    return F.expr(" OR ".join(conditions))


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop the rows in which every column is null or NaN."""
    return df.dropna(how="all")


def typed_columns(
    raw_df: DataFrame,
    date_cols: Sequence[str] = DATE_COLUMNS,
    date_format: str | None = None,
    strict: bool = False,
) -> dict[str, Column]:
    """Return a conversion expression for each column of ``raw_df`` that needs one, keyed by column name."""
    conversions = {}
    for name, dtype in raw_df.dtypes:
        if name in date_cols and dtype == "string":
            conversions[name] = parse_date(name, date_format, strict)
        elif name in date_cols and dtype != "timestamp_ntz":
            conversions[name] = F.col(quoted(name)).cast("timestamp_ntz")
        elif dtype in _FLOAT_TYPES:
            conversions[name] = finite(name)
    return conversions


def cast_panel_columns(raw_df: DataFrame) -> DataFrame:
    """Parse dates and null out NaN and infinities. Unlike dropping empty rows, this preserves column pruning."""
    return raw_df.withColumns(typed_columns(raw_df))


def parse_panel(
    raw_df: DataFrame,
    date_cols: Sequence[str] = DATE_COLUMNS,
    date_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Drop empty rows and cast the columns. An unparseable date becomes null, or fails the job if ``strict``."""
    return drop_empty_rows(raw_df).withColumns(
        typed_columns(raw_df, date_cols, date_format, strict)
    )
