"""Helpers for generating columns in bulk.

Feature tables have a hundred columns or more. Defining them as SQL strings costs one JVM call per
column, whereas the same expression built from ``Column`` operators costs dozens.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list_sql(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build one aliased column per ``name: SQL expression`` entry."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace one column per ``name: SQL expression`` entry, in a single projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def double_array(names: Iterable[str]) -> Column:
    """Combine the named numeric columns into an ``array<double>``, preserving null elements."""
    elements = ", ".join(f"DOUBLE({quoted(name)})" for name in names)
    return F.expr(
        f"array({elements})" if elements else "CAST(array() AS ARRAY<DOUBLE>)"
    )
