"""Column profiling: category frequencies, missing values and implausible dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.columns import quoted
from ebbwatch.operators.cleaning import drop_empty_rows, typed_columns
from ebbwatch.operators.ordering import top_n_per_group
from ebbwatch.schemas import ACCOUNT, DATE, REPORTED_DATES


def unpivot_attributes(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format, with each column's name in ``attribute`` and its value in ``value``."""
    return df.unpivot(
        list(id_cols), [quoted(name) for name in columns], "attribute", "value"
    )


def category_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``n_rows`` per ``attribute`` and ``value``, including nulls. Defaults to all string columns."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return (
        unpivot_attributes(df, columns)
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def categorical_profile(counts: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Compute each attribute's non-null count, distinct count and mode from :func:`category_counts` output.

    The listed ``attributes`` get a row even if the table was empty.
    """
    required = F.explode(F.lit(list(attributes)).cast("array<string>")).alias(
        "attribute"
    )
    padded = counts.unionByName(
        counts.sparkSession.range(0, 1, 1, 1).select(required), allowMissingColumns=True
    )
    non_null_count = F.when(F.isnotnull("value"), F.col("n_rows"))
    return padded.groupBy("attribute").agg(
        F.coalesce(F.sum(non_null_count), F.lit(0)).alias("n_values"),
        F.count("value").alias("n_distinct"),
        F.min(F.when(F.isnotnull("value"), F.struct(-F.col("n_rows"), "value")))[
            "value"
        ].alias("top_value"),
        F.max(non_null_count).alias("top_count"),
    )


def category_shares(counts: DataFrame, top: int = 20) -> DataFrame:
    """Return each attribute's most frequent values and their share of non-null rows, from :func:`category_counts`."""
    non_null = counts.where(F.isnotnull("value"))
    totals = non_null.groupBy("attribute").agg(F.sum("n_rows").alias("total"))
    top_values = top_n_per_group(
        non_null, ["attribute"], [F.desc("n_rows"), "value"], top
    ).join(totals, "attribute")
    return top_values.selectExpr(
        "attribute", "rank", "value", "n_rows", "n_rows / total AS share"
    )


def top_categories(df: DataFrame, column: str, top: int = 10) -> DataFrame:
    """Return the most frequent non-null values with ``n_rows`` and ``rank``, breaking ties by lowest value."""
    counts = (
        df.where(F.isnotnull(column)).groupBy(column).agg(F.count("*").alias("n_rows"))
    )
    return top_n_per_group(counts, (), [F.desc("n_rows"), column], top)


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the given order."""
    return df.orderBy(*order).limit(n)


def missing_value_profile(raw: DataFrame) -> DataFrame:
    """Count the nulls and cast failures in each raw column, ignoring empty rows."""
    cast_exprs = typed_columns(raw)
    non_null_counts = [F.count(quoted(name)) for name in raw.columns]
    parsed_counts = [
        F.count(cast_exprs.get(name, quoted(name))) for name in raw.columns
    ]
    counts = drop_empty_rows(raw).agg(
        F.count("*").alias("n_rows"),
        F.arrays_zip(
            F.lit(raw.columns), F.array(*non_null_counts), F.array(*parsed_counts)
        ).alias("columns"),
    )
    return counts.select(
        "n_rows", F.inline("columns").alias("column_name", "filled", "readable")
    ).selectExpr(
        "column_name",
        "n_rows",
        "n_rows - filled AS n_null",
        "filled - readable AS n_unreadable",
        "try_divide(n_rows - readable, n_rows) AS missing_share",
    )


def future_date_audit(
    panel: DataFrame, date_cols: Sequence[str] = REPORTED_DATES
) -> DataFrame:
    """Count the values that fall on a later calendar day than their snapshot, per snapshot date and column."""
    unpivoted = panel.where(F.isnotnull(DATE)).unpivot(
        [ACCOUNT, DATE], list(date_cols), "column_name", "reported"
    )
    days_ahead = F.datediff("reported", DATE)
    return unpivoted.groupBy(DATE, "column_name").agg(
        F.count("reported").alias("n_known"),
        F.count_if(days_ahead > 0).alias("n_future"),
        F.count_distinct(F.when(days_ahead > 0, F.col(ACCOUNT))).alias("n_accounts"),
        F.max(F.when(days_ahead > 0, days_ahead)).alias("max_days_ahead"),
    )
