"""Reports on the labelled panel: label distribution, churn rates and holdings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.profiles import unpivot_attributes
from ebbwatch.schemas import ACCOUNT, CATEGORIES, DATE, EQUITY, HOLDINGS, TARGET
from ebbwatch.sources.scratch import materialise


def get_latest_snapshot(panel: DataFrame) -> DataFrame:
    """Return the rows for the latest date in the whole panel, not per account. Scans ``panel`` twice."""
    latest_date = panel.agg(F.max(DATE).cast("string")).first()[0]
    return panel.where(
        F.col(DATE) == F.lit(latest_date).cast(panel.schema[DATE].dataType)
    )


def label_distribution(panel: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``share`` of all rows and ``n_accounts`` for each label."""
    per_account = panel.groupBy(ACCOUNT, TARGET).count()
    per_label = per_account.groupBy(TARGET).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_accounts")
    )
    return per_label.selectExpr(
        TARGET, "n_rows", "n_rows / sum(n_rows) OVER () AS share", "n_accounts"
    )


def find_most_churned_account(panel: DataFrame) -> str | None:
    """Return the account that churned most often (lowest ID on ties), or ``None`` if the panel is empty."""
    churn_counts = panel.groupBy(ACCOUNT).agg(F.sum(TARGET).alias("churns"))
    top_row = churn_counts.orderBy(F.desc("churns"), ACCOUNT).first()
    return top_row[ACCOUNT] if top_row else None


def churn_rate(
    panel: DataFrame, group_cols: Sequence[str | Column] = (DATE,)
) -> DataFrame:
    """Compute ``n_rows``, ``n_churned`` and ``churn_rate`` per group, by date by default."""
    n_churned = F.count_if(F.col(TARGET) == 1)
    return panel.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        n_churned.alias("n_churned"),
        (n_churned / F.count("*")).alias("churn_rate"),
    )


def churn_rate_by_segment(
    panel: DataFrame, attributes: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute the churn rate per date, attribute and value, along with each date's ``overall_rate``."""
    segments = materialise(
        churn_rate(
            unpivot_attributes(panel, attributes, [DATE, TARGET]),
            [DATE, "attribute", "value"],
        )
    )
    overall_rates = segments.groupBy(DATE).agg(
        (F.sum("n_churned") / F.sum("n_rows")).alias("overall_rate")
    )
    return segments.join(overall_rates, DATE)


def churn_rate_by_recency(
    features_df: DataFrame, recency_cols: Sequence[str], bin_width: int = 30
) -> DataFrame:
    """Compute the churn rate per recency feature in bins of ``bin_width`` days. Future dates fall in bin -1."""
    days = F.col("days")
    bin_start = (
        F.when(days < 0, -1).otherwise(days - days % bin_width).alias("days_from")
    )
    return churn_rate(
        features_df.unpivot(TARGET, list(recency_cols), "feature", "days"),
        ["feature", bin_start],
    )


def summarise_holdings(
    panel: DataFrame, group_cols: Sequence[str] = (), columns: Sequence[str] = HOLDINGS
) -> DataFrame:
    """Summarise each holding ``column``: holder count, total equity, mean per holder and churning equity.

    A holder is any row with a non-null, non-zero holding, including negative values.
    """
    summary_exprs = [
        f"""named_struct(
            'column', '{name}',
            'n_holders', count_if({name} != 0),
            'total_equity', coalesce(sum({name}), 0D),
            'mean_equity', avg(nullif({name}, 0)),
            'churning_equity', coalesce(sum(IF({TARGET} = 1, {name}, NULL)), 0D))"""
        for name in columns
    ]
    totals = panel.groupBy(*group_cols).agg(
        F.expr(f"array({', '.join(summary_exprs)}) AS figures")
    )
    return totals.select(*group_cols, F.inline("figures"))


def holdings_trend(panel: DataFrame) -> DataFrame:
    """Return the :func:`summarise_holdings` metrics per date and ``instrument``."""
    trend = summarise_holdings(panel, [DATE]).withColumnRenamed("column", "instrument")
    return trend.withColumn("instrument", F.replace("instrument", F.lit(f"{EQUITY}_")))
