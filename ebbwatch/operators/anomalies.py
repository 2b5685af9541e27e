"""Flags and rankings derived from any detector's anomaly scores. Lower scores are more anomalous."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import epoch_to_timestamp
from ebbwatch.operators.features import lag_column_name
from ebbwatch.operators.ordering import OrderedGroups, with_global_row_number
from ebbwatch.operators.quantiles import exact_quantile

SCORE = "score"
FLAG = "flag"
IRREGULATIONS = "irregulations"
ANOMALOUS, NORMAL = -1, 1


def surge_score(measure: str = "user_size", n_lags: int = 8) -> Column:
    """Return a heuristic score: -0.5 if a count equals the mean of its lags, approaching -1 as it spikes."""
    lag_sum_sql = " + ".join(
        lag_column_name(measure, lag) for lag in range(1, n_lags + 1)
    )
    return F.expr(
        f"try_divide(-{n_lags} * {measure}, {n_lags} * {measure} + {lag_sum_sql})"
    )


def flag_below(score: Column, cutoff: Column) -> Column:
    """Return -1 where the score is strictly below the cutoff, otherwise 1."""
    return F.when(score < cutoff, ANOMALOUS).otherwise(NORMAL)


def apply_cutoff(
    scored_df: DataFrame, cutoff: float | None, score_col: str = SCORE
) -> DataFrame:
    """Add a precomputed ``cutoff`` and the resulting ``flag`` as columns."""
    cutoff_lit = F.lit(cutoff).cast("double")
    return scored_df.withColumns(
        {"cutoff": cutoff_lit, FLAG: flag_below(F.col(score_col), cutoff_lit)}
    )


def flag_anomalies(
    scored_df: DataFrame, contamination: float, score_col: str = SCORE
) -> DataFrame:
    """Flag scores strictly below the exact ``contamination`` quantile. ``scored_df`` is scanned multiple times."""
    return apply_cutoff(
        scored_df, exact_quantile(scored_df, score_col, contamination), score_col
    )


def filter_anomalies(flagged_df: DataFrame) -> DataFrame:
    """Return only the rows flagged as anomalous."""
    return flagged_df.where(F.col(FLAG) == ANOMALOUS)


def with_anomaly_counts(flagged_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Add each series' anomaly count to its rows, or 0 if it has none."""
    joined_df = flagged_df.join(
        _count_anomalies(flagged_df, dimensions), list(dimensions), "left"
    )
    return joined_df.fillna(0, [IRREGULATIONS])


def leaderboard(
    flagged_df: DataFrame, dimensions: Sequence[str], score_col: str = SCORE
) -> DataFrame:
    """Rank the series that have anomalies by descending anomaly count, breaking ties by key."""
    grouped = filter_anomalies(flagged_df).groupBy(*dimensions)
    counts_df = grouped.agg(
        F.count("*").alias(IRREGULATIONS), F.min(score_col).alias("min_score")
    )
    return with_global_row_number(counts_df, [F.desc(IRREGULATIONS), *dimensions])


def anomalous_series(
    flagged_df: DataFrame,
    dimensions: Sequence[str],
    bucket_col: str,
    longest: int | None = None,
) -> DataFrame:
    """Return all rows of the series that have anomalies, with ``bucket_time`` and a chronological ``position``."""
    affected_df = flagged_df.join(
        _count_anomalies(flagged_df, dimensions), list(dimensions)
    )
    numbered_df = (
        OrderedGroups.of(affected_df, dimensions, [bucket_col], longest)
        .with_position("position")
        .rows()
    )
    position = F.col("position").cast("int")
    return numbered_df.withColumns(
        {"position": position, "bucket_time": epoch_to_timestamp(bucket_col)}
    )


def detector_agreement(
    user_flags_df: DataFrame, user_route_flags_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare the user-level flag with the user's route-level flags for each period.

    A ``route`` verdict suggests abuse of specific routes; ``user`` suggests unusual behaviour across many routes.
    """
    route_counts_df = user_route_flags_df.groupBy(*keys).agg(
        F.count("*").alias("scored_routes"),
        F.count_if(F.col(FLAG) == ANOMALOUS).alias("flagged_routes"),
    )
    users_df = user_flags_df.select(*keys, "user_size", F.col(FLAG).alias("user_flag"))
    user_flagged = F.col("user_flag") == ANOMALOUS
    route_flagged = F.col("flagged_routes") > 0
    verdict = (
        F.when(user_flagged & route_flagged, "both")
        .when(user_flagged, "user")
        .when(route_flagged, "route")
    )
    joined_df = users_df.join(route_counts_df, list(keys), "left").fillna(
        0, ["scored_routes", "flagged_routes"]
    )
    return joined_df.withColumn("verdict", verdict.otherwise("none"))


def _count_anomalies(flagged_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    return (
        filter_anomalies(flagged_df)
        .groupBy(*dimensions)
        .agg(F.count("*").alias(IRREGULATIONS))
    )
