"""User request rates, measured in requests per active minute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import bucket_column_name
from ebbwatch.operators.events import MINUTE, bucket_series_requests
from ebbwatch.schemas import USER


def user_rates(requests: DataFrame, origin: int | None = None) -> DataFrame:
    """Compute ``n_requests``, ``active_minutes`` and their ratio per user. Idle minutes are excluded."""
    per_minute = (
        bucket_series_requests(requests, [USER], MINUTE, origin)
        .groupBy(USER, bucket_column_name(MINUTE))
        .count()
    )
    return per_minute.groupBy(USER).agg(
        F.sum("count").alias("n_requests"),
        F.count("*").alias("active_minutes"),
        (F.sum("count") / F.count("*")).alias("rate"),
    )


def rate_histogram(rates: DataFrame, bins: int = 10) -> DataFrame:
    """Count users per equal-width bin of ``rate``, including empty bins. Empty input yields no rows.

    Bins include their lower edge, and the last bin also includes its upper edge. If all rates are equal, the
    bins span that value plus or minus 0.5. Scans ``rates`` twice.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {bins}")
    low, high = rates.agg(F.min("rate"), F.max("rate")).first()
    n_output_bins = 0 if low is None else bins
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    span = high - low
    bin_index = F.least(F.floor((F.col("rate") - low) * bins / span), F.lit(bins - 1))
    binned_users = rates.select(
        bin_index.cast("int").alias("bin"), F.lit(1).alias("n_users")
    )
    all_bins = rates.sparkSession.range(0, n_output_bins, 1, 1).selectExpr(
        "INT(id) AS bin", "0 AS n_users"
    )
    return (
        binned_users.unionByName(all_bins)
        .groupBy("bin")
        .agg(
            (low + F.col("bin") * span / bins).alias("lower_edge"),
            (low + (F.col("bin") + 1) * span / bins).alias("upper_edge"),
            F.sum("n_users").alias("n_users"),
        )
    )
