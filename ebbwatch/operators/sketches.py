"""Approximate aggregations with documented error, computed from fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import bucket_column_name, time_bucket
from ebbwatch.operators.evaluation import ScoreCurve
from ebbwatch.operators.events import bucket_series_requests, with_buckets
from ebbwatch.operators.joins import prepare_lookup_table
from ebbwatch.schemas import ROUTE, TARGET, USER

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of a quantile sketch is at most 1 / accuracy.
CUTOFF_ACCURACY = 20_000
SPREAD_ACCURACY = 2_500


def build_user_sketches(
    requests: DataFrame, origin: int, width: int = 300
) -> DataFrame:
    """Compute the exact ``n_requests`` and a mergeable HyperLogLog sketch of ``users`` per route and bucket."""
    # Hash the user IDs because the sketch ignores empty strings.
    user_hash = F.when(F.isnotnull(USER), F.xxhash64(USER))
    bucket_start = (F.col(bucket_column_name(width)) - (width + 1) // 2).alias(
        "first_sec"
    )
    return (
        bucket_series_requests(requests, [ROUTE], width, origin)
        .groupBy(ROUTE, bucket_start)
        .agg(
            F.count("*").alias("n_requests"),
            F.hll_sketch_agg(user_hash, REGISTER_BITS).alias("users"),
        )
    )


def estimate_distinct_users(
    sketches: DataFrame, origin: int, widths: Sequence[int]
) -> DataFrame:
    """Roll up :func:`build_user_sketches` output to multiples of its bucket width without rescanning the log."""
    buckets = [
        F.struct(
            F.lit(width).alias("width"),
            time_bucket("first_sec", width, origin).alias("bucket"),
        )
        for width in widths
    ]
    return (
        sketches.select("*", F.inline(F.array(*buckets)))
        .groupBy("width", ROUTE, "bucket")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def find_heavy_hitters(
    requests: DataFrame,
    width: int = 600,
    min_share: float = 0.01,
    origin: int | None = None,
) -> DataFrame:
    """Find users with at least ``min_share`` of a bucket's requests. Users below half that share are never returned.

    Shuffles one frequent-items sketch per bucket and task instead of per-user counts. The sketch's error is below
    ``min_share / 5``, so a threshold of ``0.75 * min_share`` is guaranteed to separate the two groups.
    """
    bucket = bucket_column_name(width)
    threshold = 0.75 * min_share
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(15 / min_share)
    top_k = (
        with_buckets(requests, [width], origin)
        .groupBy(bucket)
        .agg(
            F.count("*").alias("n_requests"),
            F.expr(f"approx_top_k({USER}, {k}, {max_items_tracked}) AS top"),
        )
    )
    candidates = top_k.select(
        bucket, "n_requests", F.inline("top").alias(USER, "approx_requests")
    )
    is_heavy_hitter = F.isnotnull(USER) & (
        F.col("approx_requests") >= F.col("n_requests") * threshold
    )
    return candidates.where(is_heavy_hitter).select(
        bucket, USER, "n_requests", "approx_requests"
    )


def estimate_score_cutoffs(
    scored: DataFrame, score_col: str, per_mille: Sequence[int]
) -> DataFrame:
    """Estimate the score ``cutoff`` for each contamination level, with the exact ``n_flagged`` below it."""
    probabilities = [level / 1000 for level in per_mille]
    estimates = scored.agg(
        F.percentile_approx(score_col, probabilities, CUTOFF_ACCURACY)
    ).first()[0]
    levels = [
        F.struct(
            F.lit(level).alias("per_mille"),
            F.count("*").alias("n_rows"),
            F.lit(cutoff).cast("double").alias("cutoff"),
            F.count_if(F.col(score_col) < F.lit(cutoff)).alias("n_flagged"),
        )
        for level, cutoff in zip(
            per_mille, estimates or [None] * len(probabilities), strict=True
        )
    ]
    return scored.agg(F.array(*levels).alias("levels")).select(F.inline("levels"))


def estimate_measure_quantiles(
    df: DataFrame,
    group_col: str,
    measures: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of each measure's non-zero values per group."""
    values = df.unpivot(group_col, list(measures), "measure", "value").where(
        "value != 0"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = values.groupBy(group_col, "measure").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx(
            F.col("value").cast("double"), probabilities, SPREAD_ACCURACY
        ).alias("found"),
    )
    exploded = quantiles.select(
        "*",
        F.inline(F.arrays_zip(F.lit(list(percentiles)), "found")).alias(
            "percent", "value"
        ),
    )
    return exploded.select(group_col, "measure", "percent", "n_values", "value")


def estimate_ranking_quality(
    scored: DataFrame, group_col: str, score_col: str, grid_bits: int = 9
) -> DataFrame:
    """Estimate ROC AUC and best F1 per group, binning scores by ``2**grid_bits`` quantiles of the positive class.

    Only positives strictly between two adjacent quantiles lose their relative order. At the default resolution,
    the error is within 0.002 for AUC and 0.005 for F1, regardless of class imbalance.
    """
    n_bins = 2**grid_bits
    probabilities = F.expr(
        f"array({', '.join(f'{index / n_bins}D' for index in range(1, n_bins))})"
    )
    positive_score = F.when(F.col(TARGET) == 1, F.col(score_col))
    grids = scored.groupBy(group_col).agg(
        F.percentile_approx(positive_score, probabilities, CUTOFF_ACCURACY).alias(
            "grid"
        )
    )

    # Binary search for the number of grid points at or below each score.
    indexed = scored.join(prepare_lookup_table(grids), group_col).withColumn(
        "passed", F.lit(0)
    )
    for bit in reversed(range(grid_bits)):
        probe_index = F.col("passed") + 2**bit
        should_advance = F.element_at("grid", probe_index) <= F.col(score_col)
        indexed = indexed.withColumn(
            "passed", F.when(should_advance, probe_index).otherwise(F.col("passed"))
        )
    is_grid_point = F.get("grid", F.col("passed") - 1).eqNullSafe(F.col(score_col))
    binned = indexed.select(
        group_col,
        TARGET,
        (2 * F.col("passed") - is_grid_point.cast("int")).alias("cell"),
    )

    metrics = ScoreCurve.of(binned, [group_col], "cell").ranking_quality()
    return metrics.withColumnsRenamed(
        {"roc_auc_score": "approx_roc_auc", "best_f1": "approx_best_f1"}
    )
