"""Live per-minute counts and alerts for each route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import bucket_column_name, epoch_micros
from ebbwatch.incremental.tally import PartialCountTable, daily_table
from ebbwatch.operators.bands import route_bands
from ebbwatch.operators.events import (
    MINUTE,
    bucket_series_requests,
    route_series,
    time_extent,
)
from ebbwatch.schemas import RECEIVED_AT, ROUTE, TIME, USER
from ebbwatch.sources.scratch import materialise
from ebbwatch.sources.stored import TableFolder
from ebbwatch.streaming.runner import LiveTable

KEYS = [ROUTE, bucket_column_name(MINUTE)]


def live_route_counts(
    requests: DataFrame, origin: int, output_path: str, allowed_delay: int = 600
) -> LiveTable:
    """Maintain ``route_counts``: request counts and exact distinct user counts per route and minute.

    A request received more than ``allowed_delay`` seconds after its event time is counted only in
    ``n_late`` and appended to ``late_requests``. Lateness is determined per row rather than by a watermark,
    so batch boundaries and restarts don't affect the counts.
    """
    output = TableFolder(requests.sparkSession, output_path)
    partial_counts = PartialCountTable(output, KEYS)
    is_late = (
        epoch_micros(RECEIVED_AT)
        > (F.col(TIME).cast("decimal(20)") + allowed_delay) * 1_000_000
    )

    def apply_batch(batch: DataFrame, batch_label: str) -> None:
        output.table("late_requests").append(batch.where(is_late), batch_label)
        daily_table(output, "route_counts", KEYS).upsert(
            _update_route_counts(partial_counts, batch, batch_label, origin, is_late),
            batch_label,
        )

    return LiveTable(requests, apply_batch, output, "route_counts")


def live_band_alerts(
    requests: DataFrame, history: DataFrame, output_path: str
) -> LiveTable:
    """Maintain ``alerts``: the minutes in which a route's request or user count exceeds its upper band.

    The bands are computed from ``history`` on the first run and stored in the ``limits`` table. A route with
    no bands raises a ``new_route`` alert for every minute in which it has requests.
    """
    output = TableFolder(requests.sparkSession, output_path)
    partial_counts = PartialCountTable(output, KEYS)
    limits = output.table("limits")
    if not limits.exists():
        history_start = time_extent(history).first
        limits.replace(
            _compute_upper_bands(history, history_start), {"origin": history_start}
        )
    origin = limits.properties()["origin"]
    reason = F.expr("""CASE
            WHEN request_limit IS NULL THEN 'new_route'
            WHEN n_requests > request_limit AND n_users > user_limit THEN 'both'
            WHEN n_requests > request_limit THEN 'requests'
            WHEN n_users > user_limit THEN 'users'
        END""")

    def apply_batch(batch: DataFrame, batch_label: str) -> None:
        # Counts never decrease, so an alert can be updated but is never retracted.
        counts = _update_route_counts(
            partial_counts, batch, batch_label, origin, is_late=F.lit(False)
        ).drop("n_late")
        alert_candidates = counts.join(limits.read(), ROUTE, "left").withColumn(
            "reason", reason
        )
        daily_table(output, "alerts", KEYS).upsert(
            alert_candidates.where("reason IS NOT NULL"), batch_label
        )

    return LiveTable(requests, apply_batch, output, "alerts")


def _update_route_counts(
    partial_counts: PartialCountTable,
    batch: DataFrame,
    batch_label: str,
    origin: int,
    is_late: Column,
) -> DataFrame:
    """Add a batch to the partial counts and return recomputed totals for the affected minutes."""
    grouped_requests = bucket_series_requests(batch, [ROUTE], MINUTE, origin).groupBy(
        *KEYS, USER
    )
    counts = grouped_requests.agg(
        (F.count("*") - F.count_if(is_late)).alias("on_time"),
        F.count_if(is_late).alias("late"),
    )
    aggregations = [
        F.sum("on_time").alias("n_requests"),
        F.count_distinct(F.when(F.col("on_time") > 0, F.col(USER))).alias("n_users"),
        F.sum("late").alias("n_late"),
    ]
    return partial_counts.totals(partial_counts.add(counts, batch_label), aggregations)


def _compute_upper_bands(history: DataFrame, origin: int) -> DataFrame:
    series = materialise(route_series(history, MINUTE, origin))
    request_limits = route_bands(series, "n_requests").selectExpr(
        ROUTE, "upper_band AS request_limit"
    )
    return request_limits.join(
        route_bands(series, "n_users").selectExpr(ROUTE, "upper_band AS user_limit"),
        ROUTE,
    )
