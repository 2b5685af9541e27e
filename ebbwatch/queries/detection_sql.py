"""DuckDB SQL reference implementations of the detection queries that do not use an isolation forest."""

from ebbwatch.queries.traffic_sql import (
    USER_FEATURES,
    USER_ROUTE_FEATURES,
    to_timestamp_sql,
)


def _flagged_sql(features: str, dimensions: str, per_mille: int) -> str:
    return f"""
        WITH scored AS (
            SELECT {dimensions}, interval_window_600_sec, user_size,
                -8 * user_size / (8 * user_size + list_sum(user_size_lags)) AS score
            FROM ({features}) WHERE user_size_lags[8] IS NOT NULL),
        sorted AS (
            SELECT list(score ORDER BY score) AS scores, {per_mille} * (count(*) - 1) AS steps FROM scored),
        neighbours AS (
            SELECT scores[steps // 1000 + 1] AS below, scores[(steps + 999) // 1000 + 1] AS above, steps FROM sorted)
        SELECT *, CASE WHEN score < cutoff THEN -1 ELSE 1 END AS flag
        FROM (
            SELECT *, (SELECT below + steps % 1000 / 1000 * (above - below) FROM neighbours) AS cutoff FROM scored)"""


ANOMALY_TRAINING_MATRIX = f"""
    WITH warm AS (
        SELECT *, dense_rank() OVER (ORDER BY route)::INT - 1 AS route_index
        FROM ({USER_ROUTE_FEATURES}) WHERE user_size_lags[8] IS NOT NULL),
    sized AS (SELECT *, max(route_index) OVER () + 1 AS n_routes FROM warm)
    SELECT * EXCLUDE n_routes, [(place = route_index)::INT FOR place IN range(n_routes)] AS route_indicators
    FROM sized"""

ANOMALY_FLAGS = _flagged_sql(USER_FEATURES, "user_id", per_mille=35)

FLAGGED_POINTS = f"SELECT * FROM ({ANOMALY_FLAGS}) WHERE flag = -1"

ANOMALOUS_SERIES = f"""
    SELECT user_id, interval_window_600_sec, {to_timestamp_sql("interval_window_600_sec")} AS bucket_time,
        row_number() OVER (PARTITION BY user_id ORDER BY interval_window_600_sec)::INT AS position,
        user_size, score, flag, count(*) FILTER (flag = -1) OVER (PARTITION BY user_id) AS irregulations
    FROM ({ANOMALY_FLAGS}) QUALIFY irregulations > 0"""

ANOMALY_LEADERBOARD = f"""
    SELECT user_id, route, count(*) AS irregulations, min(score) AS min_score,
        row_number() OVER (ORDER BY count(*) DESC, user_id, route) AS rank
    FROM ({_flagged_sql(USER_ROUTE_FEATURES, "user_id, route", per_mille=3)})
    WHERE flag = -1 GROUP BY user_id, route"""
