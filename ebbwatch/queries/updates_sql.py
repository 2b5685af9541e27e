"""Expected final results of the incremental and streaming queries, as full rebuilds in plain DuckDB SQL."""

from ebbwatch.queries.panel_sql import MONTH, ROW_ORDER, preparation_ctes, typed
from ebbwatch.queries.traffic_sql import (
    ALL_COUNTS,
    REQUEST_CONTROL_BANDS,
    USER_CONTROL_BANDS,
    USER_COUNTS,
    bucketed_requests_sql,
    feature_table_sql,
)
from ebbwatch.schemas import SNAPSHOT_COLUMNS

_ALL_REQUESTS = (
    "(SELECT * FROM api_requests UNION ALL BY NAME SELECT * FROM recent_requests)"
)
_RECENT = ["count(received_at) AS n_recent"]


def _current_snapshots_sql(updates_table: str) -> str:
    return f"""
        SELECT {", ".join(SNAPSHOT_COLUMNS)}, update_id,
            CASE WHEN update_id IS NULL THEN 'kept' WHEN bool_or(update_id IS NULL) OVER versions THEN 'updated'
                ELSE 'inserted' END AS action
        FROM ({typed("account_months")} UNION ALL BY NAME {typed(updates_table)})
        WHERE account_id IS NOT NULL AND active_date IS NOT NULL
        WINDOW versions AS (PARTITION BY account_id, active_date)
        QUALIFY row_number() OVER (versions ORDER BY update_id NULLS FIRST, {ROW_ORDER}) = count(*) OVER versions"""


ROUTE_FEATURES_REFRESH = feature_table_sql(
    ["route"], 30, USER_COUNTS, False, requests=_ALL_REQUESTS, extra=_RECENT
)

PANEL_UPSERT = _current_snapshots_sql("account_updates")

LABEL_REFRESH = f"""
    WITH earlier AS ({preparation_ctes(_current_snapshots_sql("(FROM account_updates LIMIT 0)"))} SELECT * FROM panel),
    later AS ({preparation_ctes(PANEL_UPSERT)} SELECT * FROM panel)
    SELECT account_id, active_date, earlier.target AS old_target, later.target AS new_target,
        CASE WHEN old_target IS NULL THEN 'added' WHEN new_target IS NULL THEN 'removed' ELSE 'flipped' END AS change
    FROM earlier FULL JOIN later USING (account_id, active_date)
    WHERE old_target IS DISTINCT FROM new_target"""

STREAM_ROUTE_COUNTS = f"""
    SELECT route, interval_window_60_sec, count(*) FILTER (NOT late) AS n_requests,
        count(DISTINCT user_id) FILTER (NOT late) AS n_users, count(*) FILTER (late) AS n_late
    FROM (
        SELECT *, epoch_us(received_at) > (epoch_sec::HUGEINT + 600) * 1000000 AS late
        FROM {bucketed_requests_sql(60, "recent_requests")})
    WHERE route IS NOT NULL GROUP BY ALL"""

STREAM_BAND_ALERTS = f"""
    SELECT *, CASE WHEN request_limit IS NULL THEN 'new_route'
        WHEN n_requests > request_limit AND n_users > user_limit THEN 'both'
        WHEN n_requests > request_limit THEN 'requests' WHEN n_users > user_limit THEN 'users' END AS reason
    FROM (
        SELECT route, interval_window_60_sec, count(*) AS n_requests, count(DISTINCT user_id) AS n_users
        FROM {bucketed_requests_sql(60, "recent_requests")} WHERE route IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT route, max(upper_band) AS request_limit FROM ({REQUEST_CONTROL_BANDS}) GROUP BY 1) USING (route)
    LEFT JOIN (SELECT route, max(upper_band) AS user_limit FROM ({USER_CONTROL_BANDS}) GROUP BY 1) USING (route)
    WHERE reason IS NOT NULL"""

STREAM_USER_RATES = f"""
    SELECT user_id, sum(n)::BIGINT AS n_requests, count(*) AS active_minutes, avg(n) AS rate,
        max(n) AS peak_requests, max(latest) AS last_sec
    FROM (
        SELECT user_id, count(*) AS n, max(epoch_sec) AS latest FROM {bucketed_requests_sql(60)}
        WHERE user_id IS NOT NULL GROUP BY user_id, interval_window_60_sec)
    GROUP BY user_id"""

STREAM_USER_FEATURES = f"""
    SELECT * EXCLUDE n_recent
    FROM ({feature_table_sql(["user_id"], 600, ALL_COUNTS, True, requests=_ALL_REQUESTS, extra=_RECENT)})
    WHERE n_recent > 0"""

STREAM_CHURN_EVENTS = f"""
    SELECT account_id, active_date, eom_equity, lead(active_date) OVER history AS churn_date,
        lead(eom_equity) OVER history AS next_eom_equity,
        coalesce(update_id, lead(update_id) OVER history) IS NOT NULL AS from_update
    FROM ({PANEL_UPSERT})
    WINDOW history AS (PARTITION BY account_id ORDER BY active_date)
    QUALIFY eom_equity >= 25 AND next_eom_equity < 25 AND lead({MONTH}) OVER history = {MONTH} + 1"""
