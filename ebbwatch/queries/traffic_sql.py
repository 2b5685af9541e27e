"""The traffic queries in plain DuckDB SQL, written for clarity rather than scale."""

from collections.abc import Mapping, Sequence

FIRST_SECOND = "(SELECT min(epoch_sec) FROM api_requests)"
USER_COUNTS = {"user_size": "count(*)", "user_nunique": "count(DISTINCT user_id)"}
ALL_COUNTS = USER_COUNTS | {
    "route_size": "count(*)",
    "route_nunique": "count(DISTINCT route)",
}


def bucketed_requests_sql(width: int, requests: str = "api_requests") -> str:
    """Return a subquery that assigns ``requests`` with non-null times to buckets aligned to the start of the log."""
    return f"""(
        SELECT *, {FIRST_SECOND} + {width} * floor((epoch_sec - {FIRST_SECOND}) / {width})::BIGINT + {width // 2}
            AS interval_window_{width}_sec
        FROM {requests} WHERE epoch_sec IS NOT NULL)"""


def to_timestamp_sql(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return f"CASE WHEN {seconds} BETWEEN -62135596800 AND 253402300799 THEN make_timestamp({seconds} * 1000000) END"


def feature_table_sql(
    dimensions: Sequence[str],
    width: int,
    count_exprs: Mapping[str, str],
    packed: bool,
    depth: int = 8,
    lengths: Sequence[int] = (3, 5, 8),
    requests: str = "api_requests",
    extra: Sequence[str] = (),
) -> str:
    """Return SQL that computes counts per series and bucket with their lags, differences and moving averages."""
    lags = range(1, depth + 1)
    columns = [f"{count} AS {name}" for name, count in count_exprs.items()]
    if "user_nunique" in count_exprs:
        columns.append(
            "count(*) / nullif(count(DISTINCT user_id), 0) AS requests_per_user"
        )
    for prefix, template in (
        ("", "lag({0}, {1}) OVER series"),
        ("diff_", "{0} - lag({0}, {1}) OVER series"),
    ):
        for name, count in count_exprs.items():
            if packed:
                columns.append(
                    f"[{', '.join(template.format(count, lag) for lag in lags)}] AS {prefix}{name}_lags"
                )
            else:
                columns += [
                    f"{template.format(count, lag)} AS {prefix}{name}_lag_{lag}"
                    for lag in lags
                ]
    columns += [
        f"avg({count}) OVER (series ROWS {min(length - 1, depth)} PRECEDING) AS pred_moving_ave_{name}_{length}"
        for name, count in count_exprs.items()
        for length in lengths
    ]
    series_keys = ", ".join(dimensions)
    bucket_column = f"interval_window_{width}_sec"
    return f"""
        SELECT {series_keys}, {bucket_column}, {", ".join([*columns, *extra])}
        FROM {bucketed_requests_sql(width, requests)}
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in dimensions)}
        GROUP BY {series_keys}, {bucket_column}
        WINDOW series AS (PARTITION BY {series_keys} ORDER BY {bucket_column})"""


def _control_bands_sql(name: str, count: str) -> str:
    return f"""
        SELECT *, mean - 1.96 * std AS lower_band, mean + 1.96 * std AS upper_band,
            {name} < lower_band OR {name} > upper_band AS outside_band
        FROM (
            SELECT route, interval_window_60_sec, {to_timestamp_sql("interval_window_60_sec")} AS bucket_time,
                {count} AS {name}, avg({count}) OVER whole AS mean, stddev_pop({count}) OVER whole AS std
            FROM {bucketed_requests_sql(60)} WHERE route IS NOT NULL
            GROUP BY route, interval_window_60_sec
            WINDOW whole AS (PARTITION BY route))"""


_WIDTHS = (10, 30, 60, 180, 300)

REQUEST_LOG_PROFILE = """
    SELECT count(*) AS n_rows, min(epoch_sec) AS first_sec, max(epoch_sec) AS last_sec,
        count(*) - count(epoch_sec) AS null_times, count(*) - count(user_id) AS null_users,
        count(*) - count(route) AS null_routes, count(DISTINCT user_id) AS n_users,
        count(DISTINCT route) AS n_routes,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM api_requests)) AS n_repeats
    FROM api_requests"""

_BUCKET_COLUMNS = ", ".join(
    f"epoch_sec - (epoch_sec - {FIRST_SECOND}) % {width} + {width // 2} AS interval_window_{width}_sec"
    for width in _WIDTHS
)
TIME_BUCKETS = f"""
    SELECT *, {to_timestamp_sql("epoch_sec")} AS event_time, {_BUCKET_COLUMNS}
    FROM api_requests WHERE epoch_sec IS NOT NULL"""

AGGREGATE_EVENTS = f"""
    SELECT user_id, interval_window_180_sec, count(*) AS route_size, count(route) AS route_count,
        count(DISTINCT route) AS route_nunique, min(route) AS route_min, max(route) AS route_max,
        min(epoch_sec) AS epoch_sec_min, max(epoch_sec) AS epoch_sec_max,
        sum(epoch_sec)::BIGINT AS epoch_sec_sum, avg(epoch_sec) AS epoch_sec_mean
    FROM {bucketed_requests_sql(180)} WHERE user_id IS NOT NULL GROUP BY ALL"""

ROUTE_SERIES_ALL_WIDTHS = " UNION ALL ".join(
    f"""SELECT {width} AS width, route, interval_window_{width}_sec AS bucket, count(*) AS n_requests,
        count(DISTINCT user_id) AS n_users
    FROM {bucketed_requests_sql(width)} WHERE route IS NOT NULL GROUP BY route, bucket"""
    for width in _WIDTHS
)

REQUEST_CONTROL_BANDS = _control_bands_sql("n_requests", "count(*)")
USER_CONTROL_BANDS = _control_bands_sql("n_users", "count(DISTINCT user_id)")

TRIMMED_CONTROL_BANDS = f"""
    WITH RECURSIVE trimming AS (
        SELECT route, count(*) AS n_minutes, list(n_requests) AS kept, 0 AS n_rounds
        FROM ({REQUEST_CONTROL_BANDS}) GROUP BY route
        UNION ALL
        SELECT route, n_minutes, inside, n_rounds + 1
        FROM (
            SELECT *, [n FOR n IN kept IF abs(n - mean) <= 1.96 * std] AS inside
            FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS std FROM trimming))
        WHERE len(inside) < len(kept))
    SELECT route, n_minutes, len(kept) AS n_kept, n_rounds, list_avg(kept) AS mean, list_stddev_pop(kept) AS std,
        mean - 1.96 * std AS lower_band, mean + 1.96 * std AS upper_band
    FROM trimming QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY route)"""

BAND_BREACH_EPISODES = f"""
    WITH breaches AS (
        SELECT route, interval_window_60_sec AS bucket, n_requests AS n,
            CASE WHEN n_requests > upper_band THEN 'above' ELSE 'below' END AS side
        FROM ({REQUEST_CONTROL_BANDS}) WHERE outside_band),
    marked AS (
        SELECT *, bucket - lag(bucket) OVER (PARTITION BY route, side ORDER BY bucket) IS DISTINCT FROM 60 AS opens
        FROM breaches),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY route, side ORDER BY bucket) AS episode FROM marked)
    SELECT route, min(bucket) AS first_bucket, max(bucket) AS last_bucket, side, count(*) AS n_minutes,
        sum(n)::BIGINT AS n_requests, CASE side WHEN 'above' THEN max(n) ELSE min(n) END AS extreme_requests
    FROM numbered GROUP BY route, side, episode"""

BAND_BREACH_TOP_USERS = f"""
    SELECT route, interval_window_60_sec,
        row_number() OVER (PARTITION BY route, interval_window_60_sec ORDER BY count(*) DESC, user_id)::INT AS rank,
        user_id, count(*) AS user_requests, n_requests, count(*) / n_requests AS share
    FROM {bucketed_requests_sql(60)} JOIN ({REQUEST_CONTROL_BANDS}) USING (route, interval_window_60_sec)
    WHERE n_requests > upper_band AND user_id IS NOT NULL
    GROUP BY route, interval_window_60_sec, user_id, n_requests QUALIFY rank <= 3"""

USER_REQUEST_RATE = f"""
    SELECT user_id, count(*) AS n_requests, count(DISTINCT interval_window_60_sec) AS active_minutes,
        n_requests / active_minutes AS rate
    FROM {bucketed_requests_sql(60)} WHERE user_id IS NOT NULL GROUP BY user_id"""

RATE_HISTOGRAM = f"""
    WITH rates AS ({USER_REQUEST_RATE}),
    bins AS (
        SELECT unnest(range(10))::INT AS bin, low - margin AS lo, high + margin AS hi
        FROM (
            SELECT min(rate) AS low, max(rate) AS high, CASE WHEN low = high THEN 0.5 ELSE 0 END AS margin
            FROM rates HAVING count(*) > 0))
    SELECT bin, lo + bin * (hi - lo) / 10 AS lower_edge, lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
        (SELECT count(*) FROM rates WHERE least(9, floor(10 * (rate - lo) / (hi - lo))) = bin) AS n_users
    FROM bins"""

ROUTE_FEATURES = feature_table_sql(["route"], 30, USER_COUNTS, packed=False)
USER_ROUTE_FEATURES = feature_table_sql(
    ["user_id", "route"], 600, ALL_COUNTS, packed=True
)
USER_FEATURES = feature_table_sql(["user_id"], 600, ALL_COUNTS, packed=True)
DEEP_LAG_FEATURES = feature_table_sql(
    ["route"], 10, {"user_size": "count(*)"}, False, depth=12, lengths=(3, 11, 20)
)
