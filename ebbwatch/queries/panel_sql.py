"""The panel queries in plain DuckDB SQL, written for clarity rather than scale."""

from ebbwatch.schemas import (
    ACTIVITY_DATES,
    CATEGORIES,
    DATE_COLUMNS,
    HOLDINGS,
    INSTRUMENTS,
    MEASURES,
    REPORTED_DATES,
    SNAPSHOT_COLUMNS,
)

ROW_ORDER = ", ".join(
    f"{name} NULLS FIRST"
    for name in ["active_date", "eom_equity", *SNAPSHOT_COLUMNS[2:]]
)
MONTH = "year(active_date) * 12 + month(active_date)"
_TARGET = """CASE WHEN eom_equity >= 25 AND next_eom_equity < 25 THEN 1
    WHEN eom_equity < 25 AND next_eom_equity < 25 THEN -1 ELSE 0 END"""
_NOT_EMPTY = " OR ".join(
    f"NOT isnan({name})" if name in MEASURES else f"{name} NOTNULL"
    for name in SNAPSHOT_COLUMNS
)


def _typed_value_sql(name: str) -> str:
    if name in DATE_COLUMNS:
        date_pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
        is_valid = f"regexp_full_match({name}, '{date_pattern}') AND {name} >= '0001'"
        return f"CASE WHEN {is_valid} THEN try_cast({name} AS TIMESTAMP) END"
    return f"CASE WHEN isfinite({name}) THEN {name} END" if name in MEASURES else name


def _repaired_value_sql(name: str) -> str:
    if name in (*REPORTED_DATES, *CATEGORIES, *HOLDINGS):
        value = (
            f"CASE WHEN {name}::DATE <= active_date::DATE THEN {name} END"
            if name in REPORTED_DATES
            else name
        )
        return f"last_value({value} IGNORE NULLS) OVER recent"
    for *parts, total in (MEASURES[7:14], MEASURES[14:21], MEASURES[21:]):
        others = " + ".join(part for part in parts if part != name)
        if name in (*parts, total):
            return (
                f"coalesce({name}, {others})"
                if name == total
                else f"coalesce({name}, {total} - ({others}))"
            )
    return name


def typed(table: str) -> str:
    """Return SQL selecting the non-empty rows of a raw snapshot table, with parsed dates and finite measures."""
    replacements = ", ".join(
        f"{_typed_value_sql(name)} AS {name}" for name in SNAPSHOT_COLUMNS
    )
    return f"SELECT * REPLACE ({replacements}) FROM (SELECT * FROM {table} WHERE {_NOT_EMPTY})"


def preparation_ctes(snapshots_sql: str) -> str:
    """Return a ``WITH`` clause that builds the labelled ``panel`` from the typed rows of ``snapshots_sql``."""
    return f"""
        WITH typed AS ({snapshots_sql}),
        accounts AS (
            SELECT account_id, count(*) AS n_rows, count(active_date) AS n_dated,
                count(DISTINCT active_date) AS n_dates, min(active_date) AS first_date, max(active_date) AS last_date,
                count(DISTINCT {MONTH}) AS n_months,
                coalesce(max({MONTH}) - min({MONTH}) + 1 - n_months, 0) AS missing_months,
                (SELECT count(DISTINCT active_date) FROM typed) AS table_dates
            FROM typed WHERE account_id IS NOT NULL GROUP BY account_id),
        judged AS (
            SELECT *, CASE WHEN n_dated < n_rows THEN 'null_date'
                WHEN n_dates < table_dates AND n_months < n_rows THEN 'repeated_month'
                WHEN n_dates < table_dates AND missing_months > 0 THEN 'missing_month' END AS reason
            FROM accounts),
        gap_free AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY {ROW_ORDER})::INT AS position
            FROM typed WHERE account_id IN (SELECT account_id FROM judged WHERE reason IS NULL)),
        outcomes AS (
            SELECT *, lead(eom_equity) OVER (PARTITION BY account_id ORDER BY position) AS next_eom_equity,
                {_TARGET} AS target
            FROM gap_free QUALIFY next_eom_equity IS NOT NULL),
        panel AS MATERIALIZED (
            SELECT * EXCLUDE (position), row_number() OVER (PARTITION BY account_id ORDER BY position)::INT AS row_no
            FROM outcomes WHERE target >= 0)"""


def unpivot_categories_sql(table: str) -> str:
    """Return SQL that unpivots the categorical columns of ``table`` into ``attribute`` and ``value``."""
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS attribute, {name} AS value FROM {table}"
        for name in CATEGORIES
    )


PARSE_PANEL_DATES = typed("account_months")
WITH_PANEL = preparation_ctes(PARSE_PANEL_DATES)

MISSING_VALUE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, n_rows - count({name}) AS n_null,
        count({name}) - count({_typed_value_sql(name)}) AS n_unreadable,
        (n_null + n_unreadable) / nullif(n_rows, 0) AS missing_share
    FROM account_months WHERE {_NOT_EMPTY}"""
    for name in SNAPSHOT_COLUMNS
)

FUTURE_DATE_AUDIT = " UNION ALL ".join(
    f"""SELECT active_date, '{name}' AS column_name, count({name}) AS n_known,
        count(*) FILTER (days > 0) AS n_future, count(DISTINCT account_id) FILTER (days > 0) AS n_accounts,
        max(days) FILTER (days > 0)::INT AS max_days_ahead
    FROM (SELECT *, {name}::DATE - active_date::DATE AS days FROM ({PARSE_PANEL_DATES}))
    WHERE active_date IS NOT NULL GROUP BY active_date""" for name in REPORTED_DATES
)

_IF_REPAIRED = [
    f"CASE WHEN {name} IS DISTINCT FROM mended_{name} THEN '{name}' END"
    for name in SNAPSHOT_COLUMNS
]
REPAIRED_SNAPSHOTS = f"""
    SELECT {", ".join(f"mended_{name} AS {name}" for name in SNAPSHOT_COLUMNS)},
        concat_ws(',', {", ".join(_IF_REPAIRED)}) AS repaired_columns
    FROM (
        SELECT *, {", ".join(f"{_repaired_value_sql(name)} AS mended_{name}" for name in SNAPSHOT_COLUMNS)}
        FROM ({PARSE_PANEL_DATES}) WHERE account_id IS NOT NULL AND active_date IS NOT NULL
        WINDOW recent AS (PARTITION BY account_id ORDER BY {ROW_ORDER} ROWS 3 PRECEDING))"""

PERIOD_COVERAGE = f"""{WITH_PANEL}
    SELECT account_id, n_rows, n_dates, first_date, last_date, table_dates, n_dates < table_dates AS partial
    FROM accounts"""

PARTIAL_HISTORY_ROWS = f"""{WITH_PANEL}
    SELECT account_id, active_date, eom_equity FROM typed JOIN accounts USING (account_id)
    WHERE n_dates < table_dates"""

GAPPED_ACCOUNTS = f"""{WITH_PANEL}
    SELECT account_id, reason, n_rows, missing_months FROM judged WHERE reason IS NOT NULL"""

GAP_FREE_SNAPSHOTS = f"""{WITH_PANEL}
    SELECT typed.* FROM typed LEFT JOIN judged USING (account_id) WHERE reason IS NULL"""

PREPARE_PANEL = f"{WITH_PANEL} SELECT * FROM panel"

_STAGE_TABLES = {
    "raw": "account_months",
    "non_empty": "typed",
    "with_id": "typed WHERE account_id IS NOT NULL",
    "gap_free": "gap_free",
    "labelled": "outcomes",
    "kept": "panel",
}
_STAGES = " UNION ALL ".join(
    f"SELECT {stage_no}, '{stage}', count(*), count(DISTINCT account_id) FROM {table}"
    for stage_no, (stage, table) in enumerate(_STAGE_TABLES.items(), 1)
)
PREPARATION_FUNNEL = f"""{WITH_PANEL}
    SELECT *, lag(n_rows, 1, n_rows) OVER (ORDER BY stage_no) - n_rows AS rows_removed,
        lag(n_accounts, 1, n_accounts) OVER (ORDER BY stage_no) - n_accounts AS accounts_removed
    FROM ({_STAGES}) AS stages (stage_no, stage, n_rows, n_accounts)"""

CHURN_LABELS_BY_HORIZON = f"""{WITH_PANEL}
    SELECT *, {_TARGET} AS target
    FROM (
        SELECT account_id, earlier.position, later.position - earlier.position AS months_ahead,
            earlier.active_date, earlier.eom_equity, later.eom_equity AS next_eom_equity
        FROM (SELECT *, position + unnest([1, 2, 3]) AS reach FROM gap_free) AS earlier
        JOIN (SELECT *, position AS reach FROM gap_free) AS later USING (account_id, reach))
    WHERE next_eom_equity IS NOT NULL"""

LABEL_DISTRIBUTION = f"""{WITH_PANEL}
    SELECT target, count(*) AS n_rows, count(*) / (SELECT count(*) FROM panel) AS share,
        count(DISTINCT account_id) AS n_accounts
    FROM panel GROUP BY target"""

LATEST_SNAPSHOT = f"{WITH_PANEL} SELECT * FROM panel WHERE active_date = (SELECT max(active_date) FROM panel)"

ACCOUNT_HISTORY = f"""{WITH_PANEL}
    SELECT account_id, row_no, active_date, eom_equity, next_eom_equity, target FROM panel
    WHERE account_id = (SELECT account_id FROM panel GROUP BY 1 ORDER BY sum(target) DESC, 1 LIMIT 1)"""

LOW_BALANCE_AUDIT = f"""{WITH_PANEL}
    SELECT account_id, row_no, active_date,
        lag(eom_equity) OVER (PARTITION BY account_id ORDER BY row_no) AS eom_equity_lag_1,
        eom_equity, next_eom_equity, target
    FROM panel QUALIFY eom_equity_lag_1 < 25"""

_MEASURES = f"[{', '.join(MEASURES)}]::DOUBLE[] AS measures"
_LAG_LIST = ", ".join(
    f"lag({name}, {offset}) OVER history" for name in MEASURES for offset in (1, 2, 3)
)
_AVERAGES = ", ".join(
    f"avg({name}) OVER (history ROWS 3 PRECEDING) AS pred_moving_ave_{name}"
    for name in MEASURES
)
_RECENCIES = {
    f"active_date_diff_{name}": f"floor((epoch(active_date) - epoch({name})) / 86400)::BIGINT"
    for name in ACTIVITY_DATES
}

PANEL_FEATURES = f"""{WITH_PANEL}
    SELECT {", ".join(name for name in SNAPSHOT_COLUMNS if name not in MEASURES)}, {_MEASURES},
        next_eom_equity, target, row_no, [{_LAG_LIST}]::DOUBLE[] AS lags, {_AVERAGES},
        {", ".join(f"{days} AS {name}" for name, days in _RECENCIES.items())}
    FROM panel WINDOW history AS (PARTITION BY account_id ORDER BY row_no)"""

SCORING_FEATURES = f"""{WITH_PANEL},
    last_rows AS (SELECT * FROM gap_free QUALIFY position = max(position) OVER (PARTITION BY account_id)),
    funded AS (
        SELECT * FROM last_rows WHERE eom_equity >= 25 AND active_date = (SELECT max(active_date) FROM typed))
    SELECT account_id, active_date, {_MEASURES}, [{_LAG_LIST}]::DOUBLE[] AS lags, {_AVERAGES}
    FROM (SELECT * FROM panel UNION ALL BY NAME SELECT * FROM funded)
    WINDOW history AS (PARTITION BY account_id ORDER BY row_no NULLS LAST) QUALIFY row_no IS NULL"""

_HELD = " UNION ALL ".join(
    f"""SELECT '{name}' AS item, coalesce(sum({name}), 0) AS total, avg(nullif({name}, 0)) AS mean FROM latest"""
    for name in HOLDINGS
)
PANEL_EDA_REPORT = f"""{WITH_PANEL},
    latest AS (SELECT * FROM panel WHERE active_date = (SELECT max(active_date) FROM panel)),
    held AS ({_HELD}),
    figures AS (
        SELECT 'holdings_total' AS section, item, total AS value FROM held
        UNION ALL SELECT 'holdings_mean', item, mean FROM held
        UNION ALL SELECT 'top_countries', country, count(*) FROM latest WHERE country IS NOT NULL GROUP BY country)
    SELECT section, row_number() OVER (PARTITION BY section ORDER BY value DESC NULLS LAST, item)::INT AS position,
        item, value
    FROM figures QUALIFY position <= 10
    UNION ALL
    SELECT 'churn_rate', row_number() OVER (ORDER BY active_date)::INT, active_date::DATE::VARCHAR, avg(target)
    FROM panel GROUP BY active_date"""

CATEGORICAL_PROFILE = WITH_PANEL + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS attribute, coalesce(sum(n), 0)::BIGINT AS n_values, count(*) AS n_distinct,
        first({name} ORDER BY n DESC, {name}) AS top_value, max(n) AS top_count
    FROM (SELECT {name}, count(*) AS n FROM panel WHERE {name} IS NOT NULL GROUP BY {name})"""
    for name in CATEGORIES
)

CATEGORY_SHARES = f"""{WITH_PANEL}
    SELECT attribute, row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, value)::INT AS rank,
        value, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
    FROM ({unpivot_categories_sql("panel")}) WHERE value IS NOT NULL GROUP BY attribute, value QUALIFY rank <= 20"""

_RATE = (
    "count(*) AS n_rows, sum(target)::BIGINT AS n_churned, avg(target) AS churn_rate"
)

CHURN_RATE = f"{WITH_PANEL} SELECT active_date, {_RATE} FROM panel GROUP BY active_date"

CHURN_RATE_BY_SEGMENT = f"""{WITH_PANEL},
    rated AS (SELECT *, avg(target) OVER (PARTITION BY active_date) AS overall_rate FROM panel)
    SELECT active_date, attribute, value, {_RATE}, overall_rate FROM ({unpivot_categories_sql("rated")}) GROUP BY ALL"""

CHURN_RATE_BY_RECENCY = WITH_PANEL + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, CASE WHEN {days} < 0 THEN -1 ELSE {days} // 30 * 30 END AS days_from, {_RATE}
    FROM panel GROUP BY days_from""" for name, days in _RECENCIES.items())

HOLDINGS_TREND = WITH_PANEL + " UNION ALL ".join(
    f"""
    SELECT active_date, '{instrument}' AS instrument, count(nullif({name}, 0)) AS n_holders,
        coalesce(sum({name}), 0) AS total_equity, total_equity / nullif(n_holders, 0) AS mean_equity,
        coalesce(sum({name}) FILTER (target = 1), 0) AS churning_equity
    FROM panel GROUP BY active_date"""
    for instrument, name in zip(INSTRUMENTS, HOLDINGS, strict=True)
)

_DIFFERENCES = ", ".join(
    f"{name} - lag({name}, {offset}) OVER history"
    for name in MEASURES
    for offset in (1, 2, 3)
)
_EARLIER_RATES = ", ".join(
    f"""avg(target) OVER (PARTITION BY {name} ORDER BY active_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS {name}_churn_rate"""
    for name in CATEGORIES
)

ACCOUNT_PROFILE_FEATURES = f"""{WITH_PANEL},
    held AS (SELECT *, [{", ".join(f"greatest({name}, 0)" for name in HOLDINGS)}] AS amounts FROM panel),
    mixed AS (SELECT *, [coalesce(x / nullif(list_sum(amounts), 0), 0) FOR x IN amounts] AS mix FROM held)
    SELECT account_id, row_no, active_date, target, mix AS instrument_mix,
        {list(INSTRUMENTS)}[list_position(mix, nullif(list_max(mix), 0))] AS main_instrument,
        [{_DIFFERENCES}]::DOUBLE[] AS differences, {_EARLIER_RATES}
    FROM mixed WINDOW history AS (PARTITION BY account_id ORDER BY row_no)"""

CHURN_SURVIVAL = f"""
    WITH monthly AS (
        SELECT account_id, {MONTH} AS month, date_trunc('month', ftd_date) = date_trunc('month', active_date) AS fresh,
            CASE WHEN eom_equity >= 25 THEN 'funded' WHEN eom_equity < 25 THEN 'dormant' END AS state
        FROM ({typed("account_months")}) WHERE account_id IS NOT NULL AND active_date IS NOT NULL
        WINDOW same_month AS (PARTITION BY account_id, {MONTH})
        QUALIFY row_number() OVER (same_month ORDER BY {ROW_ORDER}) = count(*) OVER same_month),
    runs AS (
        SELECT account_id, state, min(month) AS opens, max(month) AS closes, first(fresh ORDER BY month) AS fresh
        FROM (SELECT *, month - row_number() OVER (PARTITION BY account_id, state ORDER BY month) AS run FROM monthly)
        WHERE state IS NOT NULL GROUP BY account_id, state, run),
    spells AS (
        SELECT runs.state, closes - opens + 1 AS length, later.state IS NOT NULL AS ended
        FROM runs LEFT JOIN monthly earlier ON earlier.account_id = runs.account_id AND earlier.month = opens - 1
            LEFT JOIN monthly later ON later.account_id = runs.account_id AND later.month = closes + 1
        WHERE earlier.state IS NOT NULL OR runs.fresh),
    counts AS (
        SELECT state, months::INT AS months, count(*) AS at_risk,
            count(*) FILTER (months = length AND ended) AS n_ended,
            count(*) FILTER (months = length AND NOT ended) AS n_censored
        FROM (SELECT *, unnest(range(1, length + 1)) AS months FROM spells) GROUP BY ALL)
    SELECT *, product(1 - n_ended / at_risk) OVER (PARTITION BY state ORDER BY months) AS survival FROM counts"""
