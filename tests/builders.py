"""Test data builders. All users, routes, accounts and corrupt files are synthetic."""

import calendar
import io
import math
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ebbwatch.schemas import (
    MEASURES,
    RECEIVED_REQUEST_SCHEMA,
    REQUEST_SCHEMA,
    SNAPSHOT_HEADERS,
    SNAPSHOT_SCHEMA,
    UPDATE_SCHEMA,
)

START = 1_700_000_003
USERS = ["ann", "Ann", "ann ", "007", "7", "", "é", "e\N{COMBINING ACUTE ACCENT}", None]
ROUTES = [
    "/a",
    "/A",
    "/a ",
    '/q?x="1",y',
    "/`tick`",
    "/a.b",
    "",
    "/\U0001f600",
    "/\uff5e",
    "/" + "x" * 3000,
    None,
]
INVALID_DATES = [
    None,
    "",
    "2021-02-30",
    " 2021-01-31",
    "2021-01-31\n",
    "31/01/2021",
    "0000-01-01",
    "2021-01-31 24:00:00",
]


def month_end(month: int) -> str:
    """Return the last day of a month as an ISO date, where month 1 is January 2021."""
    year = 2021 + (month - 1) // 12
    month = (month - 1) % 12 + 1
    return f"{year}-{month:02d}-{calendar.monthrange(year, month)[1]}"


def make_snapshot(account, month, equity, **extra_fields) -> dict:
    """Build a raw snapshot row. ``month`` is a month number or a date string."""
    date = month_end(month) if isinstance(month, int) else month
    return {
        "account_id": account,
        "active_date": date,
        "eom_equity": equity,
        **extra_fields,
    }


def make_history(account, equities, first_month=1) -> list[dict]:
    """Build snapshots for consecutive months, one per equity value."""
    return [
        make_snapshot(account, month, equity)
        for month, equity in enumerate(equities, first_month)
    ]


def to_arrow_table(rows, schema) -> pa.Table:
    """Convert dicts or tuples to an Arrow table matching a Spark schema. Missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_requests_df(spark, rows):
    return spark.createDataFrame(to_arrow_table(rows, REQUEST_SCHEMA), REQUEST_SCHEMA)


def make_snapshots_df(spark, rows):
    return spark.createDataFrame(to_arrow_table(rows, SNAPSHOT_SCHEMA), SNAPSHOT_SCHEMA)


def make_updates_df(spark, rows):
    return spark.createDataFrame(to_arrow_table(rows, UPDATE_SCHEMA), UPDATE_SCHEMA)


def make_zip(members: dict, compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def make_snapshot_csv(rows, columns=tuple(SNAPSHOT_HEADERS)) -> str:
    """Format snapshot rows as a CSV export. Values are not quoted or escaped."""
    lines = [
        ",".join("" if row.get(name) is None else str(row[name]) for name in columns)
        for row in rows
    ]
    return (
        "\n".join(
            [",".join(SNAPSHOT_HEADERS.get(name, name) for name in columns), *lines]
        )
        + "\n"
    )


def make_learnable_panel(n_accounts=400, n_months=12, seed=0) -> list[dict]:
    """Generate accounts that almost always churn right after a negative-revenue month, and rarely otherwise."""
    rng, rows = random.Random(seed), []
    for account_index in range(n_accounts):
        churned = False
        for month in range(1, n_months + 1):
            equity = 5.0 if churned else round(rng.uniform(30, 900), 2)
            revenue = round(rng.uniform(-20, 100), 2)
            measures = {
                MEASURES[account_index % 6]: equity,
                MEASURES[(account_index + 1) % 6]: rng.random(),
            }
            rows.append(
                make_snapshot(
                    f"account-{account_index}",
                    month,
                    equity,
                    revenue_total=revenue,
                    **measures,
                )
            )
            churned = not churned and rng.random() < (0.95 if revenue < 0 else 0.01)
    return rows


def make_edge_case_tables() -> dict[str, pa.Table]:
    rng = random.Random(1)
    requests = _random_requests(rng, 2500, START, START + 14_000)
    requests += [
        (START * 1000, "ann", "/a"),
        (None, None, None),
        (START - 61, None, None),
    ]
    recent = _random_requests(
        rng, 500, START + 13_900, START + 18_000
    ) + _random_requests(rng, 40, START - 900, START + 9000)
    recent += [(START + 15_000 + 600 * step, "newcomer", "/new") for step in range(12)]
    delays = [0, 599.999, 600, 600.001, 5000]
    received = [
        (*row, datetime(1970, 1, 1) + timedelta(0, (row[0] or 0) + rng.choice(delays)))
        for row in recent
    ]

    snapshots = _random_snapshots(rng)
    updates = [
        _random_snapshot(
            rng,
            rng.choice([*(f"a{n}" for n in range(50)), None]),
            rng.randint(0, 14) or "?",
        )
        | {"update_id": update_id, "delivered_at": datetime(2022, 3, rng.randint(1, 3))}
        for update_id in range(150)
    ]
    logs = {
        "plain.csv": "Timestamp,User,Route\n"
        + "".join(f"{START + 97 * n},u{n % 2},/r{n % 3}\n" for n in range(400)),
        "_odd name: 100%+é/*.gz": '\ufeffRoute,X,Timestamp,User\r\n"/a,""b""",1,12.9,007\r\n\r\n/a,1,soon,u\r\n',
        "empty.csv": "",
    }
    archives = {
        "logs.zip": make_zip({"a.csv": logs["plain.csv"]}),
        ".Cut": make_zip(logs)[:-30],
        "empty.zip": b"",
    }
    exports = {
        "one.csv": make_snapshot_csv(make_history("a", [50, 40, 10])),
        "two.csv": make_snapshot_csv(make_history("a", [5, 90], 4)),
    }
    return {
        "api_requests": to_arrow_table(requests, REQUEST_SCHEMA),
        "recent_requests": to_arrow_table(received, RECEIVED_REQUEST_SCHEMA),
        "account_months": to_arrow_table(snapshots, SNAPSHOT_SCHEMA),
        "account_updates": to_arrow_table(updates + updates[:10], UPDATE_SCHEMA),
        "request_files": pa.table(
            {"file_name": list(logs), "csv_text": list(logs.values())}
        ),
        "request_archives": pa.table(
            {"archive_name": list(archives), "zip_bytes": list(archives.values())}
        ),
        "account_files": pa.table(
            {"file_name": list(exports), "csv_text": list(exports.values())}
        ),
    }


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_requests(rng, count, start_sec, end_sec) -> list[tuple]:
    rows = []
    for _ in range(count):
        user_route = (
            ("robot", "/a")
            if rng.random() < 0.33
            else (rng.choice(USERS), rng.choice(ROUTES))
        )
        timestamp = None if rng.random() < 0.02 else rng.randint(start_sec, end_sec)
        rows += [(timestamp, *user_route)] * rng.choices([1, 2, 25], [90, 9, 1])[0]
    return rows


def _random_snapshots(rng) -> list[dict]:
    rows = [
        {},
        {"eom_equity": math.nan},
        {"revenue_total": math.inf},
        _random_snapshot(rng, None, 3),
    ]
    for account in ["A0", "a0 ", "", *(f"a{n}" for n in range(45))]:
        first_month, last_month = rng.choice([1, 1, 3]), rng.choice([13, 13, 8])
        account_rows = [
            _random_snapshot(rng, account, month)
            for month in range(first_month, last_month + 1)
            if rng.random() > 0.01
        ]
        rows += account_rows + rng.choice(
            [
                [],
                [],
                [],
                [account_rows[1]],
                [account_rows[2] | {"country": "Zed", "revenue_total": 1.5}],
            ]
        )
    rows += [_random_snapshot(rng, "undated", date) for date in INVALID_DATES]
    hot_key_rows = [
        _random_snapshot(rng, "dominant", month)
        for month in range(1, 14)
        for _ in range(5)
    ] * 4
    return rng.sample(rows + hot_key_rows, len(rows + hot_key_rows))


def _random_snapshot(rng, account, month) -> dict:
    amounts = [0.0, 0.0, 0.0, -0.0, None, math.nan, -math.inf, -3.5]
    measures = {
        name: (
            rng.choice([0, 0, 2, 31, None])
            if name.startswith("new_trades")
            else rng.choice(
                [*amounts, round(rng.uniform(0, 500), 2), round(rng.uniform(0, 50), 2)]
            )
        )
        for name in MEASURES
    }
    equity = rng.choice(
        [
            None,
            math.nan,
            25.0,
            24.99,
            -4.0,
            0.0,
            *(float(rng.randint(26, 70)) for _ in range(9)),
        ]
    )
    dates = [
        *INVALID_DATES,
        "0001-01-01",
        "9999-12-31 23:59:59",
        "2021-03-14 02:30:00",
        "2021-05-31 06:00:00",
    ]
    row = measures | make_snapshot(account, month, equity)
    if isinstance(month, int) and rng.random() < 0.2:
        row["active_date"] += " 00:00:00"
    row |= {
        name: rng.choice(dates)
        for name in ("ftd_date", "last_pos_open_date", "last_logged_in")
    }
    return row | {
        "country": rng.choice(USERS),
        "channel": f"campaign {rng.randint(0, 30)}",
    }
