"""Test the file readers against a line-by-line reference parser built on Python's csv and zipfile modules."""

import csv
import gzip
import io
import math
import re
import zipfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from ebbwatch.plans import panel, traffic
from ebbwatch.queries import files, panel_sql, traffic_sql, updates
from ebbwatch.schemas import (
    MEASURES,
    REQUEST_SCHEMA,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_HEADERS,
    SNAPSHOT_SCHEMA,
)
from ebbwatch.sources import archives
from ebbwatch.sources.stored import TableFolder
from tests.builders import (
    to_arrow_table,
    make_history,
    make_snapshot,
    make_snapshot_csv,
    make_zip,
)
from tests.support import (
    assert_same_table,
    data_dir,
    connect_duckdb,
    sort_rows,
    collect_sorted,
)

# Synthetic log covering each kind of malformed input.
MALFORMED_LOG = "\r\n".join(
    [
        '\ufeffRoute,"User",Timestamp,User',
        '"/a,""b""",007,10.9,ignored',
        '"",,11,',
        "",
        "/a,u,soon,x",
        "/a,u,12",
        '"/a,u,13,x',
        'Route,"User",Timestamp,User',
        "Route,User,Timestamp,User",
        " /a ,u\rv,14,x",
    ]
)
ACCEPTED_ROWS = [(10, "007", '/a,"b"'), (11, None, None), (14, "u\rv", " /a ")]


@pytest.fixture(params=["generated", "awkward", "empty"])
def folder(request):
    return (
        data_dir("sf0.01")
        if request.param == "generated"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def read_table_rows(input_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()
    ]


def records(text, columns):
    """Parse ``columns`` from each CSV data row (``None`` if malformed). Return ``None`` if a column is missing."""

    def parse_line(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return []

    header_line, *data_lines = (
        text.removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
    )
    header = parse_line(header_line)
    if not set(columns) <= set(header):
        return None
    return [
        (
            [row[header.index(name)] or None for name in columns]
            if len(row) == len(header) and row != header
            else None
        )
        for row in map(parse_line, filter(None, data_lines))
    ]


def parse_request_rows(text):
    rows = filter(None, records(text, ["Timestamp", "User", "Route"]) or [])
    timestamp_pattern = re.compile(r"[0-9]{1,11}(\.[0-9]+)?")
    return [
        (int(Decimal(ts)), user, route)
        for ts, user, route in rows
        if timestamp_pattern.fullmatch(ts or "")
    ]


def parse_snapshot_rows(text):
    def cast_value(name, value):
        if name not in MEASURES or value is None:
            return value
        if not re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
        ) or math.isinf(float(value)):
            return None
        if not name.startswith("new_trades"):
            return float(value)
        return (
            int(Decimal(value))
            if abs(Decimal(value)) < 2**63 and Decimal(value) % 1 == 0
            else None
        )

    rows = records(text, SNAPSHOT_HEADERS.values()) or []
    return [
        tuple(map(cast_value, SNAPSHOT_COLUMNS, row))
        for row in rows
        if row and any(row)
    ]


def read_csv_members(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            name: archive.read(name).decode()
            for name in archive.namelist()
            if name.lower().endswith(".csv")
        }
    except zipfile.BadZipFile:
        return None


def read_archived_requests(input_dir):
    return [
        (name, member, *row)
        for name, content in read_table_rows(input_dir, "request_archives")
        for member, text in (read_csv_members(content) or {}).items()
        for row in parse_request_rows(text)
    ]


def write_files(output_dir, contents_by_name):
    for name, content in contents_by_name.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


def test_request_files_match_reference_parser(spark, folder):
    expected = [
        (name, *row)
        for name, text in read_table_rows(folder, "request_files")
        for row in parse_request_rows(text)
    ]
    assert collect_sorted(files.read_request_csv(spark, folder)) == sort_rows(expected)


def test_snapshot_files_match_reference_parser(spark, folder):
    expected = [
        (name, *row)
        for name, text in read_table_rows(folder, "account_files")
        for row in parse_snapshot_rows(text)
    ]
    assert collect_sorted(files.read_panel_csv(spark, folder)) == sort_rows(expected)


def test_archives_match_reference_parser(spark, folder):
    assert collect_sorted(
        files.read_request_archives(spark, folder).drop("event_time")
    ) == sort_rows(read_archived_requests(folder))


def test_archive_ledger_matches_reference_parser(spark, folder):
    expected = []
    for name, content in read_table_rows(folder, "request_archives"):
        texts = (read_csv_members(content) or {}).values()
        parsed_members = [
            records(text, ["Timestamp", "User", "Route"]) for text in texts
        ]
        timestamps = [row[0] for text in texts for row in parse_request_rows(text)]
        counts = (
            len(texts),
            parsed_members.count(None),
            len(timestamps),
            sum(map(len, filter(None, parsed_members))) - len(timestamps),
        )
        time_range = min(timestamps, default=None), max(timestamps, default=None)
        expected.append(
            (name, read_csv_members(content) is not None, *counts, *time_range)
        )
    assert collect_sorted(updates.stream_archive_ingest(spark, folder)) == sort_rows(
        expected
    )


def test_panel_from_files_matches_reference_sql(spark, folder):
    rows = [
        row
        for _, text in read_table_rows(folder, "account_files")
        for row in parse_snapshot_rows(text)
    ]
    expected = connect_duckdb(account_months=to_arrow_table(rows, SNAPSHOT_SCHEMA)).sql(
        panel_sql.PREPARE_PANEL
    )
    assert_same_table(
        files.prepare_panel_from_files(spark, folder), expected.to_arrow_table()
    )


def test_traffic_report_aggregates_control_bands_of_archived_requests(spark, folder):
    requests = to_arrow_table(
        [row[2:] for row in read_archived_requests(folder)], REQUEST_SCHEMA
    )
    expected = connect_duckdb(api_requests=requests).sql(
        f"""SELECT route, count(*) AS n_minutes, sum(n_requests)::BIGINT AS n_requests,
            min(r.mean) AS mean_requests, min(r.std) AS std_requests,
            count(*) FILTER (r.outside_band) AS request_breaches,
            min(u.mean) AS mean_users, min(u.std) AS std_users, count(*) FILTER (u.outside_band) AS user_breaches
        FROM ({traffic_sql.REQUEST_CONTROL_BANDS}) AS r
        JOIN ({traffic_sql.USER_CONTROL_BANDS}) AS u USING (route, interval_window_60_sec) GROUP BY route"""
    )
    assert_same_table(
        files.traffic_analysis_report(spark, folder), expected.to_arrow_table()
    )


def test_reads_archive_larger_than_2_gib(spark, tmp_path):
    with open(tmp_path / "huge.zip", "wb") as sparse_file:
        sparse_file.seek(2**31)
        sparse_file.write(make_zip({"a.csv": "Timestamp,User,Route\n1,u,/a\n"}))
    assert collect_sorted(
        archives.read_archive_folder(spark, str(tmp_path)).accepted(), "route"
    ) == [("/a",)]


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_members_with_duplicate_names_are_read_and_counted_separately(spark, tmp_path):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for text in [
            "Timestamp,User,Route\n1,u,/a\n",
            "User,Route,Timestamp\nu,/a,2\nbad\n",
            "nothing",
        ]:
            archive.writestr("log.csv", text)
    parsed = archives.read_archive_folder(
        spark, write_files(tmp_path, {"a.zip": buffer.getvalue()})
    )
    assert collect_sorted(archives.build_archive_ledger(parsed)) == [
        ("a.zip", True, 3, 1, 2, 1, 1, 2)
    ]
    assert collect_sorted(parsed.quarantine(), "reason") == [
        ("missing_columns",),
        ("wrong_field_count",),
    ]


def test_large_archive_is_chunked_on_line_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "PIECE_BYTES", 50)
    content = make_zip(
        {
            "a.csv": "Timestamp,User,Route\r\n"
            + "".join(f"{n},é,/a\r\n" for n in range(500))
        }
    )
    accepted_df = archives.read_archive_folder(
        spark, write_files(tmp_path, {"a.zip": content})
    ).accepted()
    assert collect_sorted(accepted_df, "epoch_sec", "route") == [
        (n, "/a") for n in range(500)
    ]


def test_prepare_files_combines_inputs_reports_counts_and_overwrites_output(
    spark, tmp_path
):
    csv_files = {
        "first.csv": make_snapshot_csv(
            [*make_history("kept", [90, 80]), *make_history("broken", [90]), {}]
        ),
        "second.csv": make_snapshot_csv(
            [make_snapshot("kept", 3, 1), make_snapshot("broken", 3, 5)],
            ["Note", *reversed(SNAPSHOT_COLUMNS)],
        ),
        "narrow.csv": make_snapshot_csv(
            [make_snapshot("broken", 2, 70)], SNAPSHOT_COLUMNS[:-1]
        ),
    }
    for _ in range(2):
        result = panel.prepare_files(
            spark, write_files(tmp_path / "in", csv_files), str(tmp_path / "out")
        )
    panel_df = TableFolder(spark, str(tmp_path / "out")).read("panel")
    assert collect_sorted(panel_df, "account_id", "row_no", "target") == [
        ("kept", 1, 0),
        ("kept", 2, 1),
    ]
    assert collect_sorted(result.gap_counts) == [("missing_month", 1)]
    assert collect_sorted(result.label_counts, "target", "n_rows") == [(0, 1), (1, 1)]


def test_traffic_analysis_writes_output_tables(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.zip": make_zip({"a.csv": MALFORMED_LOG})}
    )
    traffic.analyse_archives(spark, input_dir, str(tmp_path / "out"))
    output = TableFolder(spark, str(tmp_path / "out"))
    expected_counts = {
        "bucketed_requests": 3,
        "request_bands": 2,
        "user_bands": 2,
        "user_rates": 2,
        "rate_histogram": 10,
    }
    assert {
        name: output.read(name).count() for name in expected_counts
    } == expected_counts
