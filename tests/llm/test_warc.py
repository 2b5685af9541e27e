import gzip
import hashlib
import io
from pathlib import Path

import pytest

from ebbwatch.llm.warc import (
    list_archives,
    build_page_index,
    read_archives,
    write_archives,
)
from ebbwatch.llm.warc_records import labelled_digest, read_records, build_record_member
from tests.llm.corpus import make_df, prose
from tests.support import sort_rows, collect_sorted

SCHEMA = "page_id long, url string, html string, payload int, original int"
COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "problem",
)


def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    # Synthetic payload that mimics the boundary between two WARC records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    pages = [
        (1, "http://a.example/", large_html),
        (7, None, large_html),
        (7, None, large_html),
        (3, "a b\r\nX: é", large_html),
    ]
    pages += [
        (None, "", large_html),
        (4, "u", small_html),
        (5, "u", small_html),
        (6, "u", None),
        (8, "u", ""),
        (9, "u", fake_boundary),
    ]
    pages += [(10, "u", prose(1, 100_000))]
    output_dir = tmp_path / "with space"
    archives = write_archives(
        make_df(spark, [(*page, 0, 0) for page in pages], SCHEMA),
        str(output_dir),
        archive_bytes=900,
    )
    records = read_archives(archives)

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 7
        type_and_reference = ("revisit", 7) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
                None,
            )
        )
    assert collect_sorted(build_page_index(records), *COLUMNS) == sort_rows(expected)

    files = sorted(Path(output_dir, "archives").iterdir())
    assert len(files) == archives.count() > 3 and sum(
        row.records for row in archives.collect()
    ) == len(pages)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    for with_content in (False, True):
        reloaded_records = read_archives(
            list_archives(spark, str(output_dir), with_content)
        )
        assert collect_sorted(reloaded_records, "offset", "payload") == collect_sorted(
            records, "offset", "payload"
        )
    assert set(
        collect_sorted(
            build_page_index(records.where("record_type = 'revisit'")), "problem"
        )
    ) == {("no_response",)}


def test_empty_input_produces_no_archives(spark, tmp_path):
    assert (
        build_page_index(
            read_archives(write_archives(make_df(spark, [], SCHEMA), str(tmp_path)))
        ).collect()
        == []
    )


VALID_MEMBER = build_record_member({"WARC-Type": "resource"}, b"content")
UNCOMPRESSED_RECORD = gzip.decompress(VALID_MEMBER)


# Every case is deliberately corrupted for the test.
@pytest.mark.parametrize(
    "damaged, problem",
    [
        (VALID_MEMBER[:-8] + b"\0" * 8, "bad_gzip"),
        (b"junk\x1f\x8b\x08junk" * 5000, "bad_gzip"),
        (
            gzip.compress(UNCOMPRESSED_RECORD.replace(b"content\r", b"CONTENT\r")),
            "block_digest",
        ),
        (
            build_record_member(
                {"WARC-Payload-Digest": labelled_digest(b"other")}, b"content"
            ),
            "payload_digest",
        ),
        (
            gzip.compress(UNCOMPRESSED_RECORD.replace(b"Length: 7", b"Length: 6")),
            "bad_length",
        ),
        (gzip.compress(b"no record"), "bad_header"),
        (build_record_member({}, b"x" * 2000), "too_large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_once_and_reading_continues(damaged, problem):
    records = read_records(
        io.BytesIO(VALID_MEMBER + damaged + VALID_MEMBER + VALID_MEMBER[:30]), 1000
    )
    resume_offset = len(VALID_MEMBER) + len(damaged)
    expected = [
        (0, None),
        (len(VALID_MEMBER), problem),
        (resume_offset, None),
        (resume_offset + len(VALID_MEMBER), "truncated"),
    ]
    assert [(record["offset"], record["problem"]) for record in records] == expected


def test_reads_format_variants_from_other_warc_writers():
    digest = hashlib.sha256(b"hi").hexdigest().encode()
    header = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nNote: one\r\n\ttwo\r\nWARC-Block-Digest: sha256:%s\r\n"
        % digest
    )
    member = gzip.compress(2 * (header + b"content-length: 2\r\n\r\nhi\r\n\r\n"))
    records = list(read_records(io.BytesIO(member), 1000))
    assert [
        (r["payload"], r["problem"], dict(r["fields"])["note"]) for r in records
    ] == [(b"hi", None, "one two")] * 2
