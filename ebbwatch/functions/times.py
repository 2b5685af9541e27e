"""Epoch conversion, time bucketing and date parsing. Timestamps are naive UTC, regardless of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from ebbwatch.functions.columns import quoted

SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# The first second of year 1 and the last of year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"


def epoch_micros(name: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column, interpreted as UTC, to epoch microseconds."""
    return F.expr(
        f"timestampdiff(MICROSECOND, {_EPOCH}, CAST({quoted(name)} AS TIMESTAMP_NTZ))"
    )


def epoch_seconds(name: str, data_type: DataType) -> Column:
    """Convert a number, numeric string, date or timestamp to epoch seconds, dropping fractional seconds."""
    if isinstance(data_type, IntegralType | TimestampType):
        return F.col(quoted(name)).cast("long")
    if isinstance(data_type, TimestampNTZType | DateType):
        return F.floor(epoch_micros(name).cast("decimal(20)") / 1_000_000).cast("long")
    return F.col(quoted(name)).try_cast("decimal(38, 18)").try_cast("long")


def epoch_to_timestamp(name: str) -> Column:
    """Convert epoch seconds to ``TIMESTAMP_NTZ``, returning null outside the years 1 to 9999."""
    seconds = quoted(name)
    in_range = f"{seconds} BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}"
    return F.expr(f"IF({in_range}, {_EPOCH} + INTERVAL '1' SECOND * {seconds}, NULL)")


def bucket_column_name(width: int) -> str:
    """Return the column name for time buckets of ``width`` seconds."""
    return f"interval_window_{width}_sec"


def day_number_sql(name: str) -> str:
    """Return SQL that converts a column of epoch seconds to a day number."""
    return f"{quoted(name)} DIV {SECONDS_PER_DAY}"


def time_bucket(name: str, width: int, origin: int) -> Column:
    """Map epoch seconds to the midpoint, rounded up, of their ``width``-second bucket.

    Buckets are half-open intervals ``[start, end)``. They are aligned to ``origin`` and extend both
    before and after it.
    """
    if width < 1:
        raise ValueError(f"a bucket must be at least one second wide, not {width}")
    seconds = f"BIGINT({quoted(name)})"
    bucket_offset = f"pmod({seconds} % {width} - {origin % width}, {width})"
    return F.expr(f"{seconds} + ({(width + 1) // 2} - {bucket_offset})")


def parse_date(name: str, pattern: str | None = None, strict: bool = False) -> Column:
    """Parse a string column as ``TIMESTAMP_NTZ``.

    Without a Spark datetime ``pattern``, values must be exactly ``yyyy-MM-dd`` or
    ``yyyy-MM-dd HH:mm:ss``. Malformed values become null, or fail the job if ``strict`` is set.
    """
    text = quoted(name)
    if pattern is None:
        parsed = F.expr(
            f"IF({text} RLIKE r'{_ISO_DATE}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"
        )
    else:
        is_parseable = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
        parsed = F.when(is_parseable, F.to_timestamp_ntz(text, F.lit(pattern)))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit(f"unreadable date in {name}: "), text))
    return F.when(F.isnotnull(text), F.coalesce(parsed, parse_error))


def parse_day_format(name: str, day_format: str) -> Column:
    """Parse like :func:`parse_date` without a pattern, but with a custom layout of ``yyyy``, ``MM`` and ``dd``."""
    parts = re.split("(yyyy|MM|dd)", day_format)
    if sorted(parts[1::2]) != ["MM", "dd", "yyyy"]:
        raise ValueError(
            f"a day format has yyyy, MM and dd once each, unlike {day_format!r}"
        )
    regex = "".join(
        rf"(?<{part}>\d{{{len(part)}}})" if i % 2 else re.escape(part)
        for i, part in enumerate(parts)
    )
    text = F.col(quoted(name))
    iso_text = F.regexp_replace(text, rf"\A{regex}", "${yyyy}-${MM}-${dd}")
    return F.when(
        text.rlike(rf"\A{regex}") & iso_text.rlike(_ISO_DATE),
        iso_text.try_cast("timestamp_ntz"),
    )


def month_index(name: str) -> Column:
    """Return a sequential index for the date's calendar month."""
    return F.expr(f"year({quoted(name)}) * 12 + month({quoted(name)})")


def elapsed_days(start: str, end: str) -> Column:
    """Count 24-hour days from ``start`` to ``end``, rounded down: six hours give 0, minus six hours give -1."""
    elapsed_micros = f"timestampdiff(MICROSECOND, {quoted(start)}, {quoted(end)})"
    micros_per_day = SECONDS_PER_DAY * 1_000_000
    return F.expr(
        f"({elapsed_micros} - pmod({elapsed_micros}, {micros_per_day})) DIV {micros_per_day}"
    )
