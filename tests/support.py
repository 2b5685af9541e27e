"""Shared test helpers."""

import contextlib
import io
import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def data_dir(scale: str) -> str:
    """Return the directory of generated tables for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def connect_duckdb(
    parquet_dir: str | None = None, **tables: pa.Table
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view for each Parquet table in ``parquet_dir`` and each named Arrow table."""
    connection = duckdb.connect()
    for path in Path(parquet_dir).glob("*.parquet") if parquet_dir else ():
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    for name, table in tables.items():
        connection.register(name, table)
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def list_shuffle_files(spark: SparkSession) -> set[str]:
    """Return the names of the shuffle data files on disk for a local Spark session."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    names = (
        name
        for local_dir in local_dirs
        for _, _, names in os.walk(local_dir)
        for name in names
    )
    return {
        name for name in names if name.startswith("shuffle_") and name.endswith(".data")
    }


def roc_auc(scores: Iterable[float], targets: Iterable[int]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores, targets = np.array(scores), np.array(targets)
    negatives = np.sort(scores[targets == 0])
    return np.mean(
        [
            negatives.searchsorted(scores[targets == 1], side)
            for side in ("left", "right")
        ]
    ) / len(negatives)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _close(
                actual_value, expected_value
            ), f"{name} is not {expected_value!r} in {actual.slice(index, 1).to_pylist()}"


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
