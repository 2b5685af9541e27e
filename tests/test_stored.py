from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ebbwatch.session import run_concurrently
from ebbwatch.sources import stored
from ebbwatch.sources.scratch import (
    CHECKPOINT_SETTING,
    materialise,
    create_scratch_folder,
    scratch_scope,
)
from ebbwatch.sources.stored import StoredTable
from tests.support import collect_sorted


def make_df(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, value int")


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), ["key"])


def test_replace_overwrites_rows_and_retains_previous_version(spark, table):
    table.replace(make_df(spark, a=1), {"run": 1})
    table.replace(make_df(spark, b=2), {"run": 2})
    assert (collect_sorted(table.read()), table.properties()) == (
        [("b", 2)],
        {"run": 2},
    )
    assert collect_sorted(table.read(version=1)) == [("a", 1)]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.replace(make_df(spark, a=1))
    with pytest.raises(PySparkException):
        table.upsert(
            make_df(spark, a=2).withColumn("value", F.raise_error("lost").cast("int")),
            "monday",
        )
    assert collect_sorted(table.read()) == [("a", 1)]
    table.upsert(make_df(spark, a=2), "monday")
    assert collect_sorted(table.read()) == [("a", 2)]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    log_table = StoredTable(spark, str(tmp_path))
    for batch_id in ["2021-01-31 06:00/a*", "b", "2021-01-31 06:00/a*"]:
        log_table.append(make_df(spark, a=1), batch_id)
    assert log_table.read().count() == 2


def get_input_folders(df):
    return {Path(file).parent for file in df.inputFiles()}


def test_compaction_bounds_folder_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 2)
    monkeypatch.setattr(stored, "WRITES_PER_PART", 16)
    log_table = StoredTable(spark, str(tmp_path / "a, b"))
    for i in range(30):
        log_table.append(spark.range(i, i + 1, numPartitions=1), f"batch {i}, late")
    assert (
        collect_sorted(log_table.read()) == [(i,) for i in range(30)]
        and len(get_input_folders(log_table.read())) <= 6
    )
    assert collect_sorted(log_table.append(spark.range(9), "batch 3, late")) == [(3,)]


def test_reads_prune_partitions_and_only_fragmented_partitions_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 2)
    table = StoredTable(spark, str(tmp_path), ["key"], part="ascii(key)")
    table.replace(make_df(spark, a=0, b=0, c=0))
    for i in (1, 2):
        table.upsert(make_df(spark, a=i), f"step-{i}")
    pruned_df = table.read_parts_of(make_df(spark, a=0, b=0, z=0))
    assert (
        collect_sorted(pruned_df) == [("a", 2), ("b", 0)]
        and table.read(parts=[]).collect() == []
    )
    assert sorted(folder.parent.name for folder in get_input_folders(pruned_df)) == [
        "000000001-full",
        "000000004-folded",
    ]


@pytest.mark.parametrize("part", [None, "ascii(key) % 2"])
def test_upsert_keeps_latest_change_per_key_before_and_after_compaction(
    spark, table, monkeypatch, part
):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 3)
    table, expected = replace(table, part=part), {}
    batches = [
        ({"a": 1, "b": 1, "c": 1}, ""),
        ({"a": 2}, "b"),
        ({"b": 3}, "c"),
        ({"d": 4}, "a"),
        ({"a": 5}, ""),
    ]
    for i, (upserts, deleted_keys) in enumerate(batches):
        table.upsert(
            make_df(spark, **upserts),
            f"step-{i}",
            make_df(spark, **dict.fromkeys(deleted_keys)),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert dict(collect_sorted(StoredTable(spark, table.path).read())) == expected
    table.upsert(make_df(spark, a=2), "step-1")
    assert dict(collect_sorted(table.read())) == expected
    assert set(collect_sorted(table.keys_changed_since(3))) == {("a",), ("d",)}


def test_missing_table_error_includes_table_name(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="a table"):
        table.read()


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    existing_path = create_scratch_folder(spark)
    with scratch_scope():
        scoped_paths = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
    assert [
        Path(path.removeprefix("file:")).exists()
        for path in (existing_path, *scoped_paths)
    ] == [True, False, False]
