"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = Path(tempfile.gettempdir(), f"ebbwatch-{uuid.uuid4().hex}")
    sc.setCheckpointDir(TemporaryFolder(spark, temp_dir.as_uri()).uri())
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder inside the shared checkpoint folder and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
    """
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/ebbwatch-{uuid.uuid4().hex}"
    _scope.get([]).append(TemporaryFolder(spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's or function's scratch folders on exit. Results needed afterwards must be stored elsewhere."""
    created_folders: list[TemporaryFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch Parquet table and return a DataFrame that reads it.

    Downstream steps can reuse the result with column pruning, and losing an executor reruns one task
    rather than the whole lineage.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use instead of :func:`materialise` to preserve partitioning when all columns are read."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()
