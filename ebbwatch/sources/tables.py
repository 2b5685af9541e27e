"""Readers for input tables stored as ``NAME.parquet``, either a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 64 * 2**30


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet table as a stream, with roughly ``batch_bytes`` of input per micro-batch."""
    # The file source requires a folder or a glob. Use a glob so that single-file tables also work.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
