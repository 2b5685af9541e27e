"""Shared helpers for document tables, which have the columns ``doc_id`` and ``text``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators.joins import prepare_lookup_table

# Tasks share executor memory with Python workers and long texts, so keep broadcasts small.
BROADCAST_BYTES = 32 * 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    With Spark's 64 MB default, each core holds several copies of a batch, off-heap and in the Python worker.
    """
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, str(BATCH_BYTES)))


def held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same names."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def with_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a lookup table of ``key`` and ``value``, and return the result and the name of its value column."""
    key_col = unique_column_name(df, "lookup_key")
    value_col = unique_column_name(df, "lookup_value")
    entries = lookup_df.select(
        F.col("key").alias(key_col), F.col("value").alias(value_col)
    )
    joined = df.join(
        prepare_lookup_table(entries, BROADCAST_BYTES),
        join_key == F.col(key_col),
        "left",
    )
    return joined.drop(key_col), value_col


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text``, and recompute ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", text)
    return (
        updated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).where("doc_id IS NOT NULL")
