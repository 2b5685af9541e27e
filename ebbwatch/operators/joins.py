"""Join helpers that estimate a DataFrame's size before broadcasting it and fall back if it is too large."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.sources.scratch import materialise

BROADCAST_LIMIT_BYTES = 128 * 2**20


def prepare_lookup_table(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialise the smaller side of a join and hint a broadcast join if it fits, else a sort-merge join.

    In a sort-merge join both sides come directly from a shuffle, which lets Spark split skewed partitions.
    """
    lookup_df = materialise(df)
    return (
        F.broadcast(lookup_df)
        if _estimate_size_bytes(lookup_df) <= limit_bytes
        else lookup_df.hint("merge")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Semi-join ``df`` with ``keys_df`` if the keys are small enough to broadcast, else return ``df`` unchanged.

    This is only an optimisation, so the caller must still filter the result.
    """
    if _estimate_size_bytes(keys_df) > limit_bytes:
        return df
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
