"""One-hot encoding with the vocabulary kept as a DataFrame, so categories are never capped, merged or dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.joins import prepare_lookup_table
from ebbwatch.operators.ordering import with_global_row_number


def indicator_prefix(column: str) -> str:
    """Return the prefix of a column's indicator feature names, such as ``route=`` in ``route=/login``."""
    return f"{column}="


def vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Return the column's distinct non-null values, with a 0-based ``<column>_index`` in code point order."""
    index_col = f"{column}_index"
    values_df = with_global_row_number(
        df.select(column).dropna().distinct(), [column], index_col
    )
    return values_df.withColumn(index_col, (F.col(index_col) - 1).cast("int"))


def one_hot(df: DataFrame, column: str, vocab_df: DataFrame) -> DataFrame:
    """Add ``<column>_index`` and the 0/1 array ``<column>_indicators`` using a stored :func:`vocabulary`.

    An out-of-vocabulary value gets a null index and all zeros.
    """
    vocab_size = vocab_df.count()
    index = F.col(f"{column}_index")
    zero = F.lit(0)
    encoded = F.concat(
        F.array_repeat(zero, index),
        F.array(F.lit(1)),
        F.array_repeat(zero, vocab_size - 1 - index),
    )
    indicators = F.coalesce(encoded, F.array_repeat(zero, vocab_size)).alias(
        f"{column}_indicators"
    )
    return df.join(prepare_lookup_table(vocab_df), column, "left").select(
        *df.columns, index, indicators
    )


def feature_order(
    features: Sequence[str], column: str, vocab_df: DataFrame
) -> DataFrame:
    """Return the ``name`` of every numeric feature and indicator, with its ``position`` when sorted by name."""
    numeric_df = vocab_df.sparkSession.range(1).select(
        F.explode(F.lit(list(features))).alias("name")
    )
    indicators_df = vocab_df.select(
        F.concat(F.lit(indicator_prefix(column)), column).alias("name")
    )
    return with_global_row_number(
        numeric_df.unionByName(indicators_df), ["name"], "position"
    )
