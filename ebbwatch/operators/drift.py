"""Feature drift detection between a model's training data and the data it scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.columns import double_array

# Pseudocount added to every bin, so that a bin that is empty in one period doesn't make the index infinite.
SMOOTHING = 0.5


def feature_drift(
    df: DataFrame, features: Sequence[str], is_later: Column
) -> DataFrame:
    """Compute each feature's population ``stability_index`` (PSI) between the earlier and later rows.

    PSI is 0 for identical distributions, and above 0.25 is a common threshold for retraining. It is null if
    either period has no rows. Bins double in width on both sides of zero, and missing values get their own bin.
    Fixed bins need only a single pass, and a feature has at most about two thousand of them.
    """
    values_df = df.select(
        is_later.alias("later"),
        F.posexplode(double_array(features)).alias("index", "value"),
    )
    bin_id = F.signum("value") * F.rint(F.log2(1 + F.abs("value")))
    counts_df = values_df.groupBy("index", bin_id).agg(
        F.expr("count_if(NOT later) AS old"), F.expr("count_if(later) AS new")
    )

    def bin_share(count_col: str) -> Column:
        smoothed = F.col(count_col) + SMOOTHING
        return smoothed / F.sum(smoothed).over(Window.partitionBy("index"))

    terms_df = counts_df.withColumn(
        "term",
        (bin_share("new") - bin_share("old"))
        * F.log(bin_share("new") / bin_share("old")),
    )
    totals_df = terms_df.groupBy("index").agg(
        F.sum("old").alias("n_earlier"),
        F.sum("new").alias("n_later"),
        F.when(F.least(F.sum("old"), F.sum("new")) > 0, F.sum("term")).alias(
            "stability_index"
        ),
    )
    return totals_df.select(
        F.get(F.lit(list(features)), "index").alias("feature"), *totals_df.columns[1:]
    )
