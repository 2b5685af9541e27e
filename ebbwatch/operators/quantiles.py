"""Exact, linearly interpolated quantiles. Unlike ``percentile``, they avoid collecting all values in one task."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import as_fraction
from ebbwatch.operators.ordering import OrderedGroups

SKETCH_ACCURACY = 10_000


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return the value at position ``probability * (n - 1)`` of the ``n`` sorted values, or ``None`` if empty.

    Approximate quantiles bound the result, and only the values within the bounds are sorted. ``df`` is read
    twice, so it should be cheap to scan.
    """
    values = df.select(F.col(column).cast("double").alias("value")).dropna()
    exact_probability = _validate_share(probability)
    margin = 4 / SKETCH_ACCURACY
    bounds = [max(probability - margin, 0.0), min(probability + margin, 1.0)]
    count, estimates = values.agg(
        F.count("*"), F.percentile_approx("value", bounds, SKETCH_ACCURACY)
    ).first()
    if count == 0:
        return None
    # Half of the margin covers the sketch's error. The other half must span two values, which requires enough rows.
    low, high = estimates if count >= SKETCH_ACCURACY else (-math.inf, math.inf)
    position = exact_probability * (count - 1)

    clipped = F.greatest("value", F.lit(low)).alias("value")
    value_counts = values.where(F.col("value") <= high).groupBy(clipped).count()
    ordered = OrderedGroups.of(
        value_counts,
        (),
        ["value"],
        longest=max(math.ceil(4 * margin * count), SKETCH_ACCURACY),
    )
    cumulative = ordered.with_running_sums({"through": "count"}).rows()
    adjacent_indices = (math.floor(position), math.ceil(position))
    below, above = cumulative.agg(
        *(
            F.min(F.when(F.col("through") > index, F.col("value")))
            for index in adjacent_indices
        )
    ).first()
    return below if below == above else below + float(position % 1) * (above - below)


def with_group_quantile(
    groups: OrderedGroups, column: str, probability: float, output_col: str
) -> DataFrame:
    """Add the exact per-group quantile of ``column`` to every row. The column must be non-null."""
    numerator, denominator = _validate_share(probability).as_integer_ratio()
    scaled_position = f"CAST(_count - 1 AS DECIMAL(19)) * {numerator}"
    offset = F.expr(f"_rank - 1 - ({scaled_position}) DIV {denominator}")
    value = F.col(column)
    with_bounds = (
        groups.reordered([column])
        .with_position("_rank")
        .with_totals({"_count": F.count("*")})
        .with_totals(
            {
                "_below": F.max(F.when(offset <= 0, value)),
                "_above": F.max(F.when(offset <= 1, value)),
            }
        )
        .rows()
    )
    quantile = F.expr(
        f"_below + DOUBLE(({scaled_position}) % {denominator}) / {denominator} * (_above - _below)"
    )
    return with_bounds.withColumn(output_col, quantile).drop(
        "_rank", "_count", "_below", "_above"
    )


def _validate_share(probability: float) -> Fraction:
    if not 0 <= probability <= 1:
        raise ValueError(f"a quantile must lie between 0 and 1, not at {probability}")
    return as_fraction(probability)
