"""Resample a corpus to target proportions of sources, languages and topics, using only Spark SQL.

Token counts are aggregated per cell (a combination of values). Iterative proportional fitting, or raking (Deming and
Stephan, 1940), adjusts cell weights until every margin meets its target. Each document is sampled at its cell's rate.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.columns import quoted
from ebbwatch.llm.documents import unique_column_name, with_lookup
from ebbwatch.sources.scratch import materialise

# Lowercase keywords that indicate each topic.
TOPIC_KEYWORDS = {
    "legal": ("licens", "copyright", "rights reserved"),
    "software": ("token =", "function", "import "),
    "science": ("theorem", "experiment", "hypothesis"),
    "commerce": ("price", "shipping", "discount"),
    "listings": (" | ",),
}
GENERAL_TOPIC = "general"

_SWEEPS_PER_JOB = 4
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a corpus mixture.

    ``targets`` has an entry for each column to balance. It is either the target token share per value, where
    unlisted values get zero, or an exponent: a value's share is then proportional to its token count to that power,
    so 1 preserves the distribution and 0 makes it uniform. Shares are normalised over the values in the corpus.

    The target sample size is ``budget`` times the corpus's token count, and ``max_rate`` caps the expected copies of
    any document. A target that this cap or the corpus makes infeasible is approximated within ``max_sweeps``.
    Up to ``cells_per_task`` cells are raked without a shuffle; this does not affect the result.
    """

    targets: Mapping[str, Mapping[str | None, float] | float] = field(
        default_factory=lambda: {"source": 0.5, "lang": 0.7, "topic": 0.9}
    )
    budget: float = 0.5
    max_rate: float = 1.0
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 48
    cells_per_task: int = 200_000


def with_topic(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add or replace ``topic`` by most keyword matches. Ties go to the first topic; no matches gives ``general``."""
    lower_col = unique_column_name(docs, "lowered")
    scores = [
        F.struct(
            F.lit(0).alias("found"),
            F.lit(1).alias("order"),
            F.lit(GENERAL_TOPIC).alias("topic"),
        )
    ]
    for order, (topic, phrases) in enumerate(keywords.items()):
        n_matches = reduce(
            add, (F.col(lower_col).contains(phrase).cast("int") for phrase in phrases)
        )
        scores.append(
            F.struct(
                n_matches.alias("found"),
                F.lit(-order).alias("order"),
                F.lit(topic).alias("topic"),
            )
        )
    topic = F.array_max(F.array(*scores))["topic"]
    return (
        docs.withColumn(lower_col, F.lower("text"))
        .withColumn("topic", topic)
        .drop(lower_col)
    )


def token_count(text: Column) -> Column:
    """Count tokens delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def sample_mixture(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Sample rows from ``docs``, adding ``n_tokens``, the calibrated ``rate`` and the number of ``copies``.

    A rate up to 1 is the sampling probability. Above 1, the integer part gives guaranteed copies and the fraction is
    the probability of one more. Sampling hashes the seed, id and text, so it is deterministic across runs and
    duplicate rows. Null is a separate category in each margin. Null and empty texts have no tokens and are sampled
    at their cell's rate. Existing columns with the same names are overwritten. Empty input gives empty output.
    """
    rates_df = cell_rates(docs, mixture).select(
        F.col("cell").alias("key"), F.col("rate").alias("value")
    )
    joined_df, rate_col = with_lookup(docs, _cell_key(mixture), rates_df)
    uniform = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), "doc_id", "text"), 11
    ) / float(2**53)
    sampled_df = joined_df.withColumn(
        "copies", F.ceil(F.col(rate_col) - uniform)
    ).where("copies > 0")
    return sampled_df.withColumns(
        {"rate": F.col(rate_col), "n_tokens": token_count(F.col("text"))}
    ).drop(rate_col)


def cell_rates(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Compute ``tokens`` and the sampling ``rate`` per ``cell``, an array of values in the order of the targets."""
    counts_df = docs.select(
        _cell_key(mixture).alias("cell"), token_count(F.col("text")).alias("tokens")
    )
    cells = materialise(counts_df.groupBy("cell").agg(F.sum("tokens").alias("tokens")))
    raking = _Raking(mixture, cells.count() <= mixture.cells_per_task)
    cells = raking.with_targets(cells).withColumn(
        "weight", F.lit(float(mixture.budget))
    )
    for _ in range(0, mixture.max_sweeps, _SWEEPS_PER_JOB):
        cells = raking.swept(cells, _SWEEPS_PER_JOB)
        max_delta = (
            cells.agg(F.max(F.abs(raking.rate - F.col("last_rate")))).first()[0] or 0
        )
        if max_delta <= mixture.tolerance * mixture.budget:
            break
    return cells.select("cell", "tokens", F.round(raking.rate, 12).alias("rate"))


def _cell_key(mixture: Mixture) -> Column:
    return F.array(*(F.col(quoted(name)).cast("string") for name in mixture.targets))


class _Raking:
    """Iterative proportional fitting steps for a DataFrame with one row per cell."""

    def __init__(self, mixture: Mixture, few_cells: bool):
        self.mixture, self.few_cells = mixture, few_cells
        self.rate = F.least("weight", F.lit(float(mixture.max_rate)))
        self.margins = range(len(mixture.targets))

    def with_targets(self, cells: DataFrame) -> DataFrame:
        """Add a ``target_<n>`` column per margin, holding the target token count for the cell's value."""
        cells = self._placed(cells)
        for margin, target in zip(self.margins, self.mixture.targets.values()):
            total = F.col("total")
            cells = self._with_total(cells, margin, F.col("tokens"))
            if isinstance(target, Mapping):
                cases = (
                    F.when(F.col("cell")[margin].eqNullSafe(value), float(n))
                    for value, n in target.items()
                )
                share = F.coalesce(*cases, F.lit(0.0))
            else:
                share = F.pow(total, float(target))
            cell_share = F.try_divide(share * F.col("tokens"), total)
            cells = cells.withColumns(
                {f"target_{margin}": share, f"part_{margin}": cell_share}
            ).drop("total")
        parts = [f"part_{margin}" for margin in self.margins]
        total_tokens, *share_sums = cells.agg(
            *(F.sum(column) for column in ("tokens", *parts))
        ).first()
        scales = [
            self.mixture.budget * total_tokens / share_sum if share_sum else 0.0
            for share_sum in share_sums
        ]
        return cells.withColumns(
            {f"target_{n}": F.col(f"target_{n}") * scales[n] for n in self.margins}
        ).drop(*parts)

    def swept(self, cells: DataFrame, n_sweeps: int) -> DataFrame:
        """Rescale weights to each margin, ``n_sweeps`` times. ``last_rate`` holds the rate before the final sweep."""
        cells = self._placed(cells)
        for _ in range(n_sweeps):
            cells = cells.withColumn("last_rate", self.rate)
            for margin in reversed(self.margins):
                cells = self._with_total(cells, margin, F.col("tokens") * self.rate)
                factor = F.coalesce(
                    F.try_divide(f"target_{margin}", "total"), F.lit(0.0)
                )
                cells = cells.withColumn(
                    "weight", F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
                )
                cells = cells.drop("total")
        return materialise(cells)

    def _placed(self, cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if self.few_cells else cells

    def _with_total(self, cells: DataFrame, margin: int, amount: Column) -> DataFrame:
        """Add ``total``, the sum of ``amount`` per margin value. Large inputs are pre-aggregated before the shuffle."""
        key = F.slice("cell", margin + 1, 1)
        if self.few_cells:
            return cells.withColumn(
                "total", F.sum(amount).over(Window.partitionBy(key))
            )
        cells = materialise(cells)
        joined_df, total_col = with_lookup(
            cells,
            key,
            cells.groupBy(key.alias("key")).agg(F.sum(amount).alias("value")),
        )
        return joined_df.withColumnRenamed(total_col, "total")
