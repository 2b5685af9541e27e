"""Exact, unweighted evaluation metrics for binary classification. A higher score indicates class 1."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import ratio_or_zero
from ebbwatch.operators.ordering import OrderedGroups, top_n_per_group
from ebbwatch.schemas import EQUITY, TARGET
from ebbwatch.sources.scratch import materialise

_CLASS_COUNT_COLUMNS = ["positives", "negatives"]


def low_equity_score(threshold: float = 25.0) -> Column:
    """Return a baseline churn score that increases as a funded account's equity nears the threshold."""
    equity = F.col(EQUITY)
    return F.when(equity >= threshold, threshold / (threshold + equity)).otherwise(0.0)


def apply_threshold(score: Column, threshold: Column | float) -> Column:
    """Predict 1 where the score is at or above the threshold, else 0."""
    return (score >= threshold).cast("int")


def log_loss(probability_col: str) -> Column:
    """Return an aggregate expression for the mean log loss (natural log) of a probability column."""
    probability = F.col(probability_col)
    return F.avg(
        -F.when(F.col(TARGET) == 1, F.log(probability)).otherwise(F.log1p(-probability))
    )


@dataclass(frozen=True)
class ScoreCurve:
    """Confusion counts per group and distinct score, from which all metrics are derived.

    ``points`` holds the ``threshold``, the ``new_tp`` and ``new_fp`` counts at exactly that score, the cumulative
    ``tp`` and ``fp`` counts at or above it, and the group's total ``positives`` and ``negatives``.
    """

    groups: Sequence[str]
    points: DataFrame
    expected: Sequence[str] = ()

    @classmethod
    def of(
        cls, scored_df: DataFrame, group_cols: Sequence[str], score_col: str
    ) -> "ScoreCurve":
        """Build the curve from row counts per distinct score, excluding rows without a score or a 0/1 target."""
        labelled_df = scored_df.where(F.col(TARGET).isin(0, 1))
        counts_df = labelled_df.groupBy(
            *group_cols, F.col(score_col).alias("threshold")
        ).agg(
            F.count_if(F.col(TARGET) == 1).alias("new_tp"),
            F.count_if(F.col(TARGET) == 0).alias("new_fp"),
        )
        points = (
            OrderedGroups.of(
                materialise(counts_df).dropna(subset="threshold"),
                group_cols,
                [F.desc("threshold")],
            )
            .with_running_sums({"tp": "new_tp", "fp": "new_fp"})
            .with_totals({"positives": F.sum("new_tp"), "negatives": F.sum("new_fp")})
        )
        return cls(group_cols, points.rows())

    def only(self, condition: Column) -> "ScoreCurve":
        """Filter the curves by a condition on the group columns."""
        return ScoreCurve(self.groups, self.points.where(condition))

    def precision_recall(self) -> DataFrame:
        """Compute precision, recall and F1 using each distinct score as the threshold."""
        return self._measured().selectExpr(
            *self.groups,
            "threshold",
            "tp + fp AS n_predicted",
            "tp",
            "fp",
            "precision",
            "recall",
            "f1",
        )

    def best_f1(self) -> DataFrame:
        """Return the point with the highest F1 in each group, breaking ties by lowest threshold."""
        best_df = top_n_per_group(
            self._measured(), self.groups, [F.desc("f1"), "threshold"], 1
        )
        return best_df.select(
            *self.groups, "threshold", "tp", "fp", "fn", "precision", "recall", "f1"
        )

    def best_threshold(self) -> float | None:
        """Return the :meth:`best_f1` threshold of a single-group curve, or ``None`` if the curve is empty."""
        best_row = self._measured().orderBy(F.desc("f1"), "threshold").first()
        return best_row["threshold"] if best_row else None

    def including(self, group_values: Sequence[str]) -> "ScoreCurve":
        """Make :meth:`roc` and :meth:`metrics` report these groups even if empty. Requires a single group column."""
        return replace(self, expected=group_values)

    def roc(self) -> DataFrame:
        """Compute the true and false positive rates at each distinct score, plus the origin with a null threshold."""
        totals_df = (
            self._padded()
            .groupBy(*self.groups)
            .agg(*(F.max(name).alias(name) for name in _CLASS_COUNT_COLUMNS))
        )
        origins_df = totals_df.selectExpr(
            "*", "DOUBLE(NULL) AS threshold", "0L AS tp", "0L AS fp"
        ).dropna(subset=_CLASS_COUNT_COLUMNS)
        rate_exprs = [
            "try_divide(tp, positives) AS tpr",
            "try_divide(fp, negatives) AS fpr",
        ]
        points_df = self.points.select(origins_df.columns).union(origins_df)
        return points_df.selectExpr(*self.groups, "threshold", "tp", "fp", *rate_exprs)

    def lift(self, bands: int = 10) -> DataFrame:
        """Compute a lift table with ``bands`` score bands of roughly equal size. Band 1 has the highest scores.

        Tied scores share a band, so a band can be missing. ``recall`` and ``lift`` are cumulative down to the
        band's ``threshold``; lift is the positive rate of those rows divided by the group's base rate.
        """
        group_size_sql = "(positives + negatives)"
        band = F.expr(
            f"INT(({bands} * (tp + fp) + {group_size_sql} - 1) DIV {group_size_sql}) AS band"
        )
        return self.points.groupBy(*self.groups, band).agg(
            F.min("threshold").alias("threshold"),
            F.expr("sum(new_tp + new_fp) AS n_rows"),
            F.expr("sum(new_tp) AS n_positive"),
            F.expr("try_divide(max(tp), max(positives)) AS recall"),
            F.expr(
                f"try_divide(max(tp) / max(tp + fp), max(positives / {group_size_sql})) AS lift"
            ),
        )

    def metrics(self, threshold: float | None) -> DataFrame:
        """Compute confusion counts and metrics per group at a threshold. Return no rows if it is ``None``.

        ``roc_auc_score`` is computed from the scores. ``roc_auc_label`` is computed from the 0/1 predictions, so
        it equals balanced accuracy. Both are null if a class is absent; other undefined metrics are 0.
        """
        threshold_lit = F.lit(threshold).cast("double")
        predicted = apply_threshold(F.col("threshold"), threshold_lit)
        counts_df = (
            self._padded()
            .groupBy(*self.groups)
            .agg(
                *_class_sizes(),
                F.first(threshold_lit).alias("threshold"),
                F.sum(F.col("new_tp") * predicted).alias("tp"),
                F.sum(F.col("new_fp") * predicted).alias("fp"),
                F.sum(F.col("new_tp") * (1 - predicted)).alias("fn"),
                F.sum(F.col("new_fp") * (1 - predicted)).alias("tn"),
                _roc_auc().alias("area"),
            )
        )
        metric_exprs = {
            "accuracy": ratio_or_zero(F.expr("tp + tn"), F.col("n_rows")),
            **_precision_recall_f1(),
            "roc_auc_label": F.expr(
                "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2"
            ),
            "roc_auc_score": F.col("area"),
        }
        return (
            counts_df.where("threshold IS NOT NULL")
            .withColumns(metric_exprs)
            .drop("area")
        )

    def ranking_quality(self) -> DataFrame:
        """Compute each group's ``roc_auc_score`` and ``best_f1`` over all thresholds; null if a class is absent."""
        best_f1 = F.max(F.when(F.least("positives", "negatives") > 0, F.col("f1")))
        grouped = self._measured().groupBy(*self.groups)
        return grouped.agg(
            *_class_sizes(), _roc_auc().alias("roc_auc_score"), best_f1.alias("best_f1")
        )

    def _padded(self) -> DataFrame:
        """Return the points plus a zero-count placeholder row for each expected group."""
        if not self.expected:
            return self.points
        groups_df = self.points.sparkSession.range(1).select(
            F.explode(F.lit(list(self.expected))).alias(*self.groups)
        )
        zeros = {
            name: F.lit(0) for name in self.points.columns if name not in self.groups
        }
        return self.points.unionByName(groups_df.withColumns(zeros))

    def _measured(self) -> DataFrame:
        return self.points.withColumn("fn", F.expr("positives - tp")).withColumns(
            _precision_recall_f1()
        )


def confusion_matrix(metrics_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot :meth:`ScoreCurve.metrics` into four rows per group, with ``actual``, ``predicted`` and ``n_rows``."""
    stack_args = "0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp"
    return metrics_df.selectExpr(
        *group_cols, f"stack(4, {stack_args}) AS (actual, predicted, n_rows)"
    )


def _class_sizes() -> list[Column]:
    return [
        F.expr("sum(new_tp + new_fp) AS n_rows"),
        F.expr("sum(new_tp) AS positives"),
    ]


def _precision_recall_f1() -> dict[str, Column]:
    tp, fp, fn = map(F.col, ("tp", "fp", "fn"))
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _roc_auc() -> Column:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return F.expr(
        "try_divide(sum(new_fp * (tp - new_tp / 2)), DOUBLE(sum(new_tp)) * sum(new_fp))"
    )
