"""Queries that split the labelled panel by date and evaluate the low-equity score on it.

The low-equity score is the baseline that a churn model must outperform.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.models.churn import ChurnSettings, SplitPanel
from ebbwatch.operators import drift, evaluation, sketches, splits
from ebbwatch.operators.evaluation import ScoreCurve, low_equity_score
from ebbwatch.operators.panel_features import PanelSpec
from ebbwatch.operators.profiles import unpivot_attributes
from ebbwatch.operators.splits import SPLIT, TEST, TRAIN, VALIDATION
from ebbwatch.queries.inputs import account_months, load_labelled_panel
from ebbwatch.schemas import ACCOUNT, CATEGORIES, DATE, ROW_NO, TARGET
from ebbwatch.sources.scratch import materialise


def split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's cumulative share of panel rows and its split under both cutoff rules."""
    return splits.split_cutoffs(load_labelled_panel(spark, data_dir, DATE))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a split and a training weight to each labelled row."""
    panel = load_labelled_panel(spark, data_dir, DATE).select(
        ACCOUNT, ROW_NO, DATE, TARGET
    )
    return splits.chronological_split(materialise(panel))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at every distinct score in each split."""
    return ScoreCurve.of(
        _score_and_split_panel(spark, data_dir), [SPLIT], "score"
    ).precision_recall()


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold with the highest F1 on the test split."""
    return _build_test_curve(_score_and_split_panel(spark, data_dir)).best_f1()


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute false and true positive rates at every distinct score in the train and validation splits."""
    curve = ScoreCurve.of(
        _score_and_split_panel(spark, data_dir).where(F.col(SPLIT) != TEST),
        [SPLIT],
        "score",
    )
    return curve.including([TRAIN, VALIDATION]).roc()


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and classification metrics on train and validation, at the threshold chosen on test."""
    curve = ScoreCurve.of(_score_and_split_panel(spark, data_dir), [SPLIT], "score")
    threshold = curve.only(F.col(SPLIT) == TEST).best_threshold()
    train_validation_curve = curve.only(F.col(SPLIT) != TEST).including(
        [TRAIN, VALIDATION]
    )
    return train_validation_curve.metrics(threshold).drop("n_rows", "positives")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted class in the train and validation splits."""
    return evaluation.confusion_matrix(classification_metrics(spark, data_dir), [SPLIT])


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics for each country, channel and first instrument."""
    scored = _score_and_split_panel(spark, data_dir, *CATEGORIES)
    segments = unpivot_attributes(
        scored.where(F.col(SPLIT) == VALIDATION), CATEGORIES, [TARGET, "score"]
    )
    metrics = ScoreCurve.of(segments, ["attribute", "value"], "score").metrics(
        _build_test_curve(scored).best_threshold()
    )
    return metrics.select(
        "attribute", "value", "tp", "fp", "fn", "tn", "f1", "roc_auc_score"
    )


def churn_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative churn recall and lift by score decile for each split."""
    return ScoreCurve.of(
        _score_and_split_panel(spark, data_dir), [SPLIT], "score"
    ).lift()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the train and validation splits for each of the churn model's 140 features."""
    settings = ChurnSettings(panel=PanelSpec(activity_dates=()))
    panel = SplitPanel.of(account_months(spark, data_dir), settings).rows
    return drift.feature_drift(
        panel.where(F.col(SPLIT) != TEST), settings.features, F.col(SPLIT) == VALIDATION
    )


def approx_monthly_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline score's ROC AUC and best F1 for each month."""
    return sketches.estimate_ranking_quality(
        _score_panel(spark, data_dir), DATE, "score"
    )


def _score_panel(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    panel = load_labelled_panel(spark, data_dir, attributes[-1] if attributes else DATE)
    return materialise(
        panel.select(DATE, *attributes, TARGET, low_equity_score().alias("score"))
    )


def _score_and_split_panel(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    scored = _score_panel(spark, data_dir, *attributes)
    return scored.withColumn(
        SPLIT, splits.find_cutoff_dates(splits.cumulative_date_counts(scored)).split()
    )


def _build_test_curve(scored: DataFrame) -> ScoreCurve:
    return ScoreCurve.of(scored.where(F.col(SPLIT) == TEST), (), "score")
