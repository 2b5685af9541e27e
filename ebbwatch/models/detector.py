"""Traffic anomaly detectors: an isolation forest plus the state needed to score new traffic consistently."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.models.isolation_forest import ForestSettings, IsolationForest
from ebbwatch.operators import anomalies
from ebbwatch.operators.anomalies import SCORE
from ebbwatch.operators.event_features import (
    REQUESTS_PER_USER,
    USER_ROUTE_SERIES,
    USER_SERIES,
    SeriesSpec,
    event_features,
)
from ebbwatch.operators.features import select_feature_columns
from ebbwatch.operators.joins import prepare_lookup_table
from ebbwatch.operators.quantiles import exact_quantile
from ebbwatch.schemas import ROUTE
from ebbwatch.sources.scratch import materialise
from ebbwatch.sources.stored import TableFolder


@dataclass(frozen=True)
class DetectorSettings:
    """The series to monitor, forest settings, fraction of rows to flag, and an optional dimension to one-hot encode."""

    series: SeriesSpec
    forest: ForestSettings
    contamination: float
    category: str | None = None

    def at_width(self, width: int) -> "DetectorSettings":
        """Return a copy of these settings with time buckets of ``width`` seconds."""
        return replace(self, series=replace(self.series, width=width))

    def fit_forest(self, df: DataFrame) -> IsolationForest:
        """Fit the forest on feature rows past the warm-up period. Key and bucket columns are not used as features."""
        feature_cols = select_feature_columns(df, exclude=self.series.keys).columns
        return IsolationForest.fit(
            _with_finite_ratio(df),
            self.series.keys,
            feature_cols,
            self.forest,
            self.category,
        )


USER_ROUTE_DETECTOR = DetectorSettings(
    USER_ROUTE_SERIES,
    ForestSettings(trees=120, feature_share=0.75),
    contamination=0.003,
    category=ROUTE,
)
USER_DETECTOR = DetectorSettings(
    USER_SERIES, ForestSettings(trees=100), contamination=0.035
)
ROUTE_DETECTOR = replace(
    USER_DETECTOR, series=replace(USER_SERIES, dimensions=(ROUTE,))
)
DETECTORS = {"user_route": USER_ROUTE_DETECTOR, "user": USER_DETECTOR}


@dataclass(frozen=True)
class Detector:
    """A fitted forest with its series spec, bucket ``origin``, score ``cutoff`` and category ``vocabulary``."""

    series: SeriesSpec
    origin: int
    forest: IsolationForest
    cutoff: float | None
    vocabulary: DataFrame | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        """Load a detector written by :meth:`save`."""
        folder = TableFolder(spark, path)
        properties = folder.table("forest").properties()
        forest = IsolationForest.load(folder.table("forest"))
        vocabulary = (
            folder.table("vocabulary").read(properties["vocabulary_version"])
            if forest.category
            else None
        )
        return cls(
            SeriesSpec(**properties["series"]),
            properties["origin"],
            forest,
            properties["cutoff"],
            vocabulary,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector to a directory. The forest is written last and records its vocabulary version."""
        folder = TableFolder(spark, path)
        properties = {
            "series": asdict(self.series),
            "origin": self.origin,
            "cutoff": self.cutoff,
        }
        if self.vocabulary is not None:
            folder.write("vocabulary", self.vocabulary)
            properties["vocabulary_version"] = folder.table("vocabulary").version()
        self.forest.save(folder.table("forest"), properties)

    def apply(self, features: DataFrame) -> DataFrame:
        """Score the feature rows past the warm-up period. They must be aligned with this detector's time buckets.

        If a category is configured, ``known_<category>`` indicates whether the row's value was seen in training.
        """
        scored = _score_rows(
            _with_finite_ratio(self.series.drop_warmup(features)),
            self.series,
            self.forest,
        )
        if self.vocabulary is not None:
            known_col = f"known_{self.forest.category}"
            vocabulary = prepare_lookup_table(
                self.vocabulary.withColumn(known_col, F.lit(True))
            )
            joined = scored.join(vocabulary, self.forest.category, "left")
            scored = joined.select(
                *scored.columns, F.isnotnull(known_col).alias(known_col)
            )
        return anomalies.apply_cutoff(scored, self.cutoff)


@dataclass(frozen=True)
class Detection:
    """A newly fitted detector, its training ``features``, and the same rows scored and ``flagged`` by the cutoff."""

    detector: Detector
    features: DataFrame
    flagged: DataFrame
    longest: int

    def counted(self) -> DataFrame:
        """Return every row with the anomaly count of its series as ``irregulations``."""
        return anomalies.with_anomaly_counts(
            self.flagged, self.detector.series.dimensions
        )

    def leaderboard(self) -> DataFrame:
        """Return the series that have anomalies, ranked by descending anomaly count."""
        return anomalies.leaderboard(
            self.flagged, self.detector.series.dimensions
        ).orderBy("rank")

    def anomalous_series(self) -> DataFrame:
        """Return all rows of every series that has anomalies, with each series in time order."""
        series = self.detector.series
        df = anomalies.anomalous_series(
            self.flagged, series.dimensions, series.bucket, self.longest
        )
        return df.sortWithinPartitions(*series.keys)

    def reasons(self, top_n: int = 3) -> DataFrame:
        """Return each anomaly with its score and its ``top_n`` contributing features."""
        keys = self.detector.series.keys
        alerts = self.features.join(
            anomalies.filter_anomalies(self.flagged).select(*keys, SCORE), keys
        )
        return self.detector.forest.explain(alerts, [*keys, SCORE], top_n)


def detect_anomalies(requests: DataFrame, settings: DetectorSettings) -> Detection:
    """Fit one forest on all series in a request log and flag the most anomalous training rows."""
    series = settings.series
    category = settings.category
    features = event_features(requests, series)
    training_df = _with_finite_ratio(features.model_rows())
    forest = settings.fit_forest(training_df)
    scored = materialise(_score_rows(training_df, series, forest))
    cutoff = exact_quantile(scored, SCORE, settings.contamination)
    vocabulary = scored.select(category).distinct() if category else None
    detector = Detector(series, features.origin, forest, cutoff, vocabulary)
    return Detection(
        detector, training_df, anomalies.apply_cutoff(scored, cutoff), features.longest
    )


def _with_finite_ratio(df: DataFrame) -> DataFrame:
    """Fill missing requests-per-user values with 0. The ratio is undefined for buckets with only anonymous requests."""
    return (
        df.fillna({REQUESTS_PER_USER: 0.0}) if REQUESTS_PER_USER in df.columns else df
    )


def _score_rows(
    df: DataFrame, series: SeriesSpec, forest: IsolationForest
) -> DataFrame:
    return df.select(*series.keys, *series.measures, forest.score().alias(SCORE))
