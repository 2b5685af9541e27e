"""Jobs that prepare and explore the account panel."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.columns import with_expressions
from ebbwatch.models.isolation_forest import ForestSettings, IsolationForest
from ebbwatch.models.segments import SEGMENT, Segments
from ebbwatch.operators import panel_reports, profiles
from ebbwatch.operators.account_profiles import (
    PROFILE_CATALOG,
    profile_features,
    with_instrument_mix,
)
from ebbwatch.operators.anomalies import SCORE, flag_anomalies
from ebbwatch.operators.cleaning import drop_empty_rows, cast_panel_columns
from ebbwatch.operators.histories import find_gapped_accounts
from ebbwatch.operators.labels import ChurnRule, prepare_panel
from ebbwatch.operators.ordering import with_global_row_number, top_n_per_group
from ebbwatch.operators.panel_features import PanelSpec, panel_features
from ebbwatch.plans.ingest import load_snapshot_files
from ebbwatch.schemas import (
    ACCOUNT,
    CATEGORIES,
    DATE,
    EQUITY,
    HOLDINGS,
    MEASURES,
    ROW_NO,
    SNAPSHOT_COLUMNS,
    require_columns,
)
from ebbwatch.sources.csv_files import FILE
from ebbwatch.sources.scratch import materialise, scratch_scope
from ebbwatch.sources.stored import TableFolder

PANEL = "panel"


@dataclass(frozen=True)
class PreparationResult:
    """The stored labelled ``panel``, counts of dropped accounts per gap reason, and row counts per label."""

    panel: DataFrame
    gap_counts: DataFrame
    label_counts: DataFrame


@scratch_scope()
def build_panel(
    raw: DataFrame, output_path: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Validate that the raw snapshots have all required columns, label them, and write them as ``panel``."""
    require_columns(raw, SNAPSHOT_COLUMNS)
    return TableFolder(raw.sparkSession, output_path).write(
        PANEL, prepare_panel(raw, rule)
    )


def prepare_files(
    spark: SparkSession,
    folder: str,
    output_path: str,
    rule: ChurnRule = ChurnRule(),
    date_formats: Sequence[str] = (),
) -> PreparationResult:
    """Build a labelled ``panel``, with ``gap_counts`` and ``label_counts``, from a folder of CSV exports.

    Pass ``date_formats`` if any export uses a date format other than ``yyyy-MM-dd``; see :func:`load_snapshot_files`.
    """
    raw = load_snapshot_files(spark, folder, output_path, date_formats).drop(FILE)
    panel = build_panel(raw, output_path, rule)
    reports = {
        "gap_counts": find_gapped_accounts(cast_panel_columns(raw))
        .groupBy("reason")
        .agg(F.count("*").alias("n_accounts")),
        "label_counts": panel_reports.label_distribution(panel),
    }
    return PreparationResult(
        panel, **TableFolder(spark, output_path).write_all(reports)
    )


@scratch_scope()
def build_panel_features(
    raw: DataFrame,
    output_path: str,
    spec: PanelSpec = PanelSpec(),
    rule: ChurnRule = ChurnRule(),
) -> DataFrame:
    """Write the labelled panel's ``features``, with one column per feature, and their ``catalog``."""
    tables = {
        "features": panel_features(raw, spec, rule),
        "catalog": spec.catalog.to_frame(raw.sparkSession),
    }
    return TableFolder(raw.sparkSession, output_path).write_all(tables)["features"]


@scratch_scope()
def build_profile_features(
    raw: DataFrame, output_path: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Write the instrument mix, differences and encoded categories as ``features``, and their ``catalog``."""
    tables = {
        "features": profile_features(raw, rule),
        "catalog": PROFILE_CATALOG.to_frame(raw.sparkSession),
    }
    return TableFolder(raw.sparkSession, output_path).write_all(tables)["features"]


@scratch_scope()
def explore_panel(
    spark: SparkSession, prepared_path: str, output_path: str
) -> DataFrame:
    """Profile the panel written by :func:`build_panel`, then write and return the ``overview``.

    The overview contains the churn rate by date and, for the latest date, the total and mean holdings and the top
    countries. Also writes ``categorical_profile``, ``category_shares``, ``panel_preview`` and
    ``snapshot_preview``.
    """
    panel = drop_empty_rows(TableFolder(spark, prepared_path).read(PANEL))
    snapshot = panel_reports.get_latest_snapshot(panel)
    counts = materialise(profiles.category_counts(panel, CATEGORIES))
    tables = {
        "overview": _build_overview(panel, snapshot),
        "categorical_profile": profiles.categorical_profile(counts, CATEGORIES),
        "category_shares": profiles.category_shares(counts),
        "panel_preview": profiles.preview(panel, [ACCOUNT, ROW_NO]),
        "snapshot_preview": profiles.preview(snapshot, [ACCOUNT, ROW_NO]),
    }
    return TableFolder(spark, output_path).write_all(tables)["overview"]


def segment_accounts(
    panel: DataFrame, output_path: str, n_segments: int = 5
) -> DataFrame:
    """Cluster the labelled panel's latest snapshot by instrument mix, and write ``segment_means``."""
    holdings = materialise(panel.select(ACCOUNT, ROW_NO, DATE, *HOLDINGS))
    instrument_mix = with_instrument_mix(panel_reports.get_latest_snapshot(holdings))
    model = Segments.fit(instrument_mix, n_segments)
    TableFolder(panel.sparkSession, output_path).write(
        "segment_means", model.to_frame(panel.sparkSession)
    )
    assignments = model.assign(instrument_mix)
    sizes = assignments.groupBy(SEGMENT).agg(F.count("*").alias("segment_rows"))
    # Safe to broadcast: ``sizes`` has at most ``n_segments`` rows.
    return assignments.join(F.broadcast(sizes), SEGMENT).select(
        ACCOUNT, ROW_NO, SEGMENT, "segment_rows", "distance"
    )


def find_account_outliers(
    panel: DataFrame,
    settings: ForestSettings = ForestSettings(),
    contamination: float = 0.003,
) -> DataFrame:
    """Score and flag the labelled panel's rows with an isolation forest on the measures, filling nulls with 0."""
    measures = materialise(panel.select(ACCOUNT, ROW_NO, DATE, *MEASURES))
    fill_expressions = {f"{name}_or_0": f"coalesce({name}, 0)" for name in MEASURES}
    features = with_expressions(measures, fill_expressions)
    forest = IsolationForest.fit(
        features, [ACCOUNT, ROW_NO], list(fill_expressions), settings
    )
    scored = features.select(ACCOUNT, ROW_NO, DATE, EQUITY, forest.score().alias(SCORE))
    return flag_anomalies(materialise(scored), contamination)


def _build_overview(panel: DataFrame, snapshot: DataFrame) -> DataFrame:
    def build_section(name: str, df: DataFrame, item: Column, metric: str) -> DataFrame:
        position = F.col("rank").cast("int")
        value = F.col(metric).cast("double")
        return df.select(F.lit(name), position, item, value).toDF(
            "section", "position", "item", "value"
        )

    def build_holdings_section(name: str, metric: str) -> DataFrame:
        return build_section(
            name,
            top_n_per_group(holdings, (), [F.desc(metric), "column"], len(HOLDINGS)),
            F.col("column"),
            metric,
        )

    holdings = panel_reports.summarise_holdings(snapshot)
    date_str = F.col(DATE).cast("date").cast("string")
    sections = [
        build_section(
            "churn_rate",
            with_global_row_number(panel_reports.churn_rate(panel), [DATE]),
            date_str,
            "churn_rate",
        ),
        build_holdings_section("holdings_total", "total_equity"),
        build_holdings_section("holdings_mean", "mean_equity"),
        build_section(
            "top_countries",
            profiles.top_categories(snapshot, "country"),
            F.col("country"),
            "n_rows",
        ),
    ]
    return reduce(DataFrame.union, sections)
