"""Account snapshot queries: data quality, labels, features and churn patterns."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import (
    histories,
    labels,
    panel_reports,
    profiles,
    repairs,
    sketches,
    survival,
)
from ebbwatch.operators import panel_features as features
from ebbwatch.operators.account_profiles import PROFILE_CATALOG, SHARES
from ebbwatch.operators.cleaning import parse_panel, cast_panel_columns
from ebbwatch.operators.features import DIFFERENCE, RECENCY, pack_columns
from ebbwatch.plans import panel as jobs
from ebbwatch.queries.inputs import account_months, load_labelled_panel
from ebbwatch.schemas import ACCOUNT, ACTIVITY_DATES, CATEGORIES, DATE, EQUITY, MEASURES
from ebbwatch.sources.scratch import materialise, create_scratch_folder


def parse_panel_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty snapshots, parse dates and normalise missing numeric values to null."""
    return parse_panel(account_months(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and invalid values in each snapshot column."""
    return profiles.missing_value_profile(account_months(spark, data_dir))


def future_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deposit, position and login dates later than their snapshot date, per month."""
    return profiles.future_date_audit(
        cast_panel_columns(account_months(spark, data_dir))
    )


def repaired_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots with future dates and missing values imputed from each account's own history."""
    return repairs.repair_snapshots(cast_panel_columns(account_months(spark, data_dir)))


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct snapshot dates per account."""
    return histories.compute_period_coverage(
        cast_panel_columns(account_months(spark, data_dir))
    )


def partial_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and equity values of accounts missing from at least one snapshot date."""
    panel = cast_panel_columns(
        histories.select_leading_columns(account_months(spark, data_dir), DATE)
    )
    return histories.get_partial_history_rows(panel)


def gapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that preparation excludes for an invalid history, with the reason for each."""
    return histories.find_gapped_accounts(
        cast_panel_columns(account_months(spark, data_dir))
    )


def gap_free_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed snapshots excluding gapped accounts, before labelling or dropping dormant rows."""
    return histories.exclude_accounts(
        parse_panel_dates(spark, data_dir), gapped_accounts(spark, data_dir)
    )


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-free panel, labelled with next month's churn."""
    return jobs.build_panel(
        account_months(spark, data_dir), create_scratch_folder(spark)
    )


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and accounts removed by each preparation step."""
    return labels.compute_preparation_funnel(account_months(spark, data_dir))


def churn_labels_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build churn labels for one-, two- and three-month horizons, including the dormant class."""
    return labels.build_labels_by_horizon(account_months(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of the labelled panel."""
    return panel_reports.label_distribution(load_labelled_panel(spark, data_dir, DATE))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent month of the labelled panel."""
    return panel_reports.get_latest_snapshot(prepare_panel(spark, data_dir))


def account_history(
    spark: SparkSession, data_dir: str, account: str | None = None
) -> DataFrame:
    """Return an account's dates, equity values and labels, defaulting to the account that churned most often."""
    if account is None:
        account = panel_reports.find_most_churned_account(
            load_labelled_panel(spark, data_dir, DATE)
        )
    return labels.get_account_history(account_months(spark, data_dir), account)


def low_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows where an account reactivated after being below the equity threshold."""
    return labels.find_reactivated_rows(account_months(spark, data_dir))


def panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 84 lags, 28 moving averages and two recencies to the labelled panel; pack measures and lags as arrays."""
    features_df = jobs.build_panel_features(
        account_months(spark, data_dir), create_scratch_folder(spark)
    )
    return features.PanelSpec().pack(features_df)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model inputs for currently funded accounts that have no label yet."""
    spec = features.PanelSpec(activity_dates=())
    features_df = features.build_scoring_features(account_months(spark, data_dir), spec)
    return spec.pack(features_df.select(ACCOUNT, DATE, *spec.catalog.names()))


def panel_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the churn rate over time and the latest month's holdings and countries."""
    folder = create_scratch_folder(spark)
    jobs.build_panel(account_months(spark, data_dir), folder)
    return jobs.explore_panel(spark, folder, folder)


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null count, distinct count and mode of each categorical column."""
    return profiles.categorical_profile(_category_counts(spark, data_dir), CATEGORIES)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each categorical column."""
    return profiles.category_shares(materialise(_category_counts(spark, data_dir)))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labelled row count, churn count and churn rate per month."""
    return panel_reports.churn_rate(load_labelled_panel(spark, data_dir, DATE))


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly churn rate for each country, channel and first instrument."""
    return panel_reports.churn_rate_by_segment(
        load_labelled_panel(spark, data_dir, CATEGORIES[-1])
    )


def churn_rate_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by days since the last login and the last opened position."""
    spec = features.PanelSpec()
    recency_df = spec.with_recencies(
        load_labelled_panel(spark, data_dir, ACTIVITY_DATES[-1])
    )
    return panel_reports.churn_rate_by_recency(recency_df, spec.catalog.names(RECENCY))


def holdings_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly equity per instrument and the amount held by accounts about to churn."""
    return panel_reports.holdings_trend(load_labelled_panel(spark, data_dir, EQUITY))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of each measure's non-zero values."""
    return sketches.estimate_measure_quantiles(
        load_labelled_panel(spark, data_dir, MEASURES[-1]), DATE, MEASURES
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the latest month's accounts into five segments by instrument mix."""
    return jobs.segment_accounts(
        load_labelled_panel(spark, data_dir, EQUITY), create_scratch_folder(spark)
    )


def account_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labelled account-month with an isolation forest on its measures."""
    scored_df = jobs.find_account_outliers(
        load_labelled_panel(spark, data_dir, MEASURES[-1])
    )
    return scored_df.drop("cutoff").withColumnsRenamed(
        {"score": "anomaly_score", "flag": "anomaly_flag"}
    )


def _category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.category_counts(
        load_labelled_panel(spark, data_dir, CATEGORIES[-1]), CATEGORIES
    )


def account_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the instrument mix, lagged differences and historical category churn rates for each labelled row."""
    features_df = jobs.build_profile_features(
        account_months(spark, data_dir), create_scratch_folder(spark)
    )
    return pack_columns(
        features_df,
        {"instrument_mix": SHARES, "differences": PROFILE_CATALOG.names(DIFFERENCE)},
    )


def churn_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves: the probability that an account stays funded, or dormant, beyond N months."""
    return survival.estimate_survival(
        survival.build_spells(account_months(spark, data_dir))
    )
