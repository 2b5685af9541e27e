"""Survival analysis of how long accounts remain funded or dormant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.times import month_index
from ebbwatch.operators.cleaning import cast_panel_columns
from ebbwatch.operators.histories import select_leading_columns, get_sort_columns
from ebbwatch.operators.labels import ChurnRule
from ebbwatch.operators.ordering import top_n_per_group
from ebbwatch.schemas import ACCOUNT, DATE
from ebbwatch.sources.scratch import materialise

_FIRST_DEPOSIT = "ftd_date"


def build_spells(raw: DataFrame, rule: ChurnRule = ChurnRule()) -> DataFrame:
    """Return one row per spell: an account's consecutive ``months`` in one ``state``, funded or dormant.

    Each month takes the state of its latest snapshot. Left-censored spells are dropped: a start is observed only
    if the previous month has the other state, or the first deposit falls in the spell's first month. A spell has
    ``ended`` if the next month has the other state.
    """
    panel = cast_panel_columns(select_leading_columns(raw, _FIRST_DEPOSIT)).dropna(
        subset=[ACCOUNT, DATE]
    )
    latest_first = [F.desc(name) for name in get_sort_columns(panel)]
    monthly = top_n_per_group(
        panel.withColumn("month", month_index(DATE)),
        [ACCOUNT, "month"],
        latest_first,
        1,
    )
    state = (
        F.when(rule.is_funded(), "funded")
        .when(~rule.is_funded(), "dormant")
        .alias("state")
    )
    is_first_deposit_month = (month_index(_FIRST_DEPOSIT) == F.col("month")).alias(
        "deposited"
    )
    states = monthly.select(ACCOUNT, "month", state, is_first_deposit_month).dropna(
        subset="state"
    )

    # A standard window is safe here: with one row per month, every account's history fits in a single task.
    account_window = Window.partitionBy(ACCOUNT).orderBy("month")

    def is_transition(offset: int) -> Column:
        is_adjacent = (
            F.lead("month", offset).over(account_window) == F.col("month") + offset
        )
        return F.coalesce(
            is_adjacent
            & (F.lead("state", offset).over(account_window) != F.col("state")),
            F.lit(False),
        )

    spell_id = F.col("month") - F.row_number().over(
        Window.partitionBy(ACCOUNT, "state").orderBy("month")
    )
    flagged = states.withColumns(
        {
            "run": spell_id,
            "began": is_transition(-1) | F.col("deposited"),
            "ended": is_transition(1),
        }
    )
    spells = flagged.groupBy(ACCOUNT, "state", "run").agg(
        F.count("*").cast("int").alias("months"),
        F.min_by("began", "month").alias("began"),
        F.bool_or("ended").alias("ended"),
    )
    return spells.where("began").drop("run", "began")


def estimate_survival(spells: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival probability per state and duration from :func:`build_spells` output."""
    outcome_counts = F.count_if("ended").alias("n_ended"), F.count_if(
        ~F.col("ended")
    ).alias("n_censored")
    durations = materialise(spells.groupBy("state", "months").agg(*outcome_counts))
    all_durations = durations.groupBy("state").agg(
        F.explode(F.sequence(F.lit(1), F.max("months"))).alias("months")
    )
    event_table = all_durations.join(durations, ["state", "months"], "left").fillna(0)
    state_window = Window.partitionBy("state")
    at_risk = F.sum(F.col("n_ended") + F.col("n_censored")).over(
        state_window.orderBy(F.desc("months"))
    )
    survival = F.product(1 - F.col("n_ended") / F.col("at_risk")).over(
        state_window.orderBy("months")
    )
    risk_table = event_table.select(
        "state", "months", at_risk.alias("at_risk"), "n_ended", "n_censored"
    )
    return risk_table.withColumn("survival", survival)
