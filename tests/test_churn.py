from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from ebbwatch.operators.labels import prepare_panel
from ebbwatch.operators.panel_features import panel_features
from ebbwatch.plans.panel import segment_accounts
from ebbwatch.queries import panel
from ebbwatch.schemas import HOLDINGS
from ebbwatch.sources.stored import TableFolder
from tests.builders import make_learnable_panel, make_snapshot, make_snapshots_df
from tests.support import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return make_snapshots_df(spark, make_learnable_panel())


def test_segments_are_a_converged_k_means_solution(spark):
    input_dir = data_dir("sf0.01")
    segments_df = panel.account_segments(spark, input_dir)
    latest_df = panel.latest_snapshot(spark, input_dir)
    pdf = segments_df.join(latest_df, ["account_id", "row_no"]).toPandas()
    holdings = pdf[list(HOLDINGS)].fillna(0).clip(lower=0)
    points = holdings.div(holdings.sum(axis=1), axis=0).fillna(0)
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - points.groupby(pdf.segment).mean().to_numpy(),
        axis=2,
    )
    assert distances.shape[1] == 5
    assert pdf.distance.to_numpy() == pytest.approx(distances.min(axis=1), abs=1e-6)
    assert (pdf.distance**2).sum() <= 0.6 * points.var(ddof=0).sum() * len(points)
    assert (pdf.segment_rows == pdf.groupby("segment").segment.transform("size")).all()


@pytest.mark.parametrize("distinct", [0, 2, 5, 6])
def test_segment_count_equals_distinct_allocations_up_to_k(spark, tmp_path, distinct):
    account_counts = zip(HOLDINGS[:distinct], [50, 1, 1, 1, 1, 1])
    account_holdings = [
        (f"{holding}-{i}", holding)
        for holding, count in account_counts
        for i in range(count)
    ]
    rows = [
        make_snapshot(account, month, 50, **{holding: 9.0})
        for account, holding in account_holdings
        for month in (1, 2)
    ]
    segments_df = segment_accounts(
        prepare_panel(make_snapshots_df(spark, rows)), str(tmp_path)
    )
    assert segments_df.select("segment").distinct().count() == min(distinct, 5)
    assert TableFolder(spark, str(tmp_path)).read("segment_means").count() == min(
        distinct, 5
    )
