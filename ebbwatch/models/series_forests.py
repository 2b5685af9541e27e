"""Per-series isolation forests, which score each series against its own history only."""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.columns import double_array
from ebbwatch.models.isolation_forest import ForestSettings, finite_matrix
from ebbwatch.models.isolation_trees import grow_trees
from ebbwatch.models.short_series import RandomBuffer, score_series_batch
from ebbwatch.operators.anomalies import FLAG, SCORE, flag_below
from ebbwatch.operators.event_features import EventFeatures, SeriesSpec
from ebbwatch.operators.ordering import OrderedGroups, get_group_limit
from ebbwatch.operators.quantiles import with_group_quantile
from ebbwatch.session import cpu_bound_partition_count
from ebbwatch.sources.scratch import materialise

SERIES_FOREST = ForestSettings(trees=80, feature_share=0.75)
SERIES_CONTAMINATION = 0.005
# Target batch size for short series, counted in rows across all of their trees.
_TREE_ROWS_PER_BATCH = 2**16


def score_each_series(
    features: EventFeatures,
    settings: ForestSettings = SERIES_FOREST,
    contamination: float = SERIES_CONTAMINATION,
) -> DataFrame:
    """Return the keys and measures of rows after warm-up, with ``score``, a per-series ``cutoff`` and ``flag``.

    A typical series is fitted and scored in one task, and short ones are batched. A very long series is split
    into blocks. Each block also gets a copy of the few rows that the trees sample, grows the same forest from
    them, and scores its own rows.
    """
    spec = features.spec
    series = OrderedGroups.of(
        spec.drop_warmup(features.lagged),
        spec.dimensions,
        [spec.bucket],
        features.longest,
    )
    repartitioned = replace(
        series,
        small=series.small.repartition(
            cpu_bound_partition_count(series.small.sparkSession), *spec.dimensions
        ),
    )
    numbered = repartitioned.with_position("position").with_totals(
        {"length": F.count("*")}
    )
    small_df = _score_whole_series(numbered.small, spec, settings)
    large_df = None
    if numbered.large is not None:
        large_df = materialise(
            _score_blocks(
                _split_into_blocks(numbered.large, spec, settings), spec, settings
            )
        )
    scored_df = with_group_quantile(
        replace(series, small=small_df, large=large_df), SCORE, contamination, "cutoff"
    )
    return scored_df.withColumn(FLAG, flag_below(F.col(SCORE), F.col("cutoff")))


def _sample_positions(length: int, settings: ForestSettings) -> np.ndarray:
    """Return the 1-based positions that each tree samples from a series of the given length."""
    if length <= settings.sample_rows:
        return np.tile(np.arange(1, length + 1), (settings.trees, 1))
    rng = np.random.default_rng([settings.seed, length])
    return 1 + np.stack(
        [
            rng.choice(length, settings.sample_rows, replace=False)
            for _ in range(settings.trees)
        ]
    )


def _split_into_blocks(
    df: DataFrame, spec: SeriesSpec, settings: ForestSettings
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def get_sampled_positions(lengths: pa.Array) -> pa.Array:
        positions = [
            np.unique(_sample_positions(length, settings))
            for length in lengths.to_pylist()
        ]
        return pa.array(positions, pa.list_(pa.int64()))

    block_size = get_group_limit(df.sparkSession)
    lengths_df = df.select(*spec.dimensions, "length").distinct()
    sampled_df = lengths_df.select(
        *spec.dimensions,
        F.explode(get_sampled_positions("length")).alias("position"),
        F.lit(True).alias("drawn"),
    )
    block_id_sql = f"(position - 1) DIV {block_size}"
    blocks = F.expr(
        f"explode(IF(drawn, sequence(0, (length - 1) DIV {block_size}), array({block_id_sql})))"
    )
    replicated_df = df.join(
        sampled_df, [*spec.dimensions, "position"], "left"
    ).withColumn("block", blocks)
    return replicated_df.withColumn("own", F.expr(f"block = {block_id_sql}"))


def _allowed_columns(
    n_features: int, settings: ForestSettings
) -> tuple[np.ndarray, np.random.Generator]:
    """Return each tree's feature mask, and the random generator in the state that every series starts from."""
    rng = np.random.default_rng(settings.seed)
    return (
        rng.random((settings.trees, n_features)).argsort(axis=1)
        < settings.features_per_tree(n_features),
        rng,
    )


def _rebatch_by_series(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches of sorted rows so that no series is split across batches."""
    pending = []
    for batch in batches:
        series_ends = 1 + np.flatnonzero(
            batch["position"].to_numpy() == batch["length"].to_numpy()
        )
        if len(series_ends):
            yield pa.Table.from_batches([*pending, batch[: series_ends[-1]]])
            pending, batch = [], batch[series_ends[-1] :]
        pending.append(batch)


def _score_whole_series(
    df: DataFrame, spec: SeriesSpec, settings: ForestSettings
) -> DataFrame:
    n_features = len(spec.catalog.names())
    keep_cols = [*spec.keys, *spec.measures]

    def fit_and_score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_mask, rng = _allowed_columns(n_features, settings)
        rng_buffer = RandomBuffer(rng)
        for table in _rebatch_by_series(batches):
            values = finite_matrix(table["values"], n_features)
            scores = np.empty(len(table))
            position = table["position"].to_numpy()
            length = table["length"].to_numpy()
            for start in np.flatnonzero(
                (position == 1) & (length > settings.sample_rows)
            ):
                idx = slice(start, start + length[start])
                samples = _sample_positions(int(length[start]), settings) - 1
                scores[idx] = grow_trees(
                    values[idx], samples, *_allowed_columns(n_features, settings)
                ).scores(values[idx])
            short_idx = np.flatnonzero(length <= settings.sample_rows)
            batch_ids = (
                (np.arange(len(short_idx)) + 1 - position[short_idx])
                * settings.trees
                // _TREE_ROWS_PER_BATCH
            )
            for idx in (
                short_idx[batch_ids == batch_id] for batch_id in np.unique(batch_ids)
            ):
                scores[idx] = score_series_batch(
                    values[idx],
                    length[idx][position[idx] == 1],
                    feature_mask,
                    rng_buffer,
                )
            yield from table.select(keep_cols).append_column(
                SCORE, pa.array(scores)
            ).to_batches()

    schema = df.select(*keep_cols, F.lit(0.0).alias(SCORE)).schema.toNullable()
    return _select_model_inputs(df.sortWithinPartitions(*spec.keys), spec).mapInArrow(
        fit_and_score, schema
    )


def _score_blocks(
    df: DataFrame, spec: SeriesSpec, settings: ForestSettings
) -> DataFrame:
    n_features = len(spec.catalog.names())
    keep_cols = [*spec.keys, *spec.measures]

    def fit_and_score(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        values = finite_matrix(group["values"], n_features)
        in_block = group["own"].to_numpy()
        samples = (
            group["position"]
            .to_numpy()
            .searchsorted(_sample_positions(group["length"][0].as_py(), settings))
        )
        scores = grow_trees(
            values, samples, *_allowed_columns(n_features, settings)
        ).scores(values[in_block])
        return (
            group.select(keep_cols)
            .filter(in_block)
            .append_column(SCORE, pa.array(scores))
        )

    schema = df.select(*keep_cols, F.lit(0.0).alias(SCORE)).schema.toNullable()
    return (
        _select_model_inputs(df, spec, "block", "own")
        .groupBy(*spec.dimensions, "block")
        .applyInArrow(fit_and_score, schema)
    )


def _select_model_inputs(
    df: DataFrame, spec: SeriesSpec, *extra_cols: str
) -> DataFrame:
    values = double_array(spec.catalog.names()).alias("values")
    features_df = spec.lag_features.with_derived(df)
    return features_df.select(
        *spec.keys, *spec.measures, *extra_cols, "position", "length", values
    )
