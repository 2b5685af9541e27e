"""A single isolation forest fitted on a whole table.

Spark samples rows for each tree by hashing the row keys, so the forest is independent of the order and
partitioning of its input. The trees are grown in separate tasks. The fitted forest has fewer than
``2 * trees * sample_rows`` nodes regardless of table size, and is shipped to the executors for scoring.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ebbwatch.functions.columns import double_array
from ebbwatch.models.arrays import as_lists, as_matrix, model_udf
from ebbwatch.models.isolation_trees import LEAF, Nodes, grow_trees
from ebbwatch.operators.encoding import indicator_prefix
from ebbwatch.sources.stored import StoredTable

NODE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int32(),
        "node_id": pa.int32(),
        "depth": pa.int32(),
        "n_rows": pa.int32(),
        "feature": pa.string(),
        "split_value": pa.float64(),
        "left_id": pa.int32(),
        "right_id": pa.int32(),
    }
)


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters. Each tree uses up to ``sample_rows`` rows and a random ``feature_share`` of the features."""

    trees: int = 100
    sample_rows: int = 256
    feature_share: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_rows < 1 or not 0 < self.feature_share <= 1:
            raise ValueError(
                f"a forest needs trees, rows and a share of the features: {self}"
            )

    def features_per_tree(self, n_features: int) -> int:
        """Return the number of features, out of ``n_features``, that each tree may split on."""
        return max(1, int(self.feature_share * n_features))


@dataclass(frozen=True)
class IsolationForest:
    """A forest fitted on numeric ``features`` and an optional one-hot encoded ``category``.

    The indicators are never materialised as DataFrame columns, so the category can have any cardinality.
    """

    features: Sequence[str]
    category: str | None
    nodes: pa.Table

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        settings: ForestSettings = ForestSettings(),
        category: str | None = None,
    ) -> "IsolationForest":
        """Fit a forest on ``df``, which is scanned twice. ``keys`` must uniquely identify each row."""
        n_indicators = F.count_distinct(category) if category else F.lit(0)
        n_rows, n_features = df.agg(F.count("*"), n_indicators + len(features)).first()
        if n_rows == 0:
            return cls(list(features), category, NODE_SCHEMA.empty_table())

        def grow_tree(candidates: pa.Table) -> pa.Table:
            sample = candidates.sort_by("draw").slice(0, settings.sample_rows)
            return _grow_tree(sample, features, category, n_features, settings)

        candidates_df = _sample_candidates(df, keys, n_rows, settings).select(
            "tree_id",
            "draw",
            double_array(features).alias("values"),
            _category_label(category).alias("label"),
        )
        nodes_df = candidates_df.groupBy("tree_id").applyInArrow(
            grow_tree, from_arrow_schema(NODE_SCHEMA)
        )
        return cls(list(features), category, _in_order(nodes_df))

    @classmethod
    def load(cls, table: StoredTable) -> "IsolationForest":
        """Load a forest written by :meth:`save`."""
        properties = table.properties()
        return cls(
            properties["features"], properties["category"], _in_order(table.read())
        )

    def save(
        self, table: StoredTable, properties: Mapping[str, Any] | None = None
    ) -> None:
        """Save the nodes along with the feature order and any additional ``properties``."""
        model_properties = {"features": list(self.features), "category": self.category}
        table.replace(
            self.node_table(table.spark).coalesce(1),
            {**(properties or {}), **model_properties},
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. Values at or below ``split_value`` go left; leaves have no feature or children."""
        return spark.createDataFrame(self.nodes)

    def score(self) -> Column:
        """Return the anomaly score in [-1, 0); lower is more anomalous. An unseen category sets no indicator.

        Only the features used in a split are computed and passed to Python.
        """
        if self.nodes.num_rows == 0:
            return F.lit(None).cast("double")
        nodes, features, labels = self._compile()

        @model_udf("double")
        def isolation_score(values: pa.Array, label: pa.Array) -> pa.Array:
            return pa.array(
                nodes.scores(_encode_features(values, len(features), label, labels))
            )

        return isolation_score(double_array(features), _category_label(self.category))

    def explain(
        self, df: DataFrame, keep_cols: Sequence[str], top_n: int = 3
    ) -> DataFrame:
        """Return each row's ``top_n`` contributing features, ranked by how much they shorten its path length.

        The result has one row per input row and ``rank``, and includes ``keep_cols``. The category's indicators
        are aggregated under its name, with a null ``feature_value``.
        """
        nodes, features, labels = self._compile()
        names = [*features, self.category] if labels else features

        @model_udf("array<double>")
        def levels_saved(values: pa.Array, label: pa.Array) -> pa.Array:
            return as_lists(
                nodes.credits(_encode_features(values, len(features), label, labels))[
                    :, : len(names)
                ]
            )

        values = double_array(features)
        contributions_df = df.select(
            *keep_cols,
            values.alias("values"),
            levels_saved(values, _category_label(self.category)).alias("saved"),
        )
        entries = F.arrays_zip(
            F.transform("saved", F.negate), F.lit(names).cast("array<string>"), "values"
        )
        top_features_df = contributions_df.select(
            *keep_cols, F.posexplode(F.slice(F.sort_array(entries), 1, top_n))
        )
        feature_exprs = [
            "col.`1` AS feature",
            "col.values AS feature_value",
            "-col.`0` AS levels_saved",
        ]
        return top_features_df.selectExpr(*keep_cols, "pos + 1 AS rank", *feature_exprs)

    def _compile(self) -> tuple[Nodes, list[str], list[str]]:
        """Return the node arrays, the split features and the category values, whose codes form an extra column."""
        table = self.nodes
        used = set(pc.unique(table["feature"]).drop_null().to_pylist())
        features = sorted(used.intersection(self.features))
        indicators = sorted(used.difference(self.features))
        n_features = len(features)
        column = pc.index_in(
            table["feature"], value_set=pa.array([*features, *indicators], pa.string())
        )
        column = column.fill_null(0).to_numpy().astype(np.intp)
        category_code = column - n_features
        node_id = table["node_id"].to_numpy()
        nodes = Nodes(
            depth=table["depth"].to_numpy(),
            size=table["n_rows"].to_numpy(),
            column=np.minimum(column, n_features),
            threshold=np.where(
                category_code < 0, table["split_value"].to_numpy(), category_code - 0.5
            ),
            left=np.arange(table.num_rows)
            - node_id
            + pc.coalesce(table["left_id"], table["node_id"]).to_numpy(),
            ceiling=(
                np.where(category_code < 0, np.inf, category_code + 0.5)
                if indicators
                else None
            ),
        )
        return (
            nodes,
            features,
            [name.removeprefix(indicator_prefix(self.category)) for name in indicators],
        )


def finite_matrix(
    feature_arrays: pa.Array | pa.ChunkedArray, n_features: int
) -> np.ndarray:
    """Convert feature arrays to a matrix, rejecting non-finite values because splits can't handle them."""
    matrix = as_matrix(feature_arrays, n_features)
    if not np.isfinite(matrix).all():
        raise ValueError(
            "an isolation forest needs finite features: drop or fill the missing values first"
        )
    return matrix


def _category_label(category: str | None) -> Column:
    return (F.col(category) if category else F.lit(None)).cast("string")


def _encode_features(
    values: pa.Array, n_features: int, label: pa.Array, known_labels: Sequence[str]
) -> np.ndarray:
    """Return the feature matrix with each label's index in ``known_labels`` appended, or -1 if it is unknown."""
    codes = (
        pc.index_in(label, value_set=pa.array(known_labels, label.type))
        .fill_null(-1)
        .to_numpy()
    )
    return np.column_stack([finite_matrix(values, n_features), codes])


def _sample_candidates(
    df: DataFrame, keys: Sequence[str], n_rows: int, settings: ForestSettings
) -> DataFrame:
    """Oversample candidate rows for each tree, with a random ``draw`` to rank them by.

    Each (row, tree) pair is sampled independently with the same probability. One hash per row gives the first
    tree that samples it. For nearly all rows that index is past the last tree; only the rest are hashed per tree.
    """
    fraction = (
        settings.sample_rows + 10 * math.sqrt(settings.sample_rows) + 30
    ) / n_rows

    def hash_to_uniform(salt: str, *cols: str) -> Column:
        return (
            F.xxhash64(F.lit(settings.seed), F.lit(salt), "_row_hash", *cols) / 2.0**64
            + 0.5
        )

    first_tree = (
        F.floor(F.log(hash_to_uniform("first")) / math.log1p(-fraction))
        if fraction < 1
        else F.lit(0)
    )
    return (
        df.withColumn("_row_hash", F.xxhash64(*keys))
        .withColumn("_first_tree", first_tree)
        .where(F.col("_first_tree") < settings.trees)
        .withColumn(
            "tree_id",
            F.expr(f"explode(sequence(INT(_first_tree), {settings.trees - 1}))"),
        )
        .where(
            (F.col("tree_id") == F.col("_first_tree"))
            | (hash_to_uniform("offer", "tree_id") <= fraction)
        )
        .withColumn("draw", hash_to_uniform("rank", "tree_id"))
    )


def _grow_tree(
    sample: pa.Table,
    features: Sequence[str],
    category: str | None,
    n_features: int,
    settings: ForestSettings,
) -> pa.Table:
    tree_id = sample["tree_id"][0].as_py()
    rng = np.random.default_rng([settings.seed, tree_id])
    # Indicators for values missing from the sample are constant, but still count in feature subsampling.
    labels = pc.unique(sample["label"].drop_null())
    codes = pc.index_in(sample["label"], value_set=labels).fill_null(-1).to_numpy()
    values = np.hstack(
        [
            finite_matrix(sample["values"], len(features)),
            codes[:, None] == np.arange(len(labels)),
        ]
    )
    names = pa.array(
        [
            *features,
            *(indicator_prefix(category) + label for label in labels.to_pylist()),
        ]
    )
    feature_mask = rng.choice(
        n_features, len(names), replace=False
    ) < settings.features_per_tree(n_features)

    nodes = grow_trees(values, np.arange(len(values))[None], feature_mask[None], rng)
    is_leaf = nodes.column == LEAF
    columns = [
        np.full(len(is_leaf), tree_id),
        np.arange(len(is_leaf)),
        nodes.depth,
        nodes.size,
        names.take(pa.array(nodes.column, mask=is_leaf)),
        *(
            pa.array(arr, mask=is_leaf)
            for arr in (nodes.threshold, nodes.left, nodes.left + 1)
        ),
    ]
    return pa.table(columns, names=NODE_SCHEMA.names).cast(NODE_SCHEMA)


def _in_order(nodes_df: DataFrame) -> pa.Table:
    return (
        nodes_df.toArrow()
        .sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
        .combine_chunks()
    )
