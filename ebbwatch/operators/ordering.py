"""Skew-tolerant row numbers, lags, leads and running sums.

A standard window function processes each group in a single task. :class:`OrderedGroups` uses one window for all
small groups, so chained operations share a single shuffle and sort. Groups with more than
``ebbwatch.maxGroupRows`` rows are range-partitioned and sorted once, then processed in parallel blocks whose
results are combined. Both paths produce the same result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ebbwatch.functions.columns import column_list_sql, quoted
from ebbwatch.operators.joins import prepare_lookup_table
from ebbwatch.sources.scratch import materialise

GROUP_LIMIT_SETTING = "ebbwatch.maxGroupRows"
DEFAULT_GROUP_LIMIT = 50_000
# Only this many of the largest groups are split; any other holds less than 1/10,000 of all rows.
MAX_LARGE_GROUPS = 10_000
# The block size increases as needed to keep the block count within this limit.
MAX_BLOCKS = 200_000

# Helper columns added to large groups after sorting: each row's position in its group and its block ID. All
# later operations order by the position, so they break ties consistently.
_PLACE, _BLOCK = "_place", "_block"

Order = Sequence[str | Column]
Transform = Callable[[DataFrame], DataFrame]


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to process in a single task."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``.

    Spark applies the limit within each partition before the shuffle, so large groups don't cause skew.
    """
    candidates = rows if keys else rows.orderBy(*order).limit(n)
    return candidates.withColumn(
        "rank", F.row_number().over(_partition_window(keys).orderBy(*order))
    ).where(f"rank <= {n}")


def with_global_row_number(
    rows: DataFrame, order: Order, output_col: str = "rank"
) -> DataFrame:
    """Add a global 1-based row number in the given order. Scales to inputs too large for one task."""
    return (
        OrderedGroups.of(materialise(rows), (), order).with_position(output_col).rows()
    )


@dataclass(frozen=True)
class GroupAggregates:
    """Named per-group aggregates. Distinct counts are separate because window functions don't support them."""

    totals: Mapping[str, Column]
    distinct: Mapping[str, Column]

    def aggregates(self) -> list[Column]:
        """Return the aggregates as aliased expressions for ``agg``."""
        distinct_counts = {
            name: F.count_distinct(column) for name, column in self.distinct.items()
        }
        return [
            agg_expr.alias(name)
            for name, agg_expr in {**self.totals, **distinct_counts}.items()
        ]

    def over(self, window: WindowSpec) -> dict[str, Column]:
        """Return the aggregates as window expressions, for use on small groups."""
        distinct_counts = {
            name: F.size(F.collect_set(column).over(window))
            for name, column in self.distinct.items()
        }
        return {
            name: agg_expr.over(window) for name, agg_expr in self.totals.items()
        } | distinct_counts


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` within each group. Null keys form a group too.

    Create with :meth:`of`, chain operations, and call :meth:`rows` for the result. ``large_rows`` is the initial
    row count of the large groups, and ``dense`` indicates that their positions are consecutive from 1.
    """

    keys: Sequence[str]
    order: Order
    small: DataFrame | None
    large: DataFrame | None
    large_rows: int = 0
    dense: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Order,
        longest: int | None = None,
    ) -> "OrderedGroups":
        """Group ``rows``. Passing ``longest``, an upper bound on group size, can avoid a scan to count them."""
        limit = get_group_limit(rows.sparkSession)
        all_small = cls(keys, order, small=rows, large=None)
        if longest is not None and longest <= limit:
            return all_small
        if not keys:
            row_count = rows.count()
            return (
                all_small
                if row_count <= limit
                else cls(keys, order, None, rows, row_count)
            )
        group_sizes = rows.groupBy(F.xxhash64(*keys)).count().where(f"count > {limit}")
        largest = group_sizes.orderBy(F.desc("count")).limit(MAX_LARGE_GROUPS).collect()
        if not largest:
            return all_small
        is_large = F.expr(
            f"xxhash64({column_list_sql(keys)}) IN ({', '.join(str(group[0]) for group in largest)})"
        )
        return cls(
            keys,
            order,
            rows.where(~is_large),
            rows.where(is_large),
            sum(group[1] for group in largest),
        )

    def rows(self) -> DataFrame:
        """Return the union of the small and large groups as one DataFrame."""
        dfs = [
            self.small,
            None if self.large is None else _drop_ordering_columns(self.large),
        ]
        return reduce(DataFrame.unionByName, [df for df in dfs if df is not None])

    def reordered(self, order: Order) -> "OrderedGroups":
        """Return the same groups with a new sort order."""
        return replace(self.transform(_drop_ordering_columns), order=order, dense=False)

    def transform(self, func: Transform) -> "OrderedGroups":
        """Apply a transformation, which must preserve all rows and the grouping and sort columns."""
        return self._each(func, func, self.dense)

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter rows by ``condition``; later operations apply only to the matching rows."""
        return replace(self.transform(lambda rows: rows.where(condition)), dense=False)

    def having(self, group_aggs: GroupAggregates, condition: Column) -> "OrderedGroups":
        """Keep all rows of the groups whose aggregates satisfy ``condition``."""

        def filter_with_window(rows: DataFrame) -> DataFrame:
            agg_columns = group_aggs.over(self._whole_group())
            return rows.withColumns(agg_columns).where(condition).drop(*agg_columns)

        def filter_with_join(rows: DataFrame) -> DataFrame:
            flags = (
                rows.groupBy(*self.keys)
                .agg(*group_aggs.aggregates())
                .select(*self.keys, condition.alias("_keep"))
            )
            return _join_lookup(rows, flags, self.keys).where("_keep").drop("_keep")

        return self._each(filter_with_window, filter_with_join, self.dense)

    def with_totals(self, totals: Mapping[str, Column]) -> "OrderedGroups":
        """Add the named group-level aggregates to every row."""
        group_aggs = GroupAggregates(totals, {})
        return self._each(
            lambda rows: rows.withColumns(group_aggs.over(self._whole_group())),
            lambda rows: _join_lookup(
                rows, rows.groupBy(*self.keys).agg(*group_aggs.aggregates()), self.keys
            ),
            self.dense,
        )

    def with_position(self, output_col: str) -> "OrderedGroups":
        """Add a 1-based ``bigint`` row number within each group."""
        return self._each(
            lambda rows: rows.withColumn(
                output_col, F.row_number().over(self._group_window()).cast("long")
            ),
            lambda rows: self._densely_placed(rows).withColumn(
                output_col, F.col(_PLACE)
            ),
            dense=True,
        )

    def with_running_sums(self, sums: Mapping[str, str]) -> "OrderedGroups":
        """Add an inclusive running sum per group for each ``name: column``. The columns must be non-null."""
        return self._each(
            lambda rows: rows.withColumns(_running_sums(sums, self._group_window())),
            lambda rows: self._running_in_blocks(self._densely_placed(rows), sums),
            dense=True,
        )

    def with_neighbours(
        self, offset_specs: Mapping[str, tuple[str, int]]
    ) -> "OrderedGroups":
        """Add a lead or lag column for each ``name: (column, offset)``.

        Positive offsets lead and negative offsets lag. The value is null if the offset falls outside the group.
        """
        offsets = [0, *(offset for _, offset in offset_specs.values())]

        def add_offsets_by_block(rows: DataFrame) -> DataFrame:
            # Replicate rows near a block boundary into every block that needs them for a lag or lead.
            blocks = F.explode(
                F.sequence(self._block(-max(offsets)), self._block(-min(offsets)))
            )
            replicated = self._densely_placed(rows).withColumn(_BLOCK, blocks)
            partitioned = replicated.repartition(
                self._large_tasks(), *self.keys, _BLOCK
            )
            return _with_offset_columns(
                partitioned, self._block_window(), offset_specs
            ).where(F.col(_BLOCK) == self._block())

        return self._each(
            lambda rows: _with_offset_columns(rows, self._group_window(), offset_specs),
            add_offsets_by_block,
            dense=True,
        )

    def _each(
        self, small_func: Transform, large_func: Transform, dense: bool
    ) -> "OrderedGroups":
        small = None if self.small is None else small_func(self.small)
        return replace(
            self,
            small=small,
            large=None if self.large is None else large_func(self.large),
            dense=dense,
        )

    def _group_window(self) -> WindowSpec:
        return _partition_window(self.keys).orderBy(*self.order)

    def _whole_group(self) -> WindowSpec:
        """Return an unbounded window over the group, ordered only so that it shares a sort with the other windows."""
        return self._group_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def _block_rows(self) -> int:
        """Return the block size, normally well below the group limit because a task may receive several blocks."""
        return max(
            get_group_limit(self.large.sparkSession) // 5,
            math.ceil(self.large_rows / MAX_BLOCKS),
        )

    def _large_tasks(self) -> int:
        shuffle_partitions = int(
            self.large.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return min(shuffle_partitions, math.ceil(self.large_rows / self._block_rows()))

    def _block(self, offset: int = 0) -> Column:
        """Return the block ID for the row's position plus ``offset``."""
        return F.expr(f"greatest({_PLACE} + {offset}, 0) DIV {self._block_rows()}")

    def _block_window(self) -> WindowSpec:
        return _partition_window([*self.keys, _BLOCK]).orderBy(_PLACE)

    def _densely_placed(self, rows: DataFrame) -> DataFrame:
        if self.dense:
            return rows
        if _PLACE in rows.columns:
            numbered = self._running_in_blocks(rows, {"_number": F.lit(1)})
        else:
            numbered = self._sorted_and_numbered(rows)
        return (
            numbered.withColumn(_PLACE, F.col("_number"))
            .withColumn(_BLOCK, self._block())
            .drop("_number")
        )

    def _sorted_and_numbered(self, rows: DataFrame) -> DataFrame:
        """Range-partition and sort the rows, then add ``_number``, the row number within each group."""
        # Distribute tied rows by source partition ID, which is stable across task retries.
        order = [*self.keys, *self.order, "_range"]
        range_keys = [*self.keys, "_range"]
        partitioned = rows.withColumn(
            "_range", F.spark_partition_id()
        ).repartitionByRange(*order)
        id_columns = {
            "_range": F.spark_partition_id(),
            "_number": F.monotonically_increasing_id(),
        }
        sorted_df = materialise(
            partitioned.sortWithinPartitions(*order).withColumns(id_columns)
        )
        offset = self._before(F.count("*"), "_range") + 1 - F.min("_number")
        joined = _join_lookup(
            sorted_df,
            sorted_df.groupBy(*range_keys).agg(offset.alias("_shift")),
            range_keys,
        )
        return joined.withColumn("_number", F.expr("_number + _shift")).drop(
            "_range", "_shift"
        )

    def _running_in_blocks(
        self, rows: DataFrame, sums: Mapping[str, str | Column]
    ) -> DataFrame:
        block_keys = [*self.keys, _BLOCK]
        prefix_sums = [
            self._before(F.sum(column), _BLOCK).alias(name)
            for name, column in sums.items()
        ]
        joined = _join_lookup(
            rows, rows.groupBy(*block_keys).agg(*prefix_sums), block_keys
        )
        local_sums = _running_sums(sums, self._block_window())
        return joined.withColumns(
            {name: F.col(name) + local_sums[name] for name in sums}
        )

    def _before(self, agg_expr: Column, order_col: str) -> Column:
        """Sum an aggregate over the preceding ranges or blocks of the same group."""
        preceding = (
            _partition_window(self.keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(agg_expr).over(preceding), F.lit(0))


def _partition_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys)


def _drop_ordering_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(_PLACE, _BLOCK)


def _join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join aggregates per large group, range or block onto ``rows`` using null-safe equality."""
    if not keys:
        return rows.withColumns(
            {name: lookup.select(name).scalar() for name in lookup.columns}
        )
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(
        prepare_lookup_table(lookup.withColumnsRenamed(aliases)), join_condition
    ).drop(*aliases.values())


def _running_sums(
    sums: Mapping[str, str | Column], window: WindowSpec
) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        name: F.sum(column).over(cumulative_window) for name, column in sums.items()
    }


def _with_offset_columns(
    rows: DataFrame, window: WindowSpec, offset_specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    return rows.withColumns(
        {
            name: F.lag(quoted(column), -offset).over(window)
            for name, (column, offset) in offset_specs.items()
        }
    )
