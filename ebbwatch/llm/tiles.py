"""Similarity join within blocks of candidate texts, computed in tiles of bounded size.

A small block fits in one tile. A large block, such as thousands of near-duplicates, is first split into slices that
each include the block's most representative member (the hub), which connects most of the block in linear time. Only
members that remain outside the block's largest connected component are then compared with all others, slice by
slice. No edge between two components is missed.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ebbwatch.llm.components import connected_components, local_connected_components
from ebbwatch.llm.shingle_sets import ShingleSets, Similarity
from ebbwatch.session import cpu_bound_partition_count
from ebbwatch.sources.scratch import materialise

TEXTS_PER_SLICE = 128

# A text with more shingles than this counts as multiple texts when sizing slices.
_TYPICAL_SHINGLE_COUNT = 1024
# Cross-joined slices are larger, which reduces row replication in the shuffle.
_CROSSING_FACTOR = 4

Search = Callable[[ShingleSets, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BlockJoin:
    """A similarity join between items that share a blocking key.

    ``members`` is a materialised table with one row per ``block`` and ``item``. It holds the item's ``size`` in
    shingles, its ``reach`` (an upper bound on its overlap with any match that must be found in this block) and
    ``typical`` (how representative it is of the block). ``fetch`` returns ``item`` and ``text`` for a DataFrame of
    distinct items. ``search`` generates candidate pairs from a tile's shingle sets, as indices into the probe and
    index sides; the candidates are then verified exactly.
    """

    members: DataFrame
    fetch: Callable[[DataFrame], DataFrame]
    search: Search
    similarity: Similarity
    slice_texts: int = TEXTS_PER_SLICE

    def groups(self, known_edges: DataFrame | None = None) -> DataFrame:
        """Return each matched item as ``node``, with the smallest item in its connected component as ``component``."""
        members = self._viable_members()
        own_slice = F.array(_slice_id(F.col("slices")))
        all_slices = _all_slice_ids(F.col("slices"))
        row = F.explode(
            F.when(F.col("item") == F.col("hub"), all_slices).otherwise(own_slice)
        )
        assignments = members.withColumn("row", row).selectExpr(
            "block", "row", "0L AS column", "item", "true AS probing", "true AS indexed"
        )
        edges = self._spanning_links(assignments)
        components = materialise(
            connected_components(edges.union(known_edges) if known_edges else edges)
        )

        sliced = members.where("slices > 1").join(
            components.withColumnRenamed("node", "item"), "item", "left"
        )
        sliced = materialise(
            sliced.select(
                "block",
                "item",
                "load",
                F.coalesce("component", "item").alias("component"),
            )
        )
        sizes = sliced.groupBy("block", "component").count()
        largest = materialise(
            sizes.groupBy("block").agg(F.max_by("component", "count").alias("largest"))
        )
        remaining = sliced.join(largest, "block").where("component != largest")
        if remaining.isEmpty():
            return components
        return connected_components(
            self._spanning_links(self._crossing_seats(remaining, sliced)).union(
                components
            )
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair as items ``a`` and ``b``, where ``a < b``, with their ``similarity``."""
        members = self._viable_members()

        def to_pairs(a: np.ndarray, b: np.ndarray, similarity: np.ndarray) -> pa.Table:
            return pa.table({"a": a, "b": b, "similarity": similarity}).filter(a < b)

        matches = self._compared(
            self._crossing_seats(members, members),
            to_pairs,
            "a long, b long, similarity double",
        )
        return matches.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))

    def _viable_members(self) -> DataFrame:
        """Return the members that could have a match, with their ``load`` and their block's ``slices`` and ``hub``."""
        members = self.members.withColumn(
            "load", F.greatest(F.col("size") / _TYPICAL_SHINGLE_COUNT, F.lit(1.0))
        )
        block_stats = members.groupBy("block").agg(
            F.count("*").alias("count"),
            _slice_count(self.slice_texts).alias("slices"),
            F.max_by("item", "typical").alias("hub"),
            F.min("size").alias("smallest"),
        )
        can_match = self.similarity.reached(
            F.col("reach"), F.col("size"), F.col("smallest")
        )
        return members.join(materialise(block_stats.where("count > 1")), "block").where(
            can_match
        )

    def _crossing_seats(self, probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
        """Assign members to a grid of tiles per block, so that each probe/index pair shares exactly one tile."""
        num_slices = _slice_count(self.slice_texts * _CROSSING_FACTOR)
        grid_rows = probe_df.groupBy("block").agg(num_slices.alias("rows"))
        grids = materialise(
            grid_rows.join(
                index_df.groupBy("block").agg(num_slices.alias("columns")), "block"
            )
        )
        rows, columns = F.col("rows"), F.col("columns")

        def assign_tiles(
            members: DataFrame, row: Column, column: Column, is_probe: bool
        ) -> DataFrame:
            side_flags = F.lit(is_probe).alias("probing"), F.lit(not is_probe).alias(
                "indexed"
            )
            with_grid = members.select("block", "item").join(grids, "block")
            return with_grid.select(
                "block", row.alias("row"), column.alias("column"), "item", *side_flags
            )

        probe_assignments = assign_tiles(
            probe_df, _slice_id(rows), F.explode(_all_slice_ids(columns)), True
        )
        return probe_assignments.union(
            assign_tiles(
                index_df, F.explode(_all_slice_ids(rows)), _slice_id(columns), False
            )
        )

    def _spanning_links(self, assignments: DataFrame) -> DataFrame:
        """Return a spanning forest of each tile's components, so that a tile emits fewer edges than it has rows."""

        def to_spanning_edges(a: np.ndarray, b: np.ndarray, _: np.ndarray) -> pa.Table:
            nodes, roots = local_connected_components(a, b)
            return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)

        return self._compared(assignments, to_spanning_edges, "a long, b long")

    def _compared(
        self, assignments: DataFrame, build_result: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        search, similarity = self.search, self.similarity

        def compare_tile(tile: pa.Table) -> pa.Table:
            sets = ShingleSets.of_texts(tile["text"], similarity.width)
            items = tile["item"].to_numpy()
            probe_rows, index_rows = (
                np.flatnonzero(tile[side]) for side in ("probing", "indexed")
            )
            left, right = search(sets, probe_rows, index_rows)
            left, right = probe_rows[left], index_rows[right]
            pair_mask = (
                left < right
                if len(probe_rows) == len(index_rows) == len(tile)
                else items[left] != items[right]
            )
            left, right = left[pair_mask], right[pair_mask]
            overlap = sets.overlaps(left, right)
            union = sets.sizes[left] + sets.sizes[right] - overlap
            is_match = similarity.covers(overlap, union) & (overlap > 0)
            return build_result(
                items[left[is_match]],
                items[right[is_match]],
                overlap[is_match] / union[is_match],
            )

        assignments = materialise(assignments)
        with_text = assignments.join(
            self.fetch(materialise(assignments.select("item").distinct())), "item"
        )
        return _group_by_tile(with_text).applyInArrow(compare_tile, schema)


def _group_by_tile(assignments: DataFrame) -> GroupedData:
    """Group by tile, partitioning a block's slices round-robin. Hash partitioning full tiles would cause skew."""
    num_partitions = cpu_bound_partition_count(assignments.sparkSession)
    partition_id = (
        F.pmod(F.xxhash64("block", "column"), F.lit(num_partitions)) + F.col("row")
    ) % num_partitions
    partitioned = assignments.withColumn(
        "task", partition_id.cast("int")
    ).repartitionById(num_partitions, "task")
    return partitioned.groupBy("task", "block", "row", "column")


def _slice_count(texts_per_slice: int) -> Column:
    return F.least(F.ceil(F.sum("load") / texts_per_slice), F.count("*"))


def _slice_id(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("block", "item"), num_slices)


def _all_slice_ids(num_slices: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), num_slices - 1)
