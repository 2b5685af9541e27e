"""Approximate nearest neighbour search with multi-probe LSH, for DataFrames of ``vec_id`` and ``embedding``.

Rows are hash-partitioned by id into shards of bounded size, so skewed buckets and heavily duplicated vectors are
spread across all shards. Each task indexes one shard and searches it for one block of queries, merging candidates
from the probed buckets and ranking them by exact distance. Only each shard's top k results per query are shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.stable_hashing import HashFamily, HashTables
from ebbwatch.models.arrays import as_matrix
from ebbwatch.session import cpu_bound_partition_count
from ebbwatch.sources.scratch import materialise

_MIN_SHARDS = 8
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class SearchSettings:
    """Settings for finding ``k`` neighbours with ``tables`` hash tables.

    Bucket width, hashes per table and probe count are tuned until a hash-based sample of ``trial_queries`` rows
    reaches the target ``recall`` against the full dataset. Each task holds about ``task_values`` elements of indexed
    vectors, and as many of query vectors.
    """

    k: int = 10
    tables: int = 16
    recall: float = 0.97
    trial_queries: int = 128
    task_values: int = 2**21
    seed: int = 0


class VectorSearch:
    """Nearest neighbour search over a DataFrame of vectors.

    Rows and queries are ignored if their id is null, or their vector is null, all zeros, contains a null or
    non-finite value, or differs from the table's most common dimension. For duplicate ids, the nearest row is used.
    Other columns are not read, and an empty table yields no neighbours.
    """

    def __init__(self, vectors: DataFrame, settings: SearchSettings = SearchSettings()):
        valid_df = _filter_valid_vectors(vectors)
        length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        self._dimensions, self._count = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        self._rows = self._usable(vectors)
        self._settings = settings
        self._task_rows = max(settings.task_values // max(self._dimensions, 64), 1)
        self._shards = max(math.ceil(self._count / self._task_rows), _MIN_SHARDS)

    def nearest(
        self, queries: DataFrame, family: HashFamily | None = None
    ) -> DataFrame:
        """Return each query's approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Self-matches are excluded. The score is the double-precision Euclidean distance, and ties go to the smaller
        id. Queries with fewer than ``k`` candidates fall back to exact search.
        """
        queries = self._usable(queries)
        approx_df = materialise(self._search(queries, family or self.tune()))
        complete_ids = approx_df.where(F.col("rank") == self._settings.k).select(
            "query_id"
        )
        fallback_queries = materialise(
            queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if fallback_queries.isEmpty():
            return approx_df
        return approx_df.join(complete_ids, "query_id", "left_semi").union(
            self._search(fallback_queries, None)
        )

    def exact(self, queries: DataFrame) -> DataFrame:
        """Like :meth:`nearest`, but using exact brute-force search."""
        return self._search(self._usable(queries), None)

    def recall(self, queries: DataFrame) -> float:
        """Return the fraction of true neighbours found by :meth:`nearest`, or 1 if there are none."""
        approx_df = self.nearest(queries).withColumn("hit", F.lit(1))
        pairs = self.exact(queries).join(approx_df, ["query_id", "vec_id"], "left")
        return pairs.agg(
            F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
        ).first()[0]

    def tune(self) -> HashFamily:
        """Tune the hash functions and probe count on a bounded sample of queries."""
        settings = self._settings
        sample_key = F.xxhash64(F.lit(settings.seed), "vec_id")
        sample_df = materialise(
            self._rows.orderBy(sample_key)
            .limit(settings.trial_queries)
            .dropDuplicates(["vec_id"])
        )
        ground_truth = materialise(
            self._search(sample_df, None).join(
                sample_df.toDF("query_id", "query"), "query_id"
            )
        )
        pairs = (
            self._rows.join(F.broadcast(ground_truth), "vec_id")
            .dropDuplicates(["query_id", "rank"])
            .toArrow()
        )
        pairs = pairs.sort_by([("query_id", "ascending"), ("rank", "ascending")])
        queries, neighbours = (
            as_matrix(pairs[name], self._dimensions) for name in ("query", "embedding")
        )
        rows_per_shard = math.ceil(self._count / self._shards)
        return HashFamily.tuned(
            queries,
            neighbours,
            rows_per_shard,
            settings.tables,
            settings.recall,
            settings.seed,
        )

    def _usable(self, vectors: DataFrame) -> DataFrame:
        return _filter_valid_vectors(vectors).where(
            F.size("embedding") == self._dimensions
        )

    def _search(self, queries: DataFrame, family: HashFamily | None) -> DataFrame:
        k, dimensions = self._settings.k, self._dimensions
        n_blocks = max(math.ceil(queries.count() / self._task_rows), 1)

        def search_group(group: pa.Table) -> pa.Table:
            is_query = group["asking"].to_numpy()
            ids = group["vec_id"].to_numpy()
            vectors = as_matrix(group["embedding"], dimensions)
            return _nearest_in_shard(
                ids[is_query],
                vectors[is_query],
                ids[~is_query],
                vectors[~is_query],
                family,
                k,
            )

        def assign_groups(
            df: DataFrame, shard: Column, block: Column, is_query: bool
        ) -> DataFrame:
            return df.select(
                "*",
                shard.alias("shard"),
                block.alias("block"),
                F.lit(is_query).alias("asking"),
            )

        inputs = assign_groups(
            self._rows,
            _hash_shard_id(self._shards),
            _explode_shard_ids(n_blocks),
            False,
        )
        inputs = inputs.union(
            assign_groups(
                queries,
                _explode_shard_ids(self._shards),
                _hash_shard_id(n_blocks),
                True,
            )
        )
        n_partitions = max(
            cpu_bound_partition_count(queries.sparkSession),
            self._shards * n_blocks // 4,
        )
        grouped = inputs.repartition(n_partitions, "shard", "block").groupBy(
            "shard", "block"
        )
        candidates = grouped.applyInArrow(
            search_group, "query_id long, vec_id long, score double"
        )
        deduped_df = (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.min("score").alias("score"))
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return deduped_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    non_null_df = vectors.select(F.col("vec_id").cast("long"), "embedding").dropna()
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return non_null_df.where(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )


def _hash_shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))


def _explode_shard_ids(n_shards: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1)))


def _nearest_in_shard(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    family: HashFamily | None,
    k: int,
) -> pa.Table:
    tables = HashTables(family, vectors) if family and len(ids) else None
    candidate_limit = k + len(ids) - len(np.unique(ids))
    result_query_ids = [ids[:0]]
    neighbours = [ids[:0]]
    scores = [np.zeros(0)]
    for query_id, query in zip(query_ids, queries.astype(np.float64)):
        candidates = tables.candidates(query) if tables else np.arange(len(ids))
        candidates = candidates[ids[candidates] != query_id]
        batches = np.array_split(candidates, len(candidates) // _ROWS_PER_BATCH + 1)
        distances = np.sqrt(
            np.concatenate(
                [np.square(vectors[batch] - query).sum(axis=1) for batch in batches]
            )
        )
        if len(candidates) > candidate_limit:
            within_cutoff = (
                distances
                <= np.partition(distances, candidate_limit - 1)[candidate_limit - 1]
            )
            candidates = candidates[within_cutoff]
            distances = distances[within_cutoff]
        order = np.lexsort((ids[candidates], distances))
        top_k = order[
            np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
        ]
        result_query_ids.append(np.full(len(top_k), query_id))
        neighbours.append(ids[candidates[top_k]])
        scores.append(distances[top_k])
    return pa.table(
        [np.concatenate(col) for col in (result_query_ids, neighbours, scores)],
        ["query_id", "vec_id", "score"],
    )
