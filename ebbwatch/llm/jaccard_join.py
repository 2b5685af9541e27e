"""Exact Jaccard similarity self-join of documents on word shingles, using count-vector R-trees.

A corpus doesn't fit in one R-tree, so documents are first assigned to blocks by prefix filtering, which never misses
a similar pair: with shingles sorted by ascending frequency, two similar documents must share a shingle in their
prefixes (Chaudhuri, Ganti and Kaushik, ICDE 2006). For each shingle in a document's prefix, the blocking key is the
smallest id of any document containing that shingle. Within a block, an R-tree generates candidate pairs, which are
then verified against their exact overlap.

Text is split on ASCII whitespace with A to Z lower-cased, and shingles are compared by 64-bit hash. A text shorter
than the shingle width forms a single shingle. A null or empty text has no shingles and matches nothing. Texts are
never truncated. Rows with a null id are excluded from matching; rows that share an id are treated as one document
with the matches of all their texts. Only ``doc_id`` and ``text`` are read, and empty input gives empty results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.collisions import Batches, build_postings, find_shared_keys
from ebbwatch.llm.count_tree import CountTree, count_vectors
from ebbwatch.llm.documents import (
    BROADCAST_BYTES,
    select_texts_with_id,
    unique_column_name,
    use_small_batches,
    with_struct_fields,
    with_lookup,
)
from ebbwatch.llm.shingle_sets import ShingleSets, Similarity
from ebbwatch.llm.tiles import TEXTS_PER_SLICE, BlockJoin
from ebbwatch.llm.words import blocks, text_udf
from ebbwatch.operators.joins import prefilter_by_keys
from ebbwatch.sources.scratch import materialise

TOKEN_GROUPS = 256


class JaccardJoin:
    """Similarity self-join of a document table. The constructor finds candidates; the methods verify them.

    Documents with identical shingle sets are compared only once, using the smallest id as their representative.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        token_groups: int = TOKEN_GROUPS,
        slice_texts: int = TEXTS_PER_SLICE,
    ):
        use_small_batches(docs.sparkSession)
        self._docs, self._similarity = docs, similarity
        self._sets = materialise(_fingerprint_shingle_sets(docs, similarity.width))
        valid_sets = self._sets.where("doc_id IS NOT NULL AND n_shingles > 0")
        self._distinct = materialise(
            valid_sets.groupBy("high", "low").agg(
                F.min("doc_id").alias("item"),
                F.min("n_shingles").alias("size"),
                F.count("*").alias("copies"),
            )
        )
        self._repeated_ids = (
            self._sets.dropna(subset="doc_id")
            .groupBy("doc_id")
            .count()
            .where("count > 1")
        )
        self._ids_repeat = not self._repeated_ids.isEmpty()

        def search(
            sets: ShingleSets, probe_rows: np.ndarray, index_rows: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            vectors = count_vectors(sets, token_groups)
            return CountTree(vectors[index_rows]).search(
                vectors[probe_rows], similarity
            )

        self._join = BlockJoin(
            materialise(self._members()),
            self._texts_of,
            search,
            similarity,
            slice_texts,
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id)."""
        components = self._groups().withColumnRenamed("node", "doc_id")
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        return self._sets.join(components, "doc_id", "left").select(
            "doc_id", "n_shingles", component_id
        )

    def membership(self) -> DataFrame:
        """Map every ``doc_id`` that has shingles to its ``representative``."""
        return (
            self._sets.join(self._distinct, ["high", "low"])
            .selectExpr("doc_id", "item AS representative")
            .dropna()
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of representatives, with ``a`` < ``b``, and its ``similarity``."""
        return self._join.pairs()

    def survivors(self) -> DataFrame:
        """Deduplicate the input to one row per component, keeping the smallest id. Rows with a null id are all kept."""
        duplicate_ids = (
            self._groups()
            .where("node != component")
            .selectExpr("node AS key", "true AS value")
        )
        flagged, is_duplicate_col = with_lookup(
            self._docs, F.col("doc_id"), duplicate_ids
        )
        deduplicated = flagged.where(F.col(is_duplicate_col).isNull()).drop(
            is_duplicate_col
        )
        if not self._ids_repeat:
            return deduplicated
        flagged, count_col = with_lookup(
            deduplicated, F.col("doc_id"), self._repeated_ids.toDF("key", "value")
        )
        rank_col = unique_column_name(flagged, "rank")
        ranked = flagged.dropna(subset=count_col).withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy("doc_id").orderBy(F.to_json(F.struct("*")))
            ),
        )
        return (
            flagged.where(F.col(count_col).isNull())
            .union(ranked.where(F.col(rank_col) == 1).drop(rank_col))
            .drop(count_col)
        )

    def _groups(self) -> DataFrame:
        duplicates = self._sets.join(
            self._distinct.where("copies > 1"), ["high", "low"]
        ).where("doc_id != item")
        return self._join.groups(
            materialise(duplicates.selectExpr("doc_id AS a", "item AS b"))
        )

    def _members(self) -> DataFrame:
        """Assign representatives to blocks by prefix filtering.

        A shingle's ``reach`` is the number of shingles in the document that are at least as frequent.
        """
        width = self._similarity.width

        def emit_postings(batches: Batches) -> Iterator[np.ndarray]:
            for batch in blocks(batches):
                sets = ShingleSets.of_texts(batch["text"], width)
                yield build_postings(
                    sets.hashes, np.repeat(batch["doc_id"].to_numpy(), sets.sizes)
                )

        expected_postings = self._sets.agg(F.sum("n_shingles")).first()[0] or 0
        shared = find_shared_keys(
            select_texts_with_id(self._docs),
            emit_postings,
            expected_postings,
            whole_keys=False,
        )
        counts = shared.groupBy(
            F.col("owner").alias("item"), "holders", F.col("leader").alias("block")
        ).count()
        frequency_window = Window.partitionBy("item").orderBy(
            F.desc("holders"), "block"
        )
        running_counts = counts.withColumn(
            "reach", F.sum("count").over(frequency_window)
        ).join(self._distinct, "item")
        prefixes = running_counts.where(
            self._similarity.covers(F.col("reach"), F.col("size"))
        )
        members = prefixes.groupBy("item", "block").agg(
            F.min("size").alias("size"), F.max("reach").alias("reach")
        )
        return members.withColumn("typical", F.col("reach") / F.col("size"))

    def _texts_of(self, items: DataFrame) -> DataFrame:
        texts = prefilter_by_keys(
            select_texts_with_id(self._docs).toDF("item", "text"),
            items,
            BROADCAST_BYTES,
        )
        return texts.distinct() if self._ids_repeat else texts


def _fingerprint_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``n_shingles`` and a 128-bit shingle set fingerprint, split into ``high`` and ``low``."""

    @text_udf("struct<n_shingles: long, high: long, low: long>")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of_texts(texts, width)
        columns = [sets.sizes, sets.fingerprints(), sets.fingerprints(1)]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "high", "low"])

    doc_texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return with_struct_fields(doc_texts, fingerprint_texts("text")).drop("text")
