"""Detect benchmark text in training documents, and remove either the text or the contaminated documents.

The hashes of the benchmark's word windows (n-grams) are broadcast. Each task looks up every window of its documents
and verifies hash matches against the text, so the corpus is scanned without a shuffle and the result is exact.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.documents import (
    unique_column_name,
    with_struct_fields,
    with_lookup,
    with_text,
)
from ebbwatch.llm.runs import coverage_mask, run_sums
from ebbwatch.llm.spans import SPANS_SCHEMA, mask_to_spans, spans_to_mask, remove_spans
from ebbwatch.llm.words import SPLIT_ON_PUNCTUATION, Words, shingles, text_udf, windows
from ebbwatch.sources.scratch import materialise

WINDOW_WORDS = 10
SHARD_BYTES = 8 * 2**20

_OVERLAP_SCHEMA = f"struct<n_words: long, n_hit: long, spans: {SPANS_SCHEMA}, item_ids: array<string>>"


@dataclass(frozen=True)
class WindowSet:
    """An index of benchmark word windows sorted by hash, with a bitmap of hash prefixes as a prefilter."""

    occupied: np.ndarray
    hashes: np.ndarray
    entries: np.ndarray
    text: bytes
    item_ids: list[str | None]
    widths: list[int]

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "WindowSet":
        """Build the index from a table of ``item_id`` and ``text``."""
        words = Words(items["text"], SPLIT_ON_PUNCTUATION)
        item_idx, starts, stops = shingles(words.bounds[:-1], words.counts, width)
        hashes = words.hashes(starts, stops)
        order = np.argsort(hashes)
        text, offsets = words.normalised()
        entries = np.column_stack([item_idx, offsets[starts], offsets[stops]]).astype(
            np.uint32
        )
        prefix_bits = len(hashes).bit_length() + 3
        occupied = np.zeros(2**prefix_bits, bool)
        occupied[hashes >> (64 - prefix_bits)] = True
        widths = np.unique(stops - starts).tolist()
        return cls(
            occupied,
            hashes[order],
            entries[order],
            text,
            items["item_id"].to_pylist(),
            widths,
        )

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions in ``hashes`` that match the hash of an indexed window."""
        indices = np.flatnonzero(
            self.occupied[hashes >> (65 - len(self.occupied).bit_length())]
        )
        return indices[
            self.hashes.take(self.hashes.searchsorted(hashes[indices]), mode="clip")
            == hashes[indices]
        ]

    def items_with(self, key: np.uint64, phrase: bytes) -> set[str | None]:
        """Return the ids of items with a window that hashes to ``key`` and exactly matches ``phrase``."""
        entries = self.entries[
            self.hashes.searchsorted(key) : self.hashes.searchsorted(key, "right")
        ]
        return {
            self.item_ids[item]
            for item, start, stop in entries.tolist()
            if self.text[start:stop] == phrase
        }

    def overlaps(self, texts: pa.Array, prior_overlaps: pa.Array) -> pa.Array:
        """Compute each text's overlap with the indexed items, merged with any ``prior_overlaps`` from other shards."""
        words = Words(texts, SPLIT_ON_PUNCTUATION)
        *_, prior_spans, prior_item_ids = prior_overlaps.flatten()
        mask = spans_to_mask(words, prior_spans)
        matched_ids = [set(ids or ()) for ids in prior_item_ids.to_pylist()]
        text, offsets = words.normalised()
        lookup_items = cache(self.items_with)
        for width in self.widths:
            rows, starts = windows(words.bounds[:-1], words.counts, width)
            hashes = words.hashes(starts, starts + width)
            hits, verified_starts = self.hits(hashes), []
            for row, start, key in zip(
                rows[hits].tolist(), starts[hits].tolist(), hashes[hits]
            ):
                if ids := lookup_items(
                    key, text[offsets[start] : offsets[start + width]]
                ):
                    matched_ids[row] |= ids
                    verified_starts.append(start)
            mask |= coverage_mask(
                verified_starts, np.add(verified_starts, width), len(words)
            )
        item_ids = pa.array(
            [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
        )
        columns = [
            words.counts,
            run_sums(mask.astype(np.int64), words.bounds),
            mask_to_spans(words, mask),
            item_ids,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "n_hit", "spans", "item_ids"]
        )


def mark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and a ``benchmark`` of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A window is
    ``width`` consecutive words of an item, or a shorter item in full. These columns are added or overwritten:

    - ``n_words``, the word count, and ``n_hit``, the number of words covered by a matching window,
    - ``spans``, the contiguous runs of matched words,
    - ``item_ids``, the distinct ids of the items with a matching window, as sorted strings.

    Null and empty texts have no words, in either table. Each row is evaluated independently and in full, regardless
    of id or length. An item with a null id still matches but is not listed. An empty benchmark matches nothing.

    A benchmark larger than ``shard_bytes`` is broadcast in shards of about that size, with one scan per shard.
    """
    annotated, overlap_col = _with_overlap(docs, benchmark, width, shard_bytes)
    return with_struct_fields(annotated, F.col(overlap_col)).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which :func:`mark_overlaps` finds a match, leaving the rest unchanged."""
    annotated, overlap_col = _with_overlap(docs, benchmark, width, SHARD_BYTES)
    return annotated.where(F.col(overlap_col)["n_hit"] == 0).drop(overlap_col)


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words matched by :func:`mark_overlaps`, keeping every row. Unmatched and null texts are unchanged."""

    @text_udf("string")
    def remove_matches(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return remove_spans(texts, Words(texts, SPLIT_ON_PUNCTUATION), spans)

    annotated, overlap_col = _with_overlap(docs, benchmark, width, SHARD_BYTES)
    return with_text(
        annotated, remove_matches("text", F.col(overlap_col)["spans"])
    ).drop(overlap_col)


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, width: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    *shards, last_shard = (
        items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == i)
        for i in range(n_shards)
    )

    overlap_col = unique_column_name(docs, "overlap")
    text = F.col("text").cast("string")
    null = F.lit(None).cast(_OVERLAP_SCHEMA)
    if not shards:
        return (
            docs.withColumn(
                overlap_col, _make_overlap_udf(last_shard, width)(text, null)
            ),
            overlap_col,
        )

    join_key = F.sha2(text, 256)
    scans = (
        docs.select(
            join_key.alias("key"),
            _make_overlap_udf(shard, width)(text, null).alias("hit"),
        )
        for shard in shards
    )
    hits = reduce(
        DataFrame.union, [materialise(scan.where("hit.n_hit > 0")) for scan in scans]
    )
    spans, item_ids = (
        F.flatten(F.collect_set(F.col("hit")[field])) for field in ("spans", "item_ids")
    )
    merged = F.first("hit").withField("spans", spans).withField("item_ids", item_ids)
    joined, prior_col = with_lookup(
        docs, join_key, hits.groupBy("key").agg(merged.alias("value"))
    )
    return (
        joined.withColumn(
            overlap_col, _make_overlap_udf(last_shard, width)(text, prior_col)
        ).drop(prior_col),
        overlap_col,
    )


def _make_overlap_udf(items: DataFrame, width: int) -> Callable[..., Column]:
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        vars(WindowSet.of(items.distinct().toArrow(), width))
    )

    @text_udf(_OVERLAP_SCHEMA)
    def benchmark_overlap(texts: pa.Array, prior_overlaps: pa.Array) -> pa.Array:
        return WindowSet(**broadcast_index.value).overlaps(texts, prior_overlaps)

    return benchmark_overlap
