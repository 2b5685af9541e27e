"""Deduplicate long passages across documents, keeping the copy in the earliest document.

Paragraphs (lines of any length) are matched with MinHash LSH. Candidates are verified by exact Jaccard similarity
and clustered by connected components. Members outside a cluster's lowest-id document are duplicates, and consecutive
duplicates are removed if their combined length is sufficient. A single edit can push a short paragraph below the
similarity threshold, so each is also matched together with the paragraphs that follow it, as a bundle.

Paragraph matching misses passages that are pasted mid-paragraph or have different line breaks. An exact-match pass
handles those: word windows, selected by content alone, are looked up across all documents. Around each shared
window, every window of the minimum passage length is then looked up to find the exact boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.collisions import Batches, build_postings, find_shared_keys
from ebbwatch.llm.documents import (
    BROADCAST_BYTES,
    select_texts_with_id,
    use_small_batches,
    with_struct_fields,
    with_lookup,
    with_text,
)
from ebbwatch.llm.minhash import Banding
from ebbwatch.llm.runs import coverage_mask, run_sums
from ebbwatch.llm.shingle_sets import ShingleSets, Similarity
from ebbwatch.llm.spans import SPANS_SCHEMA, mask_to_spans, spans_to_mask, remove_spans
from ebbwatch.llm.tiles import TEXTS_PER_SLICE, BlockJoin
from ebbwatch.llm.words import Words, blocks, text_udf, windows
from ebbwatch.operators.joins import prefilter_by_keys
from ebbwatch.session import run_concurrently
from ebbwatch.sources.scratch import materialise

_UNIT_SCHEMA = (
    "doc_id long, line int, lines int, start int, stop int, offset long, length long, item long, "
    "opening int, closing int"
)
_EDGE_WORDS = 3
# With very short lines, each word belongs to many bundles, so shingle fewer texts at a time.
_UNIT_BLOCK_BYTES = 2**18
_MIN_BYTES_PER_WORD = 4


@dataclass(frozen=True)
class PassageRules:
    """Settings for detecting duplicate passages.

    Paragraphs that match under ``similarity`` are duplicates, and consecutive duplicates totalling ``min_words`` form
    a passage. A bundle is the shortest run of paragraphs that starts at a short one and reaches ``min_words``. Bundles
    match if they share their first three words and are similar overall. Banding uses at most ``max_hashes`` and finds
    pairs at the threshold with probability ``recall``, and more similar pairs with higher probability.

    A verbatim passage of at least ``min_words`` is always found in full, at any position. The exact-match pass ignores
    shorter ones. It first looks up windows that are ``slack`` words shorter, which affects only performance.
    """

    min_words: int = 50
    similarity: Similarity = Similarity()
    recall: float = 0.995
    max_hashes: int = 64
    slack: int = 4
    slice_texts: int = TEXTS_PER_SLICE

    def __post_init__(self) -> None:
        if not 0 <= self.slack < self.min_words:
            raise ValueError(
                "the slack must be smaller than the least length of a passage"
            )

    @property
    def window(self) -> int:
        """The anchor window size, in words, for the exact-match pass."""
        return self.min_words - self.slack


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``, keeping every row.

    Adds or overwrites ``n_words`` (original word count), ``n_removed`` (words removed) and ``spans`` (removed
    ranges). Words are split on ASCII whitespace, and ASCII letters are lowercased for comparison.

    Texts are processed in full; nulls and texts with nothing to remove are returned unchanged. Duplicates within one
    document are kept. Rows with a null id are excluded from matching. Rows sharing an id are treated as one document
    and have the same spans removed, so they should be identical. Empty input gives empty output.
    """

    @text_udf(
        f"struct<text: string, n_words: long, n_removed: long, spans: {SPANS_SCHEMA}>"
    )
    def strip_spans(texts: pa.Array, duplicate_spans: pa.Array) -> pa.Array:
        words = Words(texts)
        mask = spans_to_mask(words, duplicate_spans)
        spans = mask_to_spans(words, mask)
        n_removed = run_sums(mask.astype(np.int64), words.bounds)
        columns = [remove_spans(texts, words, spans), words.counts, n_removed, spans]
        return pa.StructArray.from_arrays(
            columns, ["text", "n_words", "n_removed", "spans"]
        )

    use_small_batches(docs.sparkSession)
    paragraphs, exact_df = run_concurrently(
        docs.sparkSession,
        lambda: cluster_paragraphs(docs, rules),
        lambda: find_repeated_spans(docs, rules),
    )
    repeats = (
        _filter_long_runs(paragraphs.where("doc_id != kept_in"), rules)
        .select(exact_df.columns)
        .union(exact_df)
    )
    spans = repeats.groupBy(F.col("doc_id").alias("key")).agg(
        F.collect_set(F.struct("start", "stop")).alias("value")
    )
    df, spans_col = with_lookup(docs, F.col("doc_id"), spans)
    return with_text(
        with_struct_fields(
            df, strip_spans(F.col("text").cast("string"), spans_col)
        ).drop(spans_col),
        F.col("text"),
    )


def cluster_paragraphs(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Cluster near-duplicate paragraphs and bundles across documents, keeping runs of at least ``min_words``.

    Returns ``doc_id``, the ``start`` and ``stop`` word offsets, ``cluster``, and the cluster's lowest document id
    as ``kept_in``. Bundles are trimmed to the part that duplicates an earlier document.
    """
    texts = select_texts_with_id(docs)
    banding = Banding.tuned(rules.similarity.threshold, rules.recall, rules.max_hashes)
    units = materialise(
        texts.mapInArrow(
            lambda batches: (unit for unit, _, _ in _iter_text_units(batches, rules)),
            _UNIT_SCHEMA,
        )
    )

    def iter_band_postings(batches: Batches) -> Iterator[np.ndarray]:
        for unit, sets, salts in _iter_text_units(batches, rules):
            items, first_idx = np.unique(unit["item"].to_numpy(), return_index=True)
            keys = (banding.keys(sets) + salts[:, None])[first_idx]
            yield build_postings(
                keys.ravel(),
                items.repeat(banding.bands),
                sets.sizes[first_idx].repeat(banding.bands),
            )

    def load_texts(items: DataFrame) -> DataFrame:
        first_location = F.min(F.struct("doc_id", "offset", "length")).alias("first")
        requested_units = units.join(items, "item", "left_semi")
        locations = materialise(
            requested_units.groupBy("item")
            .agg(first_location)
            .select("item", "first.*")
        )
        source_texts = prefilter_by_keys(
            texts, locations.select("doc_id"), BROADCAST_BYTES
        ).join(locations, "doc_id")
        return source_texts.selectExpr(
            "item", "substring(CAST(text AS BINARY), offset + 1, length) AS text"
        )

    collisions = find_shared_keys(
        texts, iter_band_postings, units.count() * banding.bands, False
    )
    members = collisions.groupBy(
        F.col("leader").alias("block"), F.col("owner").alias("item")
    ).agg(F.min("place").cast("long").alias("size"), F.sum("holders").alias("typical"))
    members = materialise(members.withColumn("reach", F.col("size")))
    components = BlockJoin(
        members, load_texts, banding.colliding, rules.similarity, rules.slice_texts
    ).groups()

    joined_df = units.join(components.withColumnRenamed("node", "item"), "item", "left")
    cluster = F.coalesce("component", "item").alias("cluster")
    clustered_df = materialise(
        joined_df.select("doc_id", "line", "lines", "start", "stop", cluster)
    )
    id_ranges = clustered_df.groupBy("cluster").agg(
        F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last")
    )
    matched_df = materialise(
        clustered_df.join(
            materialise(id_ranges.where("kept_in < last").drop("last")), "cluster"
        )
    )
    bundles = _trim_bundles_to_repeats(
        matched_df.where("lines > 1"), units.where("lines = 1")
    )
    return _filter_long_runs(
        matched_df.where("lines = 1").select(bundles.columns).union(bundles).distinct(),
        rules,
    )


def find_repeated_spans(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` for spans covered by ``min_words``-word matches in earlier documents.

    All documents sharing an anchor window are compared around it, since the earliest may have only part of the passage.
    """

    def window_postings(
        block: pa.RecordBatch, words: Words, starts: np.ndarray, width: int
    ) -> np.ndarray:
        doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
        keys = words.hashes(starts, starts + width)
        return build_postings(
            keys, block["doc_id"].to_numpy()[doc_idx], starts - words.bounds[doc_idx]
        )

    def iter_anchor_postings(batches: Batches) -> Iterator[np.ndarray]:
        for block in blocks(batches):
            words = Words(block["text"])
            yield window_postings(
                block, words, select_anchor_windows(words, rules), rules.window
            )

    def iter_candidate_postings(batches: Batches) -> Iterator[np.ndarray]:
        for block in blocks(batches):
            words = Words(block["text"])
            shared = np.flatnonzero(spans_to_mask(words, block["spans"]))
            mask = coverage_mask(
                np.maximum(shared - rules.slack, 0), shared + 1, len(words)
            )
            _, starts = windows(words.bounds[:-1], words.counts, rules.min_words)
            yield window_postings(
                block,
                words,
                starts[mask[starts] & mask[starts + rules.window - 1]],
                rules.min_words,
            )

    texts = select_texts_with_id(docs)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared_anchors = find_shared_keys(
        texts, iter_anchor_postings, n_bytes // _MIN_BYTES_PER_WORD // (rules.slack + 1)
    )
    candidates = materialise(_window_spans(shared_anchors, rules.window))
    expected_postings = (
        candidates.select(F.inline("spans"))
        .agg(F.sum(F.col("stop") - F.col("start")))
        .first()[0]
        or 0
    )
    candidate_texts = prefilter_by_keys(
        texts, candidates.select("doc_id"), BROADCAST_BYTES
    ).join(candidates, "doc_id")
    duplicates = find_shared_keys(
        candidate_texts, iter_candidate_postings, expected_postings
    ).where("owner > leader")
    return materialise(
        _window_spans(duplicates, rules.min_words).select("doc_id", F.inline("spans"))
    )


def select_anchor_windows(words: Words, rules: PassageRules) -> np.ndarray:
    """Return the start offsets of anchor windows, chosen so that identical passages of ``min_words`` share an anchor.

    A passage's anchor is the position of its minimum shingle hash, modulo its window count. Adjacent passages usually
    share an anchor, so about one window in ``slack + 1`` is selected (Groot Koerkamp and Pibiri, "The mod-minimizer").
    """
    n_windows = rules.slack + 1
    width = min(n_windows + rules.window % n_windows, rules.window)
    _, passage_starts = windows(words.bounds[:-1], words.counts, rules.min_words)
    positions = np.arange(len(words) - width + 1)
    minimizers = words.hashes(positions, positions + width) << 32 | positions.view(
        np.uint64
    )
    covered = 1
    n_shingles = rules.min_words - width + 1
    while covered < n_shingles:
        step = min(covered, n_shingles - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    is_anchor = np.zeros(len(words), bool)
    is_anchor[
        passage_starts
        + (minimizers[passage_starts].astype(np.uint32) - passage_starts) % n_windows
    ] = True
    return np.flatnonzero(is_anchor)


def _window_spans(matches: DataFrame, width: int) -> DataFrame:
    """Merge matched windows of ``width`` words into ``spans`` for each ``owner``, returned as ``doc_id``."""
    matches = matches.groupBy(F.col("owner").alias("doc_id")).agg(
        F.sort_array(F.collect_set("place")).alias("places")
    )
    positions = F.col("places")
    starts = F.filter(
        positions,
        lambda pos, i: F.coalesce(pos - F.get(positions, i - 1) > width, F.lit(True)),
    )
    lasts = F.filter(
        positions,
        lambda pos, i: F.coalesce(F.get(positions, i + 1) - pos > width, F.lit(True)),
    )
    spans = F.zip_with(
        starts,
        lasts,
        lambda start, last: F.struct(
            start.alias("start"), (last + width).alias("stop")
        ),
    )
    return matches.select("doc_id", spans.alias("spans"))


def _filter_long_runs(spans: DataFrame, rules: PassageRules) -> DataFrame:
    """Keep spans that belong to a run of adjacent or overlapping spans covering at least ``min_words``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs_df = spans.withColumn("gap", F.col("start") > prev_stop).withColumn(
        "run", F.count_if("gap").over(doc_window)
    )
    run_window = Window.partitionBy("doc_id", "run")
    run_lengths_df = runs_df.withColumn(
        "words", F.max("stop").over(run_window) - F.min("start").over(run_window)
    )
    return run_lengths_df.where(F.col("words") >= rules.min_words).select(spans.columns)


def _trim_bundles_to_repeats(bundles: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Trim each bundle to the range from its first to its last duplicated paragraph.

    A paragraph counts as duplicated if it shares a prefix or suffix with one in an earlier matching bundle. Trimming
    is needed because a matching bundle can extend past the passage into short paragraphs unique to the document.
    """
    line = F.explode(F.sequence("line", F.col("line") + F.col("lines") - 1)).alias(
        "line"
    )
    lines_df = bundles.select(
        "doc_id", "cluster", "kept_in", F.col("line").alias("bundle"), line
    )
    edge = F.explode(F.array("opening", "closing")).alias("edge")
    edges = materialise(
        lines_df.join(paragraphs, ["doc_id", "line"]).select(
            *lines_df.columns, "start", "stop", edge
        )
    )
    earliest_docs = materialise(
        edges.groupBy("cluster", "edge").agg(F.min("doc_id").alias("leader"))
    )
    duplicates = edges.join(earliest_docs, ["cluster", "edge"]).where("doc_id > leader")
    bounds = F.min("start").alias("start"), F.max("stop").alias("stop")
    return (
        duplicates.groupBy("doc_id", "cluster", "kept_in", "bundle")
        .agg(*bounds)
        .drop("bundle")
    )


def _iter_text_units(
    batches: Batches, rules: PassageRules
) -> Iterator[tuple[pa.RecordBatch, ShingleSets, np.ndarray]]:
    """Yield batches of paragraphs and bundles with their line, word and byte offsets, shingles and band key salts.

    ``item`` is a content hash shared by duplicates. Bundles are salted with their prefix hash; otherwise overlapping
    bundles would match each other and chain a whole document into one cluster.
    """
    for block in blocks(batches, _UNIT_BLOCK_BYTES):
        words = Words(block["text"])
        lines = words.line_bounds()
        line_idx = np.arange(len(lines) - 1)
        bundle_ends = np.searchsorted(lines, lines[:-1] + rules.min_words)
        doc = np.searchsorted(words.bounds, lines[:-1], "right") - 1
        doc_lines = np.searchsorted(lines, words.bounds)
        short_lines = np.flatnonzero(
            (bundle_ends > line_idx + 1) & (bundle_ends <= doc_lines[doc + 1])
        )
        line = np.concatenate([line_idx, short_lines])
        end = np.concatenate([line_idx + 1, bundle_ends[short_lines]])
        start = lines[line]
        stop = lines[end]
        doc = doc[line]
        sets = ShingleSets(words, start, stop - start, rules.similarity.width)
        prefix_hashes = words.hashes(start, np.minimum(start + _EDGE_WORDS, stop))
        salts = prefix_hashes * (end > line + 1)
        columns = {
            "doc_id": block["doc_id"].take(doc),
            "line": (line - doc_lines[doc]).astype(np.int32),
            "lines": (end - line).astype(np.int32),
            "start": (start - words.bounds[doc]).astype(np.int32),
            "stop": (stop - words.bounds[doc]).astype(np.int32),
            "offset": words.starts[start] - words.origins[doc],
            "length": words.stops[stop - 1] - words.starts[start],
            "item": sets.fingerprints() + salts.view(np.int64),
            "opening": prefix_hashes.astype(np.int32),
            "closing": words.hashes(np.maximum(stop - _EDGE_WORDS, start), stop).astype(
                np.int32
            ),
        }
        yield pa.record_batch(columns), sets, salts
