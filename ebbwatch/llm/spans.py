"""Helpers for masking and removing word spans. A span is a zero-based, half-open range of word indices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.runs import coverage_mask
from ebbwatch.llm.words import Words

SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


def spans_to_mask(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words covered by their text's ``spans``, which may be overlapping, unsorted or null."""
    text_ids = pc.list_parent_indices(spans).to_numpy()
    endpoints = (
        words.bounds[text_ids] + spans.flatten().field(name).to_numpy()
        for name in ("start", "stop")
    )
    return coverage_mask(
        *(np.minimum(offsets, words.bounds[text_ids + 1]) for offsets in endpoints),
        len(words)
    )


def mask_to_spans(words: Words, mask: np.ndarray) -> pa.Array:
    """Convert a word mask to sorted spans per text, one for each maximal run of marked words."""
    is_continuation = np.zeros(len(words) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[words.bounds] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    stops = np.flatnonzero(mask & ~is_continuation[1:]) + 1
    bounds = np.searchsorted(starts, words.bounds)
    text_starts = np.repeat(words.bounds[:-1], np.diff(bounds))
    endpoints = [
        (offsets - text_starts).astype(np.int32) for offsets in (starts, stops)
    ]
    return pa.ListArray.from_arrays(
        bounds.astype(np.int32),
        pa.StructArray.from_arrays(endpoints, ["start", "stop"]),
    )


def remove_spans(texts: pa.Array, words: Words, spans: pa.Array) -> pa.Array:
    """Remove ``spans`` from each text. The spans must be sorted and disjoint.

    The remaining fragments are joined with a newline if one was adjacent to the removed span, otherwise a space.
    """
    results = texts.cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(pc.list_value_length(spans).to_numpy()):
        first_word, row_spans = words.bounds[row], spans[row].as_py()
        starts = [
            words.origins[row],
            *(words.stops[first_word + span["stop"] - 1] for span in row_spans),
        ]
        stops = [
            *(words.starts[first_word + span["start"]] for span in row_spans),
            words.origins[row + 1] - 1,
        ]
        results[row] = _join_fragments(
            [words.raw[start:stop] for start, stop in zip(starts, stops)]
        )
    return pa.array(results, pa.binary()).view(pa.string())


def _join_fragments(fragments: list[bytes]) -> bytes:
    parts, whitespace = [], b""
    for fragment in fragments:
        stripped = fragment.strip()
        leading, _, trailing = (
            fragment.partition(stripped) if stripped else (fragment, b"", b"")
        )
        whitespace += leading
        if stripped:
            parts += [b"\n" if b"\n" in whitespace else b" ", stripped]
            whitespace = trailing
    return b"".join(parts[1:])
