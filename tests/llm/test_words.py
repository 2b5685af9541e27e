import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm.shingle_sets import ShingleSets
from ebbwatch.llm.spans import mask_to_spans, spans_to_mask, remove_spans
from ebbwatch.llm.words import (
    SPLIT_ON_PUNCTUATION,
    SPLIT_ON_WHITESPACE,
    Words,
    block_slices,
)
from tests.llm.corpus import shingle_set, tokenise

TEXT_FRAGMENTS = [
    "a",
    "B",
    "É",
    "abcdefgh",
    "9",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x00",
    "\x1c",
    "_",
    "\xa0",
    "😀",
]
texts = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=6,
)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(texts)
def test_tokenisation_matches_reference_regex(values):
    for split_rule, pattern in (
        (SPLIT_ON_WHITESPACE, r"[^\x20\x09-\x0D]+"),
        (SPLIT_ON_PUNCTUATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words, expected = Words(pa.array(values, pa.string()), split_rule), [
            tokenise(text, pattern) for text in values
        ]
        assert words.counts.tolist() == [len(tokens) for tokens in expected]
        assert words.spellings().to_pylist() == [
            token.encode() for tokens in expected for token in tokens
        ]


@no_deadline
@given(texts, st.integers(1, 5))
def test_hashed_shingle_overlaps_match_exact_sets(values, width):
    hashed_sets = ShingleSets.of_texts(pa.array(values, pa.string()), width)
    expected = [shingle_set(v, width) for v in values]
    left, right = np.indices((len(values), len(values))).reshape(2, -1)
    assert hashed_sets.sizes.tolist() == [len(shingles) for shingles in expected]
    left, right = left[left != right], right[left != right]
    assert hashed_sets.overlaps(left, right).tolist() == [
        len(expected[a] & expected[b]) for a, b in zip(left, right)
    ]
    fingerprints_match = (
        hashed_sets.fingerprints()[left] == hashed_sets.fingerprints()[right]
    )
    assert fingerprints_match.tolist() == [
        expected[a] == expected[b] for a, b in zip(left, right)
    ]


def test_block_slices_cover_all_texts_without_splitting_any():
    values = pa.array(["abcd", None, "ef", "x" * 50, "", "gh"])
    assert block_slices(values, 5) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert block_slices(values[:0]) == []


def test_spans_are_merged_per_text_and_removed():
    values = pa.array(["a b c\nd e f", "g h", None, "  kept  as is ", "é i j k"])
    input_spans = [[(2, 3), (1, 3), (5, 9)], [(0, 1), (1, 2)], [(0, 4)], None, [(1, 3)]]
    words = Words(values)
    mask = spans_to_mask(
        words,
        pa.array(
            input_spans, pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
        ),
    )
    spans = mask_to_spans(words, mask)
    expected_spans = [[(1, 3), (5, 6)], [(0, 2)], [], [], [(1, 3)]]
    assert [
        [tuple(span.values()) for span in text_spans]
        for text_spans in spans.to_pylist()
    ] == expected_spans
    assert remove_spans(values, words, spans).to_pylist() == [
        "a\nd e",
        "",
        None,
        "  kept  as is ",
        "é k",
    ]
