import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm.decontamination import (
    WindowSet,
    cut_contamination,
    drop_contaminated,
    mark_overlaps,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    prose,
    tokenise,
)
from tests.support import sort_rows, get_physical_plan, collect_sorted

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_ITEMS = [
    (1, prose(1, 30)),
    (10, prose(1, 12)),
    (9, prose(1, 12)),
    (9, prose(2, 10)),
    (3, "What's 2+2?"),
    (3, "What's 2+2?"),
    (4, "Zebra"),
    (None, prose(3, 10)),
    (5, None),
    (6, "?!"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, "item_id long, text string")


def brute_force_overlap(text):
    words = tokenise(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenise(item_text, WORD_PATTERN))
        for item_id, item_text in BENCHMARK_ITEMS
    ):
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + width]) in ngrams
        ):
            matched_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 200])
def test_overlaps_match_brute_force(spark, shard_bytes):
    texts = [
        f"{prose(7, 5)} {prose(1, 30)} {prose(8, 5)}",
        prose(1, 15).replace(" ", ",\n").replace("a", "A"),
        prose(1, 9),
        f"what s 2 2 {prose(2, 10)} {prose(9, 3)} zebra zebra zebras",
        "zebra",
        prose(3, 10),
        f"{prose(9, 40_000)} {prose(2, 10)}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (1, texts[3]), (None, texts[0])]
    actual = mark_overlaps(
        make_df(spark, rows), make_benchmark_df(spark), shard_bytes=shard_bytes
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(rows)
    for row in actual:
        matched_positions = [
            position for start, stop in row.spans for position in range(start, stop)
        ]
        assert (
            row.n_words,
            row.n_hit,
            matched_positions,
            row.item_ids,
        ) == brute_force_overlap(row.text)


def test_hash_collision_is_not_a_match():
    windows = WindowSet.of(pa.table({"item_id": ["1"], "text": ["Two words"]}), 10)
    assert windows.hits(np.append(windows.hashes + 1, windows.hashes)).tolist() == [1]
    assert windows.items_with(windows.hashes[0], b"two words ") == {"1"}
    assert windows.items_with(windows.hashes[0], b"two birds ") == set()


def test_removes_contamination_without_shuffle_and_preserves_conflicting_columns(spark):
    rows = [
        (1, f"Before {prose(1, 30)}\nAfter", 0, "a", "b"),
        (2, " clean ", 7, "c", "d"),
        (3, None, None, "e", "f"),
    ]
    docs_df = make_df(
        spark,
        rows,
        "doc_id long, text string, n_chars long, overlap string, n_hit string",
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert collect_sorted(clean_df) == rows[1:] and "Exchange" not in get_physical_plan(
        clean_df
    )
    assert collect_sorted(cut_contamination(docs_df, make_benchmark_df(spark))) == [
        (1, "Before\nAfter", 12, "a", "b"),
        *rows[1:],
    ]
    assert collect_sorted(
        mark_overlaps(docs_df, make_benchmark_df(spark)), "overlap", "n_hit"
    ) == [("a", 30), ("c", 0), ("e", 0)]


def test_empty_tables(spark):
    assert (
        mark_overlaps(make_documents_df(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    assert collect_sorted(
        mark_overlaps(make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
