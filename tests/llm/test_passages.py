import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm.minhash import Banding
from ebbwatch.llm.passages import (
    PassageRules,
    select_anchor_windows,
    cluster_paragraphs,
    remove_repeated_passages,
)
from ebbwatch.llm.shingle_sets import ShingleSets
from ebbwatch.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_df,
    least_reachable,
    prose,
    shingle_set,
    similar_pairs,
)
from tests.support import collect_sorted


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.75, 0.995, 64)
    assert (
        banding == Banding(14, 4)
        and banding.recall(0.75) >= 0.995
        and banding.recall(0.2) < 0.03
    )
    full_keys, prefix_keys, unrelated_keys = (
        banding.keys(
            ShingleSets.of_texts(
                pa.array([prose(seed_offset + seed, n_words) for seed in range(1000)]),
                5,
            )
        )
        for seed_offset, n_words in ((0, 84), (0, 64), (5000, 84))
    )
    assert (full_keys == prefix_keys).any(axis=1).mean() > 0.985
    assert not (full_keys == unrelated_keys).any()
    with pytest.raises(ValueError):
        Banding.tuned(0.01, 0.999, 8)


def test_paragraph_clusters_match_brute_force(spark):
    near_duplicates = [
        replace_random_words(prose(1, 150), seed, seed % 4) for seed in range(40)
    ]
    pairs = [
        replace_random_words(prose(10 + n // 2, 100), n, n % 2 * (1 if n < 20 else 8))
        for n in range(40)
    ]
    paragraphs = dict(enumerate([*near_duplicates, *pairs, prose(2, 49), prose(2, 49)]))
    texts = {
        n: f"{prose(100 + n, 3)}\n{text}\n\n{prose(200 + n, 60)}"
        for n, text in paragraphs.items()
    }
    edges = similar_pairs(
        {
            n: shingle_set(text)
            for n, text in paragraphs.items()
            if len(text.split()) >= 50
        }
    )
    component_ids = least_reachable({n for edge in edges for n in edge}, edges)
    result_df = cluster_paragraphs(
        make_documents_df(spark, texts), PassageRules(slice_texts=4)
    )
    expected = [
        (n, 3, 3 + len(paragraphs[n].split()), component_id)
        for n, component_id in sorted(component_ids.items())
    ]
    assert collect_sorted(result_df, "doc_id", "start", "stop", "kept_in") == expected


def test_every_passage_contains_content_defined_anchor_window():
    rules = PassageRules()
    starts = select_anchor_windows(Words(pa.array([prose(1, 5000)])), rules)
    assert (
        starts[0] <= rules.slack
        and np.diff(starts).max() <= rules.slack + 1
        and len(starts) < 5000 / 4
    )
    shifted_starts = select_anchor_windows(
        Words(pa.array(["lead in", f"{prose(2, 33)} {prose(1, 5000)}"])), rules
    )
    assert set(starts + 35) <= set(shifted_starts)


def test_removes_later_duplicates_at_any_position_and_preserves_other_text(spark):
    passage = prose(1, 50)
    paragraph = prose(2, 120)
    short_passage = prose(3, 45)
    texts = {
        1: f"{prose(10, 70)} {passage} {prose(11, 70)}\n{paragraph}\n{short_passage}",
        2: f"{prose(12, 80)} {passage.upper().replace('É', 'é')} {prose(13, 80)}",
        3: f"{prose(14, 9)}\n{replace_random_words(paragraph, 0, 2)}\n{prose(15, 9)}",
        4: f"{prose(16, 7)} {passage.replace(' ', chr(10), 20)}",
        5: f"{prose(17, 60)} {short_passage}",
        6: f"{prose(4, 60)}\n{prose(4, 60)}",
        7: prose(5, 30_000),
        8: prose(5, 30_000),
    } | dict(enumerate(EDGE_CASE_TEXTS * 2, 10))
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(make_documents_df(spark, texts)).collect()
    }

    for doc_id, expected_start in ((2, 80), (4, 7)):
        ((start, stop),), words = rows_by_id[doc_id].spans, texts[doc_id].split()
        assert (start, stop) == (expected_start, expected_start + 50)
        assert rows_by_id[doc_id].text.split() == words[:start] + words[stop:]
    assert (rows_by_id[3].text, rows_by_id[3].n_words, rows_by_id[3].n_removed) == (
        f"{prose(14, 9)}\n{prose(15, 9)}",
        138,
        120,
    )
    assert (rows_by_id[8].text, rows_by_id[8].n_removed) == ("", 30_000)
    for doc_id in texts.keys() - {2, 3, 4, 8}:
        assert (
            rows_by_id[doc_id].text,
            rows_by_id[doc_id].n_removed,
            rows_by_id[doc_id].spans,
        ) == (texts[doc_id], 0, [])


def make_multiline_text(text, words_per_line, edit_positions=()):
    """Wrap the text into lines of ``words_per_line`` words, replacing the words at ``edit_positions``."""
    words = [
        f"edit{position}" if position in edit_positions else word
        for position, word in enumerate(text.split())
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


def test_removes_multiline_near_duplicates_and_preserves_adjacent_lines(spark):
    cases = [
        (80, 40, [39]),
        (60, 30, [15]),
        (60, 6, [32]),
        (120, 8, [36, 78]),
        (70, 1, [35]),
        (48, 8, [20]),
    ]
    texts, expected = {}, {}
    for n, (length, words_per_line, edit_positions) in enumerate(cases):
        for doc_id, doc_edits in ((n, ()), (n + 50, edit_positions)):
            passage = make_multiline_text(prose(n, length), words_per_line, doc_edits)
            texts[doc_id] = (
                f"{prose(100 + doc_id, 2)}\n{passage}\n{make_multiline_text(prose(200 + doc_id, 60), 2)}"
            )
        expected |= {n: [], n + 50: [(2, 2 + length)] if length >= 50 else []}
    actual = remove_repeated_passages(make_documents_df(spark, texts)).collect()
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == expected


def test_removes_short_duplicates_only_when_consecutive_and_seen_earlier(spark):
    a, b, c = (prose(seed, 30) for seed in range(3))
    texts = [a, b, f"{a}\n{b}", f"{b}\n{prose(3, 30)}\n{a}", f"{a}\n{c}", c]
    actual = collect_sorted(
        remove_repeated_passages(make_documents_df(spark, texts)), "doc_id", "n_removed"
    )
    assert actual == list(enumerate([0, 0, 60, 0, 0, 0]))


def test_removes_exact_duplicate_passages_in_full_unless_below_min_length(spark):
    texts, expected = {}, {}
    for n, length in enumerate([*range(45, 56)] * 3):
        passage = prose(n, length)
        for doc_id, excerpt in (
            (n, " ".join(passage.split()[1:49])),
            (n + 100, passage),
            (n + 200, passage),
        ):
            texts[doc_id] = (
                f"{prose(1000 + doc_id, n % 3 * 40)} {excerpt} {prose(2000 + doc_id, 80 - n % 3 * 40)}"
            )
        expected |= {
            n: [],
            n + 100: [],
            n + 200: [(n % 3 * 40, n % 3 * 40 + length)] if length >= 50 else [],
        }
    actual = remove_repeated_passages(make_documents_df(spark, texts)).collect()
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == expected


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = prose(1, 60)
    schema = (
        "doc_id long, text string, n_chars long, spans string, start int, fields int"
    )
    docs_df = make_df(
        spark,
        [(doc_id, text, None, "old", 7, 8) for doc_id in (None, 1, 1, 2, 2)],
        schema,
    )
    retained = (text, len(text), 0, 7, 8)
    removed = ("", 0, 60, 7, 8)
    actual = collect_sorted(
        remove_repeated_passages(docs_df),
        "doc_id",
        "text",
        "n_chars",
        "n_removed",
        "start",
        "fields",
    )
    assert actual == [
        (None, *retained),
        (1, *retained),
        (1, *retained),
        (2, *removed),
        (2, *removed),
    ]


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
