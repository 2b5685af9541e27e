import zlib

import numpy as np
import pytest

from ebbwatch.llm import queries, queries_sql
from tests.support import assert_same_table, data_dir, connect_duckdb, roc_auc


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "near_duplicate_classes", "warc_round_trip"]
)
def test_query_matches_reference_sql(spark, name):
    input_dir = data_dir("sf0.01")
    expected = (
        connect_duckdb(input_dir)
        .sql(getattr(queries_sql, name.upper()))
        .to_arrow_table()
    )
    assert_same_table(getattr(queries, name)(spark, input_dir), expected)


def run_sql_on_result(spark, query, sql, scale="sf0.01"):
    """Run SQL over the generated tables and the query result (registered as ``found``) and return the rows."""
    return (
        connect_duckdb(data_dir(scale), found=query(spark, data_dir(scale)).toArrow())
        .sql(sql)
        .fetchall()
    )


def test_toxicity_is_detected_in_held_out_documents(spark):
    sql = "SELECT doc_id, score, predicted, toxic FROM found JOIN labels USING (doc_id) WHERE held_out"
    ids, scores, predictions, labels = zip(
        *run_sql_on_result(spark, queries.toxicity_scores, sql, "sf0.1")
    )
    assert {zlib.crc32(str(doc_id).encode()) % 4 for doc_id in ids} == {2}
    assert (
        roc_auc(scores, labels) > 0.96 and np.mean(np.equal(predictions, labels)) > 0.98
    )


def test_page_main_text_matches_article_content(spark):
    sql = r"""
        SELECT count(*), count_if(text != wanted OR n_chars != length(wanted))
        FROM found JOIN (
            SELECT page_id,
                   regexp_replace(regexp_extract(html, '(?s)<article>(.*)</article>', 1), '\s+', ' ', 'g') AS raw,
                   trim(regexp_replace(raw, '( ?<[^>]*> ?)+', chr(10), 'g'), chr(10)) AS lines,
                   replace(replace(lines, '&quot;', '"'), '&amp;', '&') AS wanted
            FROM pages
        ) USING (page_id)"""
    assert run_sql_on_result(spark, queries.page_main_text, sql) == [(250, 0)]


def test_nearest_neighbour_recall_is_at_least_90_percent(spark):
    sql = """
        SELECT count(score) / count(*), max(abs(score - distance)) FROM (
            SELECT q.vec_id AS query_id, c.vec_id,
                   list_distance(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS distance
            FROM embeddings q JOIN embeddings c ON q.vec_id % 100 = 0 AND q.vec_id != c.vec_id
            QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY distance, c.vec_id) <= 10
        ) LEFT JOIN found USING (query_id, vec_id)"""
    [(recall, max_error)] = run_sql_on_result(
        spark, queries.nearest_neighbours, sql, "sf0.1"
    )
    assert recall >= 0.9 and max_error < 1e-12


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark):
    sql = """
        SELECT count(*), sum(n_tokens) FILTER (NOT held_out) - max(train_tokens),
               sum(score - base_score) FILTER (held_out) / sum(n_tokens) FILTER (held_out)
        FROM found"""
    [(row_count, token_count_diff, gain_per_token)] = run_sql_on_result(
        spark, queries.language_model_scores, sql
    )
    assert (row_count, token_count_diff) == (1000, 0) and gain_per_token > 0.2
