import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, make_df, prose
from tests.support import data_dir, collect_sorted

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, key string"
# The insult and the email address are synthetic test data.
INSULT = "grumblewort"
ADDRESS = "someone.12@mail.example.com"

CLEAN = {n: prose(n, 80) for n in range(200)} | dict(
    enumerate([*EDGE_CASE_TEXTS, prose(999, 30_000)], 300)
)
TOXIC = {n: f"{INSULT} {prose(n, 80)} {INSULT}" for n in range(200, 240)}
DUPLICATES = {400: CLEAN[1], 401: replace_random_words(CLEAN[2], 0, 1)}
LEAK, PRIVATE = 402, 403
TEXTS = (
    CLEAN
    | TOXIC
    | DUPLICATES
    | {
        LEAK: f"{prose(402, 50)} {prose(777, 12)}",
        PRIVATE: f"{prose(403, 50)} {ADDRESS}",
    }
)


def write_tables(spark, output_dir, texts):
    rows = [
        (n, text, "en", "web" if n and n % 4 else None, text and len(text), "a", "b")
        for n, text in texts
    ]
    tables = {
        "documents": make_df(
            spark, [(*row[:4], row[4] or 0, *row[5:]) for row in rows], SCHEMA
        ),
        "labels": make_df(
            spark, [(n, int(n in TOXIC)) for n in range(230)], "doc_id long, toxic int"
        ),
        "benchmark": make_df(spark, [(0, prose(777, 40))], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    docs = write_tables(
        spark, tmp_path, [*TEXTS.items(), (0, TEXTS[0]), (None, "no id")]
    )
    expected, columns = TEXTS | {None: "no id"}, docs.columns
    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [TOXIC, DUPLICATES, [LEAK], []], strict=True
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        actual = dict(collect_sorted(docs, "doc_id", "text"))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        assert docs.columns == columns and actual | {PRIVATE: ""} == expected | {
            PRIVATE: ""
        }
        assert docs.count() == len(expected) + (name == "toxicity")
        assert (ADDRESS in actual[PRIVATE]) == (name != "pii")
    rates = dict(
        collect_sorted(mixing_stage(spark, docs, str(tmp_path)), "source", "rate")
    )
    assert 0 < rates["web"] < 0.5 < rates[None] <= 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_generated_corpus_sample_size_is_close_to_budget(spark):
    sampled_df = corpus_pipeline.run(spark, data_dir("sf0.01"))
    ids, rates = zip(*collect_sorted(sampled_df, "doc_id", "rate"))
    assert len(set(ids)) == len(ids) and sum(
        1 / rate for rate in rates
    ) == pytest.approx(2 * len(ids), rel=0.1)
