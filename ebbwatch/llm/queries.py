"""Queries that run the corpus operators with production settings on the full tables in a data directory.

The tables are ``documents``, their ``labels``, ``benchmark`` items, web ``pages`` and ``embeddings``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm import (
    decontamination,
    main_text,
    mixing,
    passages,
    pii,
    toxicity,
    warc,
)
from ebbwatch.llm.documents import held_out
from ebbwatch.llm.jaccard_join import JaccardJoin
from ebbwatch.llm.language_model import LanguageModel
from ebbwatch.llm.neighbours import VectorSearch
from ebbwatch.llm.subword_classifier import SubwordClassifier
from ebbwatch.sources.scratch import create_scratch_folder
from ebbwatch.sources.tables import read_table

SECRET_SETTING = "spark.ebbwatch.pii.secret"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_classifier(spark, data_dir)
    )
    return scored.select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", "predicted"
    )


def toxicity_classifier(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train the toxicity classifier on 75% of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~held_out(4, 2))
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.75."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, then read back and index the records."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), create_scratch_folder(spark)
    )
    return warc.build_page_index(warc.read_archives(archives)).drop("url", "offset")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the corpus by token count, rebalancing sources, languages and topics."""
    return mixing.sample_mixture(
        mixing.with_topic(read_table(spark, data_dir, "documents"))
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report the removed spans."""
    deduplicated = passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_words", "n_removed", "spans")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorSearch(embeddings).nearest(embeddings.where("vec_id % 100 = 0"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and neural models trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(7, 2)
    model = LanguageModel.fit(docs.where(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    columns = [
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return model.score(docs).select(*columns, "perplexity")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates."""
    replaced = pii.replace_pii(
        read_table(spark, data_dir, "documents"), surrogate_secret(spark), "n_replaced"
    )
    return replaced.select("doc_id", "text", "n_replaced")


def surrogate_secret(spark: SparkSession) -> str:
    """Read the surrogate secret from the session config. The default is public, so it is unsafe for sensitive data."""
    return spark.conf.get(SECRET_SETTING, "not a secret")
