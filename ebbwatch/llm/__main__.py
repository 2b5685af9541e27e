"""Run a corpus operator from the command line, reading Parquet tables and writing a new one."""

from pyspark.sql import DataFrame, SparkSession
from ebbwatch.llm import decontamination, mixing, passages, pii, toxicity, warc
from ebbwatch.llm.jaccard_join import JaccardJoin
from ebbwatch.llm.language_model import LanguageModel, ModelSettings
from ebbwatch.llm.main_text import extract_main_text
from ebbwatch.llm.neighbours import SearchSettings, VectorSearch
from ebbwatch.llm.queries import SECRET_SETTING
from ebbwatch.llm.shingle_sets import Similarity


def archive_pages(spark: SparkSession, pages: str, folder: str) -> DataFrame:
    """Write pages to WARC archives in a folder."""
    return warc.write_archives(spark.read.parquet(pages), folder)


def read_archives(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load and verify the records of all WARC archives in a folder."""
    records = _write_and_reload(
        warc.read_archives(warc.list_archives(spark, folder)), output
    )
    return records.groupBy("record_type", "problem").count()


def extract_text(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Replace each page's HTML with its extracted main text."""
    return _write_and_reload(
        extract_main_text(spark.read.parquet(pages)).drop("html"), output
    )


def drop_toxic(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    threshold: float = toxicity.THRESHOLD,
) -> DataFrame:
    """Train a classifier on the labelled documents and drop all documents classified as toxic."""
    docs = spark.read.parquet(documents)
    classifier = toxicity.fit_toxicity(docs, spark.read.parquet(labels))
    return _write_and_reload(toxicity.drop_toxic(docs, classifier, threshold), output)


def drop_near_copies(
    spark: SparkSession, documents: str, output: str, alike: Similarity = Similarity()
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return _write_and_reload(
        JaccardJoin(spark.read.parquet(documents), alike).survivors(), output
    )


def cut_repeats(
    spark: SparkSession,
    documents: str,
    output: str,
    rules: passages.PassageRules = passages.PassageRules(),
) -> DataFrame:
    """Remove long passages that already appear in an earlier document."""
    return _write_and_reload(
        passages.remove_repeated_passages(spark.read.parquet(documents), rules), output
    )


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    spans: bool = False,
) -> DataFrame:
    """Drop documents that contain benchmark text, or with --spans remove only the matching text."""
    remove = (
        decontamination.cut_contamination
        if spans
        else decontamination.drop_contaminated
    )
    return _write_and_reload(
        remove(spark.read.parquet(documents), spark.read.parquet(benchmark)), output
    )


def replace_pii(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Replace PII with surrogate values. Requires the Spark config spark.ebbwatch.pii.secret."""
    return _write_and_reload(
        pii.replace_pii(spark.read.parquet(documents), spark.conf.get(SECRET_SETTING)),
        output,
    )


def score_fluency(
    spark: SparkSession,
    training: str,
    documents: str,
    output: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit a language model on the training set and compute each document's log-probability and perplexity."""
    model = LanguageModel.fit(spark.read.parquet(training), settings)
    return _write_and_reload(model.score(spark.read.parquet(documents)), output)


def find_neighbours(
    spark: SparkSession,
    embeddings: str,
    queries: str,
    output: str,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the nearest embeddings for each query."""
    return _write_and_reload(
        VectorSearch(spark.read.parquet(embeddings), settings).nearest(
            spark.read.parquet(queries)
        ),
        output,
    )


def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    budget: float = 0.5,
    max_rate: float = 1.0,
) -> DataFrame:
    """Sample a fraction of the tokens to rebalance sources, languages and topics."""
    mixture = mixing.Mixture(budget=budget, max_rate=max_rate)
    return _write_and_reload(
        mixing.sample_mixture(
            mixing.with_topic(spark.read.parquet(documents)), mixture
        ),
        output,
    )


def _write_and_reload(df: DataFrame, output: str) -> DataFrame:
    df.write.parquet(output)
    return df.sparkSession.read.schema(df.schema).parquet(output)


COMMANDS = (
    archive_pages,
    read_archives,
    extract_text,
    drop_toxic,
    drop_near_copies,
    cut_repeats,
    decontaminate,
    replace_pii,
    score_fluency,
    find_neighbours,
    mix,
)
