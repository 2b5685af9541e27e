"""Five-stage pipeline that turns raw documents into a training mixture. Each stage reads the previous one's output.

A stage takes a session, the input documents and the directory of the ``documents``, ``labels`` and ``benchmark``
tables. All but the last preserve the input columns, including extra ones. Null and empty texts pass through them,
texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.llm.decontamination import drop_contaminated
from ebbwatch.llm.jaccard_join import JaccardJoin
from ebbwatch.llm.mixing import sample_mixture, with_topic
from ebbwatch.llm.pii import replace_pii
from ebbwatch.llm.queries import surrogate_secret, toxicity_classifier
from ebbwatch.llm.toxicity import drop_toxic
from ebbwatch.sources.scratch import create_scratch_folder, scratch_scope
from ebbwatch.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_classifier(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and drop duplicate rows. All rows with a null id are kept."""
    return JaccardJoin(docs).survivors()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped."""
    return replace_pii(docs, surrogate_secret(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic.

    Adds the columns ``topic``, ``copies``, ``rate`` and ``n_tokens``, overwriting any that already exist.
    """
    return sample_mixture(with_topic(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs
