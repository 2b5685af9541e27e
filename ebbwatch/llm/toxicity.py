"""Document toxicity scoring with a bag-of-subwords classifier trained on a bounded sample of labelled documents."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.documents import (
    select_texts_with_id,
    unique_column_name,
    use_small_batches,
)
from ebbwatch.llm.runs import bounds_from_lengths
from ebbwatch.llm.subword_classifier import (
    BUCKETS,
    Bags,
    TrainingExamples,
    SubwordBags,
    SubwordClassifier,
    TrainingSettings,
    build_bucket_index,
)
from ebbwatch.llm.words import blocks, text_udf
from ebbwatch.sources.scratch import materialise

THRESHOLD = 0.3

# Number of texts per training block. Processing the sample in blocks keeps temporary arrays small.
_BLOCK_EXAMPLES = 128


@dataclass(frozen=True)
class ToxicitySettings:
    """Sampling, feature selection and training settings for the classifier.

    For each label, up to ``sample_rows`` untruncated texts totalling at most ``sample_bytes`` are sampled by a hash
    of their ids and weighted to represent all rows with that label. The top ``subwords`` most discriminative subwords
    get an embedding, provided that their G statistic exceeds ``least_evidence`` (6.63 is the 1% significance level).
    """

    sample_rows: int = 6000
    sample_bytes: int = 20 * 2**20
    subwords: int = 8192
    least_evidence: float = 6.63
    training: TrainingSettings = TrainingSettings()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> SubwordClassifier:
    """Train a classifier on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids and labels are ignored. Duplicate ids count once, as toxic if any of their labels is toxic. Unless both
    classes are present, every text gets the same score, which is 0.1 if there are no labels at all.
    """
    use_small_batches(docs.sparkSession)
    sample = _sample_training_texts(select_texts_with_id(docs), labels, settings)
    buckets = _select_informative_subwords(sample, settings)

    @text_udf("struct<rows: array<int>, weights: array<float>>")
    def featurise(texts: pa.Array) -> pa.Array:
        bags = SubwordBags(texts).shares(build_bucket_index(buckets))
        columns = (bags.rows.astype(np.int32), bags.weights.astype(np.float32))
        list_arrays = [
            pa.ListArray.from_arrays(bags.bounds.astype(np.int32), column)
            for column in columns
        ]
        return pa.StructArray.from_arrays(list_arrays, ["rows", "weights"])

    table = (
        sample.orderBy("doc_id")
        .select("toxic", "weight", featurise("text").alias("bag"))
        .toArrow()
    )
    examples = [
        _build_examples(table.slice(start, _BLOCK_EXAMPLES))
        for start in range(0, len(table), _BLOCK_EXAMPLES)
    ]
    return SubwordClassifier.fit(buckets, examples, settings.training)


def score_toxicity(
    docs: DataFrame, classifier: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` (the full text's toxicity probability) and ``predicted`` (1 if ``score >= threshold``).

    A row's score depends only on its text. Null and empty texts score the same as a text with no selected subwords.
    """
    scored = docs.withColumn("score", _toxicity_probability(classifier))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, classifier: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, _toxicity_probability(classifier))
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _toxicity_probability(classifier: SubwordClassifier) -> Column:
    @text_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.probabilities(texts))

    return toxicity(F.col("text").cast("string"))


def _build_examples(block: pa.Table) -> TrainingExamples:
    rows, weights = block.combine_chunks()["bag"].chunk(0).flatten()
    bags = Bags(
        bounds_from_lengths(rows.value_lengths().to_numpy()),
        rows.flatten().to_numpy(),
        weights.flatten().to_numpy(),
    )
    return TrainingExamples(bags, block["toxic"].to_numpy(), block["weight"].to_numpy())


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    sizes = texts.groupBy("doc_id").agg(
        F.coalesce(F.max(F.octet_length("text")), F.lit(0)).alias("size")
    )
    labelled = materialise(
        sizes.join(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
        )
    )
    sampled_rows = []
    for label, class_count in labelled.groupBy("toxic").count().collect():
        candidates = labelled.where(F.col("toxic") == label).orderBy(
            F.xxhash64(F.lit(settings.training.seed), "doc_id")
        )
        ids, remaining_bytes = [], settings.sample_bytes
        for doc_id, size, _ in candidates.take(settings.sample_rows):
            if size <= remaining_bytes:
                ids.append(doc_id)
                remaining_bytes -= size
        sampled_rows += [
            {"doc_id": doc_id, "toxic": label, "weight": class_count / len(ids)}
            for doc_id in ids
        ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "toxic": pa.int32(), "weight": pa.float64()}
    )
    sampled_labels = texts.sparkSession.createDataFrame(
        pa.Table.from_pylist(sampled_rows, schema)
    )
    sampled_texts = texts.join(F.broadcast(sampled_labels), "doc_id")
    return materialise(
        sampled_texts.groupBy(*schema.names).agg(F.max("text").alias("text"))
    )


def _select_informative_subwords(
    sample: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    """Return the hash buckets that best separate toxic from clean texts, ranked by the G-test of independence."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, BUCKETS), np.int32)
        for block in blocks(batches):
            text_indices, buckets, _ = SubwordBags(block["text"]).counts()
            np.add.at(
                doc_freqs.ravel(),
                block["toxic"].to_numpy()[text_indices] * BUCKETS + buckets,
                np.int32(1),
            )
        seen = np.flatnonzero(doc_freqs.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": doc_freqs[0, seen], "toxic": doc_freqs[1, seen]}
        )

    def total_entropy(*counts: Column) -> Column:
        """Return the entropy of the counts multiplied by their sum."""
        return sum(
            count
            * F.log(F.greatest(sum(counts), F.lit(1)) / F.greatest(count, F.lit(1)))
            for count in counts
        )

    total_clean, total_toxic = map(
        F.lit, sample.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )
    clean, toxic = F.sum("clean"), F.sum("toxic")
    g_stat = 2 * (
        total_entropy(total_clean, total_toxic)
        - total_entropy(clean, toxic)
        - total_entropy(total_clean - clean, total_toxic - toxic)
    )
    partial_counts = sample.select("text", "toxic").mapInArrow(
        count_doc_freqs, "bucket long, clean int, toxic int"
    )
    bucket_stats = partial_counts.groupBy("bucket").agg(g_stat.alias("evidence"))
    significant = bucket_stats.where(
        F.col("evidence") > settings.least_evidence
    ).orderBy(F.desc("evidence"), "bucket")
    return significant.limit(settings.subwords).toArrow()["bucket"].to_numpy()
