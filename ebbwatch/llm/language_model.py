"""Score documents with a neural language model trained on the full corpus.

Text is tokenised on ASCII whitespace with A to Z lower-cased, and an end-of-text token is appended; null text is
treated as empty. The log-bilinear model predicts each token's symbol (its vocabulary id). Every token that meets a
minimum count gets its own symbol and embeddings, so the model grows with the corpus. Rarer tokens share a symbol by
prefix. Within a shared symbol, probability is split by add-one smoothed counts, with one extra count reserved for all
unseen tokens. Probabilities are therefore normalised over the full corpus vocabulary.

The symbols are broadcast, and tasks exchange their embeddings through the shared checkpoint folder. Token counts
stay in a DataFrame: only those of the most frequent tokens are broadcast, and the rest are looked up with a join.
"""

import io
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.documents import use_small_batches, with_struct_fields
from ebbwatch.llm.log_bilinear import (
    SymbolClasses,
    LogBilinear,
    Optimiser,
    build_contexts,
)
from ebbwatch.llm.runs import bounds_from_lengths, run_sums
from ebbwatch.llm.words import Words, blocks, text_udf
from ebbwatch.session import cpu_bound_partition_count
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.scratch import materialise, create_scratch_folder

_END = b""
_END_SYMBOL = 0
_PREFIX_BYTES = 3
_LONGEST_BROADCAST_TOKEN = 64
_BLOCK_BYTES = 2 * 2**20
_COUNTS = pa.schema({"token": pa.binary(), "count": pa.int64()})
_CHANGES = "lane long, shard long, weight long, symbols binary, change binary"


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Each token seen at least ``min_count`` times gets a symbol, as does each prefix seen that often among the remaining
    tokens; one fallback symbol covers the rest. Training runs for one epoch, split into ``rounds``. Each round trains
    a model replica on every shard of about ``shard_tokens`` tokens, then averages each symbol's parameters over the
    replicas that updated it. ``broadcast_tokens`` affects only the query plan.
    """

    min_count: int = 5
    dimensions: int = 16
    rounds: int = 3
    shard_tokens: int = 2**20
    optimiser: Optimiser = Optimiser()
    broadcast_tokens: int = 2**18
    seed: int = 0


class _Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    ``numbers`` holds indices into ``distinct``, whose last entry is the end-of-text token.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        encoded = words.spellings().dictionary_encode()
        self.distinct = pa.concat_arrays(
            [encoded.dictionary.cast(pa.binary()), pa.array([_END])]
        )
        self.numbers = np.insert(
            encoded.indices.to_numpy(), words.bounds[1:], len(encoded.dictionary)
        )
        self.bounds = bounds_from_lengths(words.counts + 1)


@dataclass(frozen=True)
class _Vocabulary:
    """Symbols in id order: ``words``, ``prefixes``, then a fallback. ``masses`` holds their add-one smoothed counts."""

    words: pa.Array
    prefixes: pa.Array
    masses: np.ndarray

    def symbols(self, tokens: _Tokens) -> np.ndarray:
        token_prefixes = pc.binary_slice(
            tokens.distinct, 0, _PREFIX_BYTES
        ).dictionary_encode()
        prefix_ids = _places(token_prefixes.dictionary, self.prefixes)[
            token_prefixes.indices.to_numpy()
        ]
        word_ids = _places(tokens.distinct, self.words)
        return np.where(
            word_ids < len(self.words), word_ids, len(self.words) + prefix_ids
        )[tokens.numbers]


@dataclass(frozen=True)
class _StoredNetwork:
    """A network stored as a seeded initialisation plus deltas. ``steps`` lists each round's files in ``folder``."""

    classes: SymbolClasses
    settings: ModelSettings
    folder: Folder
    steps: list[list[str]] = field(default_factory=list)

    def load(self) -> LogBilinear:
        network = LogBilinear.new(
            self.classes.shares, self.settings.dimensions, self.settings.seed
        )
        for file_names in self.steps:
            for file_index, file_name in enumerate(file_names):
                with self.folder.open(file_name) as file:
                    buffer = io.BytesIO(file.read())
                symbols, delta = np.load(buffer), np.load(buffer)
                submodel = network.part(symbols)
                submodel.parameters += delta
                # Every file in a round holds the same position weight delta, so apply it only once.
                if file_index:
                    submodel.positions[:] = network.positions
                network.put(symbols, submodel)
        return network

    @cached_property
    def loaded(self) -> LogBilinear:
        """The network, loaded once per worker and reused across its tasks."""
        return self.load()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` holds each distinct training ``token`` and its ``count``."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    alphabet: _Vocabulary
    classes: SymbolClasses
    stored: _StoredNetwork
    settings: ModelSettings

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> "LanguageModel":
        """Count tokens and train on every row's full ``text``. Empty input gives a model uniform over its symbols."""
        use_small_batches(docs.sparkSession)
        docs = docs.select("doc_id", F.col("text").cast("string"))
        partial_counts = docs.select("text").mapInArrow(
            _count_tokens, "token binary, count long"
        )
        counts = materialise(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_distinct = counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        vocabulary = _build_vocabulary(counts, n_tokens + n_distinct, settings)
        classes = SymbolClasses(vocabulary.masses)
        stored = _train_network(docs, vocabulary, classes, n_tokens, settings)
        return cls(counts, n_tokens, n_distinct, vocabulary, classes, stored, settings)

    @property
    def network(self) -> LogBilinear:
        """The full network, loaded into this process for inspection. Not required for training or scoring."""
        return self.stored.load()

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full text, returning one row per input row regardless of id. Other columns are not read.

        - ``doc_id``, ``n_tokens`` and ``n_known`` (how many of those tokens were seen in training),
        - ``base_score``, the text's log10 probability under an add-one smoothed unigram model,
        - ``score``, its log10 probability under this model, and the per-token ``perplexity``.
        """
        doc_texts = docs.select("doc_id", F.col("text").cast("string"))
        scored = with_struct_fields(
            doc_texts, self._scorer(docs.sparkSession, F.col("text"))
        ).drop("text")
        scored = materialise(scored.withColumn("row", F.monotonically_increasing_id()))
        rare_token_stats = (
            scored.select("row", F.explode("rare").alias("token"))
            .join(self.counts, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
            )
        )
        log_sum = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
        score = log_sum + F.col("symbol_logs")
        return scored.join(rare_token_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            (
                log_sum
                - F.col("n_tokens")
                * math.log10(self.train_tokens + self.distinct_tokens + 1)
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def _scorer(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of partial scores, lacking only the counts of the text's ``rare`` tokens."""
        frequent = _select_frequent_tokens(self.counts, self.settings.broadcast_tokens)
        model_broadcast = spark.sparkContext.broadcast(
            (frequent, self.alphabet, self.stored)
        )
        fields = "n_tokens: long, known: long, logs: double, symbol_logs: double, rare: array<binary>"

        @text_udf(f"struct<{fields}>", _BLOCK_BYTES)
        def score_symbols(texts: pa.Array) -> pa.Array:
            frequent, vocabulary, stored = model_broadcast.value
            tokens = _Tokens(texts)
            symbols = vocabulary.symbols(tokens)
            contexts = build_contexts(symbols, tokens.bounds, _END_SYMBOL)
            log_probs = stored.loaded.log_probabilities(
                contexts, symbols, stored.classes
            )
            symbol_logs = (log_probs - np.log(vocabulary.masses[symbols])) / math.log(
                10
            )

            matches = pc.index_in(frequent["token"], tokens.distinct)
            counts = np.zeros(len(tokens.distinct))
            counts[matches.drop_null().to_numpy()] = (
                frequent["count"].filter(matches.is_valid()).to_numpy()
            )
            log_counts = np.log10(counts + 1)[tokens.numbers]
            n_tokens = np.diff(tokens.bounds)
            n_known = run_sums((log_counts > 0).astype(np.int64), tokens.bounds)
            rare_tokens = tokens.distinct.take(tokens.numbers[log_counts == 0])
            columns = {
                "n_tokens": n_tokens,
                "known": n_known,
                "logs": run_sums(log_counts, tokens.bounds),
                "symbol_logs": run_sums(symbol_logs, tokens.bounds),
                "rare": pa.ListArray.from_arrays(
                    bounds_from_lengths(n_tokens - n_known).astype(np.int32),
                    rare_tokens,
                ),
            }
            return pa.record_batch(columns).to_struct_array()

        return score_symbols(text)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, _BLOCK_BYTES):
        tokens = _Tokens(batch["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.numbers)}
        )


def _select_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Select at most ``limit`` frequent short tokens by count threshold, avoiding the merge task of a top-k query."""
    count_bucket = F.floor(4 * F.log2("count"))
    short_tokens = counts.where(F.length("token") <= _LONGEST_BROADCAST_TOKEN)
    min_bucket = math.inf
    running_total = 0
    for bucket, n_tokens in sorted(
        short_tokens.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_tokens) <= limit:
            min_bucket = bucket
    return short_tokens.where(count_bucket >= min_bucket).toArrow().cast(_COUNTS)


def _places(distinct: pa.Array, known: pa.Array) -> np.ndarray:
    """Return each value's index in ``known``, or ``len(known)`` if absent. Only ``distinct`` goes in a hash table."""
    matches = pc.index_in(known, distinct)
    indices = np.full(len(distinct), len(known), np.int32)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices


def _sort_in_class_order(counts: DataFrame) -> pa.Table:
    """Sort tokens by frequency bucket, then lexicographically, so that tokens in a class are similar in both."""
    table = counts.select("token", "count").toArrow().cast(_COUNTS)
    bucketed = table.append_column(
        "level", pa.array(np.log2(table["count"].to_numpy()) // 3)
    )
    return bucketed.sort_by([("level", "descending"), ("token", "ascending")])


def _build_vocabulary(
    counts: DataFrame, total_mass: int, settings: ModelSettings
) -> _Vocabulary:
    is_end = F.length("token") == 0
    count = F.col("count")
    end_count = counts.where(is_end).agg(F.sum("count")).first()[0] or 0
    frequent_words = _sort_in_class_order(
        counts.where(~is_end & (count >= settings.min_count))
    )
    rare_words = counts.where(~is_end & (count < settings.min_count))
    by_prefix = rare_words.groupBy(
        F.substring("token", 1, _PREFIX_BYTES).alias("token")
    )
    prefix_counts = by_prefix.agg(
        F.sum(count + 1).alias("count"), F.sum(count).alias("seen")
    )
    frequent_prefixes = _sort_in_class_order(
        prefix_counts.where(F.col("seen") >= settings.min_count)
    )
    masses = np.concatenate(
        [
            [end_count],
            frequent_words["count"].to_numpy(),
            frequent_prefixes["count"].to_numpy(),
        ]
    )
    fallback_mass = total_mass - masses.sum() - len(frequent_words) - bool(end_count)
    words = pa.concat_arrays([pa.array([_END]), *frequent_words["token"].chunks])
    return _Vocabulary(
        words,
        frequent_prefixes["token"].combine_chunks(),
        1.0 + np.append(masses, fallback_mass),
    )


def _train_network(
    docs: DataFrame,
    vocabulary: _Vocabulary,
    classes: SymbolClasses,
    n_tokens: int,
    settings: ModelSettings,
) -> _StoredNetwork:
    """Train the network, hashing documents into rounds and shards so the result is independent of storage layout."""
    sc = docs.sparkSession.sparkContext
    vocab_broadcast = sc.broadcast(vocabulary)

    @text_udf("array<int>", _BLOCK_BYTES)
    def encode_symbols(texts: pa.Array) -> pa.Array:
        tokens = _Tokens(texts)
        return pa.ListArray.from_arrays(
            tokens.bounds.astype(np.int32), vocab_broadcast.value.symbols(tokens)
        )

    stored = _StoredNetwork(
        classes,
        settings,
        Folder.at(docs.sparkSession, create_scratch_folder(docs.sparkSession)),
    )
    n_shards = max(math.ceil(n_tokens / settings.rounds / settings.shard_tokens), 1)
    n_tasks = max(cpu_bound_partition_count(docs.sparkSession), n_shards // 8)
    doc_hash = F.xxhash64(F.lit(settings.seed), "doc_id", "text")
    sharded = docs.select(
        "text",
        doc_hash.alias("lot"),
        F.pmod(doc_hash, F.lit(n_shards * settings.rounds)).alias("shard"),
    )
    for round_index in range(settings.rounds):
        round_docs = sharded.where(F.col("shard") % settings.rounds == round_index)
        encoded = round_docs.select(
            "shard", "lot", encode_symbols("text").alias("symbols")
        )
        optimiser = replace(
            settings.optimiser, rate=settings.optimiser.rate / 2**round_index
        )
        snapshot = sc.broadcast(stored)
        updates = _compute_shard_updates(
            encoded.repartition(n_tasks, "shard"),
            snapshot,
            optimiser,
            n_tasks,
            settings.seed,
        )
        _add_average(stored, updates)
        snapshot.destroy()
    vocab_broadcast.destroy()
    return stored


def _compute_shard_updates(
    shards: DataFrame, start: Broadcast, optimiser: Optimiser, n_buckets: int, seed: int
) -> DataFrame:
    """Train on each shard and return its parameter deltas, split by symbol into ``n_buckets`` (the ``lane`` column)."""

    def train_shard(shard: pa.Table) -> pa.Table:
        classes = start.value.classes
        network = start.value.loaded
        shard_id = shard["shard"][0].as_py()
        sequences = shard.sort_by("lot")["symbols"].combine_chunks()
        symbols = sequences.flatten().to_numpy()
        bounds = bounds_from_lengths(sequences.value_lengths().to_numpy())
        contexts = build_contexts(symbols, bounds, _END_SYMBOL)
        active_symbols, delta = network.trained(
            contexts, symbols, classes, optimiser, [seed, shard_id]
        )
        delta.parameters -= network.part(active_symbols).parameters
        bucket = active_symbols % n_buckets
        bucket_rows = np.split(
            np.argsort(bucket, kind="stable"),
            np.cumsum(np.bincount(bucket, minlength=n_buckets))[:-1],
        )
        columns = {
            "lane": np.arange(n_buckets),
            "shard": [shard_id] * n_buckets,
            "weight": [len(symbols)] * n_buckets,
            "symbols": [
                active_symbols[rows].astype(np.int32).tobytes() for rows in bucket_rows
            ],
            "change": [
                delta.part(rows).parameters.astype(np.float16).tobytes()
                for rows in bucket_rows
            ],
        }
        return pa.table(columns)

    return shards.groupBy("shard").applyInArrow(train_shard, _CHANGES)


def _add_average(stored: _StoredNetwork, changes: DataFrame) -> None:
    """Update each symbol by the weighted mean of its deltas. Shards are summed in order for a deterministic result."""
    folder = stored.folder
    dimensions = stored.settings.dimensions

    def write_mean_deltas(bucket: pa.Table) -> pa.Table:
        shards = bucket.sort_by("shard").to_pylist()
        symbols_by_shard = [
            np.frombuffer(shard["symbols"], np.int32) for shard in shards
        ]
        symbols = np.unique(np.concatenate(symbols_by_shard))
        sums = LogBilinear.zeros(np.ones(len(symbols)), dimensions)
        weights, total_weight = np.zeros((len(symbols), 1), np.float32), np.float32(0)
        for shard, shard_symbols in zip(shards, symbols_by_shard):
            rows = np.searchsorted(symbols, shard_symbols)
            submodel = sums.part(rows)
            submodel.parameters += shard["weight"] * np.frombuffer(
                shard["change"], np.float16
            ).astype(np.float32)
            sums.put(rows, submodel)
            weights[rows, 0] += shard["weight"]
            total_weight += shard["weight"]
        means = [
            table / weight
            for table, weight in zip(
                sums.tables, (weights, weights, weights, total_weight)
            )
        ]
        # Each task attempt uses a unique file name, so output from a failed attempt is never read.
        file_name, buffer = uuid.uuid4().hex, io.BytesIO()
        np.save(buffer, symbols)
        np.save(buffer, np.concatenate(means, axis=None).astype(np.float16))
        folder.write(file_name, pa.py_buffer(buffer.getvalue()))
        return pa.table({"name": [file_name]})

    file_names_rdd = (
        changes.groupBy("lane").applyInArrow(write_mean_deltas, "name string").rdd
    )
    stored.steps.append([file_name for (file_name,) in file_names_rdd.collect()])
    # A round's shuffle files are about as large as the corpus and would otherwise stay on disk through all rounds.
    file_names_rdd.cleanShuffleDependencies(blocking=True)
