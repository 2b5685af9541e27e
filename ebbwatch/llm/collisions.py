"""Find duplicate hashed keys at a scale of roughly one key per word of a corpus.

One row per key would shuffle several times the corpus's size. Instead, postings are packed into binary blocks, one
per key range, and byte-transposed so that shuffle compression removes nearly everything but the random bytes.

Each task first runs a map-side combine: one posting per key is sent to that key's range with the local count, while
the duplicates are distributed evenly and get their result from a join. This avoids data skew from hot keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbwatch.llm.runs import mix64, sequence_indices, run_bounds
from ebbwatch.session import cpu_bound_partition_count
from ebbwatch.sources.scratch import materialise

POSTINGS_PER_RANGE = 2**19
FANOUT = 2048

_MIN_RANGES = 256
_RANGES_PER_TASK = 8
_POSTING_DTYPE = np.dtype(
    [("key", "<u8"), ("owner", "<i8"), ("place", "<i4"), ("count", "<i4")]
)
_PACKED_POSTINGS_SCHEMA = "key_range long, postings binary"
_COLLISION_SCHEMA = "owner long, place int, holders long, leader long, key long"

Batches = Iterable[pa.RecordBatch]


def build_postings(
    keys: np.ndarray, owner_ids: np.ndarray, positions: np.ndarray | int = 0
) -> np.ndarray:
    """Build postings from uniformly distributed uint64 keys, their owner IDs and their positions within each owner."""
    records = np.zeros(len(keys), _POSTING_DTYPE)
    records["key"], records["owner"], records["place"] = keys, owner_ids, positions
    return records


def find_shared_keys(
    df: DataFrame,
    generate_postings: Callable[[Batches], Iterable[np.ndarray]],
    expected: int,
    whole_keys: bool = True,
    range_postings: int = POSTINGS_PER_RANGE,
    fanout: int = FANOUT,
) -> DataFrame:
    """Return the ``owner`` and ``place`` of every posting whose key occurs more than once.

    Each row also has the key's posting count (``holders``) and minimum owner ID (``leader``).

    ``generate_postings`` yields about ``expected`` postings (see :func:`build_postings`) across all of ``df``. Each
    task buffers about ``range_postings`` at a time and partitions them into at most ``fanout`` blocks. If there are
    more key ranges than that, additional shuffle stages are used.

    If ``whole_keys`` is false, keys are truncated and about one in 2,000 is a false positive. This is suitable for
    generating candidates that are verified later.
    """
    required_ranges = math.ceil(expected / range_postings)
    total_ranges = max(required_ranges, _MIN_RANGES)
    dropped_bits = (
        0 if whole_keys else max(64 - 30 - (total_ranges - 1).bit_length(), 0)
    )
    num_partitions = max(
        cpu_bound_partition_count(df.sparkSession), required_ranges // _RANGES_PER_TASK
    )

    def combine_and_pack(num_ranges: int, batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(generate_postings(batches), range_postings):
            chunk["key"] = chunk["key"] >> dropped_bits << dropped_bits
            yield _pack_postings(_combine_postings(chunk), num_ranges)

    def repack(num_ranges: int, batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            _pack_postings(chunk, num_ranges)
            for chunk in _iter_chunks(_opened(batches), range_postings)
        )

    stage_ranges = min(total_ranges, fanout)
    packed_df = df.mapInArrow(
        partial(combine_and_pack, stage_ranges), _PACKED_POSTINGS_SCHEMA
    ).repartition(num_partitions, "key_range")
    while stage_ranges < total_ranges:
        stage_ranges = min(total_ranges, stage_ranges * fanout)
        packed_df = packed_df.mapInArrow(
            partial(repack, stage_ranges), _PACKED_POSTINGS_SCHEMA
        ).repartition(num_partitions, "key_range")

    collisions_df = materialise(
        packed_df.groupBy("key_range").applyInArrow(
            _find_range_collisions, _COLLISION_SCHEMA
        )
    )
    resolved_df = collisions_df.where("holders IS NOT NULL")
    duplicates_df = collisions_df.where("holders IS NULL").select(
        "key", "owner", "place"
    )
    joined_df = duplicates_df.join(
        resolved_df.select("key", "holders", "leader"), "key"
    )
    return resolved_df.unionByName(joined_df).drop("key")


def _iter_chunks(arrays: Iterable[np.ndarray], chunk_size: int) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= chunk_size:
            chunk = np.concatenate(buffer)
            buffer = []
            count = 0
            yield chunk
    if count:
        yield np.concatenate(buffer)


def _combine_postings(records: np.ndarray) -> np.ndarray:
    """Store each key's count on one posting with its minimum owner ID. The duplicates keep a count of 0."""
    records = records.take(np.argsort(records["key"]))
    bounds = run_bounds(records["key"])
    group_ids = sequence_indices(np.diff(bounds))
    min_owner_indices = np.flatnonzero(
        records["owner"]
        == np.minimum.reduceat(records["owner"], bounds[:-1])[group_ids]
    )
    records["count"][
        min_owner_indices[run_bounds(group_ids[min_owner_indices])[:-1]]
    ] = np.diff(bounds)
    return records


def _pack_postings(records: np.ndarray, num_ranges: int) -> pa.RecordBatch:
    partition_hash = np.where(
        records["count"] > 0, records["key"], mix64(records["owner"].view(np.uint64))
    )
    key_range = ((partition_hash >> 32) * num_ranges >> 32).astype(
        np.min_scalar_type(num_ranges)
    )
    order = np.argsort(key_range, kind="stable")
    byte_matrix = records.take(order).view(np.uint8).reshape(len(records), -1)
    key_range = key_range[order]
    bounds = run_bounds(key_range)
    blocks = [part.T.tobytes() for part in np.split(byte_matrix, bounds[1:-1])]
    return pa.record_batch(
        {"key_range": key_range[bounds[:-1]].astype(np.int64), "postings": blocks}
    )


def _opened(batches: Batches) -> Iterator[np.ndarray]:
    for block in (block for batch in batches for block in batch["postings"]):
        yield np.frombuffer(block.as_buffer(), np.uint8).reshape(
            _POSTING_DTYPE.itemsize, -1
        ).T.ravel().view(_POSTING_DTYPE)


def _find_range_collisions(parcels: pa.Table) -> pa.Table:
    """Compute the posting count and minimum owner ID of each shared key in a key range.

    Duplicates from the map-side combine pass through with their join key, which is also set on one resolved row.
    """
    records = np.concatenate(list(_opened(parcels.to_batches())))
    duplicates = records[records["count"] == 0]
    combined_indices = np.flatnonzero(records["count"])
    records = records.take(
        combined_indices[np.argsort(records["key"][combined_indices])]
    )
    bounds = run_bounds(records["key"])
    key_counts = np.add.reduceat(records["count"], bounds[:-1], dtype=np.int64)
    min_owners = np.minimum.reduceat(records["owner"], bounds[:-1])
    group_ids = sequence_indices(np.diff(bounds))
    shared_indices = np.flatnonzero(key_counts[group_ids] > 1)
    records = records.take(shared_indices)
    group_ids = group_ids[shared_indices]
    needs_join_key = (shared_indices == bounds[group_ids]) & (
        key_counts > np.diff(bounds)
    )[group_ids]

    def build_table(postings: np.ndarray, **columns: pa.Array | np.ndarray) -> pa.Table:
        return pa.table(
            {"owner": postings["owner"], "place": postings["place"], **columns}
        )

    join_keys = pa.array(records["key"].astype(np.int64), mask=~needs_join_key)
    nulls = pa.nulls(len(duplicates), pa.int64())
    duplicates_table = build_table(
        duplicates, holders=nulls, leader=nulls, key=duplicates["key"].astype(np.int64)
    )
    return pa.concat_tables(
        [
            build_table(
                records,
                holders=key_counts[group_ids],
                leader=min_owners[group_ids],
                key=join_keys,
            ),
            duplicates_table,
        ]
    )
