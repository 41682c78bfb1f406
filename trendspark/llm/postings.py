"""Find the few ``(node, filter)`` postings that share a filter key, without shuffling one row per posting.

Each batch of postings is bucketed by filter key and shuffled in packed blocks, at six bytes per posting. Each bucket is
then sorted to find duplicate keys. When a key repeats within a batch, only two of its postings go to its bucket. The
rest are flagged as known duplicates (``settled``) and sent to a salted bucket that passes them through, so hot keys
cannot skew a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendspark.llm.arrays import (
    flatten,
    list_lengths,
    mix64,
    to_list_array,
    find_run_bounds,
)
from trendspark.llm.tasks import Columns, map_batches, map_groups

POSTINGS_PER_BATCH = 1 << 19

# Parallel arrays of node ids and unsigned 64-bit filter hashes.
Postings = tuple[np.ndarray, np.ndarray]

_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "settled": pa.bool_(),
        "filter_head": pa.int64(),
        "node_head": pa.int64(),
        "filter_tails": pa.list_(pa.int32()),
        "node_tails": pa.list_(pa.int16()),
    }
)
_POSTING_SCHEMA = pa.schema({"node": pa.int64(), "filter": pa.int64()})


def find_shared_postings(
    df: DataFrame,
    generate_postings: Callable[[Iterator[pa.RecordBatch]], Iterable[Postings]],
    buckets: int,
) -> DataFrame:
    """Apply ``generate_postings`` to ``df`` and return the ``(node, filter)`` rows whose filter occurs more than once.

    Filter hashes are truncated to a bucket id plus 32 bits. Equal filters still match, but a few others may collide.
    Packing is most efficient when the node ids within a task are close together.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _pack_shuffle_blocks(nodes, filters, buckets)
            for nodes, filters in _rebatch_postings(generate_postings(batches))
        )

    return map_groups(
        map_batches(df, pack_partition, _SHUFFLE_BLOCK_SCHEMA),
        "bucket",
        _drop_singleton_postings,
        _POSTING_SCHEMA,
    )


def _rebatch_postings(postings: Iterable[Postings]) -> Iterator[Postings]:
    buffer, count = [], 0
    for batch in postings:
        buffer.append(batch)
        count += len(batch[0])
        if count >= POSTINGS_PER_BATCH:
            yield _concat_postings(buffer)
            buffer, count = [], 0
    if count:
        yield _concat_postings(buffer)


def _concat_postings(batches: list[Postings]) -> Postings:
    return tuple(map(np.concatenate, zip(*batches)))


def _pack_shuffle_blocks(
    nodes: np.ndarray, hashes: np.ndarray, buckets: int
) -> Columns:
    filters = (hashes % np.uint64(buckets << 32)).view(np.int64)
    order = filters.argsort()
    nodes = nodes[order]
    filters = filters[order]
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[2:] = filters[2:] == filters[:-2]
    # A stable sort keeps each bucket's filters contiguous.
    order = (2 * (nodes >> 16) + is_duplicate).argsort(kind="stable")
    nodes = nodes[order]
    filters = filters[order]
    is_duplicate = is_duplicate[order]
    bounds = find_run_bounds(nodes >> 16, filters >> 32, is_duplicate)
    block_starts = bounds[:-1]
    salted_buckets = (
        mix64(filters[block_starts] + nodes[block_starts]).view(np.int64) % buckets
    )
    return {
        "bucket": np.where(
            is_duplicate[block_starts], salted_buckets, filters[block_starts] >> 32
        ),
        "settled": is_duplicate[block_starts],
        "filter_head": filters[block_starts] >> 32,
        "node_head": nodes[block_starts] >> 16,
        "filter_tails": to_list_array(filters.astype(np.int32), bounds),
        "node_tails": to_list_array(nodes.astype(np.int16), bounds),
    }


def _unpack_shuffle_blocks(blocks: pa.RecordBatch) -> Postings:
    lengths = list_lengths(blocks["node_tails"])
    nodes = blocks["node_head"].to_numpy().repeat(lengths) << 16 | flatten(
        blocks["node_tails"]
    ).view(np.uint16)
    filters = blocks["filter_head"].to_numpy().repeat(lengths) << 32 | flatten(
        blocks["filter_tails"]
    ).view(np.uint32)
    return nodes, filters


def _drop_singleton_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    candidates = []
    for batch in batches:
        is_duplicate = batch["settled"].to_numpy(zero_copy_only=False)
        yield dict(
            zip(
                _POSTING_SCHEMA.names,
                _unpack_shuffle_blocks(batch.filter(is_duplicate)),
            )
        )
        candidates.append(_unpack_shuffle_blocks(batch.filter(~is_duplicate)))
    nodes, filters = _concat_postings(candidates)
    order = filters.argsort()
    counts = np.diff(find_run_bounds(filters[order]))
    duplicate_indices = order[(counts > 1).repeat(counts)]
    yield {"node": nodes[duplicate_indices], "filter": filters[duplicate_indices]}
