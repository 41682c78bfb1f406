"""Compact shingle sets that are cheap to shuffle and still give exact intersection sizes.

Shingles that occur in exactly the same documents are interchangeable, so they are merged into one *atom* weighted by
their count. Two near-duplicates that share a thousand shingles share one atom. A shingle unique to one document counts
towards that document's size but is not stored.

Texts are read in batches and never shuffled. Each text batch sends every distinct shingle to a hash bucket once,
regardless of its document frequency. The buckets assign atom IDs, which are regrouped by text batch to build profiles.
A hot shingle would still reach its bucket from every batch and cause skew, so it skips bucketing and forms its own atom.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from trendspark.llm.arrays import (
    distinct,
    flatten,
    list_lengths,
    find_matching_indices,
    mix64,
    to_list_array,
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    records,
    find_run_bounds,
    hash_sequences,
)
from trendspark.llm.balancing import SkewSettings, is_hot_hash
from trendspark.llm.tasks import (
    Columns,
    bucket_count,
    map_batches,
    map_groups,
    iter_text_batches,
)
from trendspark.llm.words import NON_WHITESPACE, TokenizedTexts

TEXT_BYTES_PER_BATCH = 4 << 20
TEXT_BYTES_PER_BUCKET = 4 << 20

_MAX_DOC_FREQUENCY = np.iinfo(np.int32).max
_LONGS = pa.list_(pa.int64())
_INTS = pa.list_(pa.int32())
_DOCUMENT_FIELDS = {
    "row": pa.int64(),
    "doc_id": pa.int64(),
    "text_hash": pa.int64(),
    "size": pa.int64(),
}
# ``portion`` is the text batch ID, ``groups`` identify sets of documents within that batch, and ``holders`` are document
# frequencies. ``hashes`` holds shingles in the first shuffle and atoms in the second. One block per text batch, with a
# negative bucket, carries the document metadata (``roster``) and the atoms of its hot shingles through both shuffles.
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "portion": pa.int64(),
        "hashes": _LONGS,
        "groups": _INTS,
        "holders": _INTS,
        "weights": _INTS,
        "roster": pa.list_(pa.struct({**_DOCUMENT_FIELDS, "groups": _INTS})),
    }
)
_PROFILE_SCHEMA = pa.schema(
    {
        **_DOCUMENT_FIELDS,
        "twin": pa.binary(),
        "atoms": _LONGS,
        "weights": _INTS,
        "leading": pa.int32(),
    }
)


def build_shingle_profiles(
    docs: DataFrame, shingle_words: int, percent: int, balancing: SkewSettings
) -> DataFrame:
    """Build one profile per document for a Jaccard threshold of ``percent``. Materialise the result before reusing it.

    ``row`` is a unique ID and ``size`` is the number of distinct shingles. ``atoms`` and ``weights`` list the shared
    shingles, rarest first. ``leading`` is the prefix-filter length: similar documents share an atom in their prefixes.
    Documents with the same ``twin`` signature meet the threshold with each other and are equally similar to any other
    document. A document with too few shared shingles to meet the threshold has no atoms and a null ``twin``.
    """
    texts_df = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    buckets = bucket_count(docs, TEXT_BYTES_PER_BUCKET)
    hot_hashes = balancing.common_hashes(
        docs, partial(_list_document_shingles, length=shingle_words)
    )
    emit_postings = partial(
        _emit_shingle_postings, length=shingle_words, common=hot_hashes, buckets=buckets
    )
    # Sort so that a retried task produces the same text batches.
    postings_df = map_batches(
        texts_df.sortWithinPartitions("text_hash", "doc_id"),
        emit_postings,
        _SHUFFLE_BLOCK_SCHEMA,
    )
    atoms_df = map_groups(postings_df, "bucket", _assign_atoms, _SHUFFLE_BLOCK_SCHEMA)
    return map_groups(
        atoms_df,
        "portion",
        partial(_assemble_profiles, percent=percent),
        _PROFILE_SCHEMA,
    )


def _build_shingle_index(
    texts: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an inverted index: distinct shingles, concatenated posting lists of text indices, and list offsets."""
    words = TokenizedTexts.of(texts, NON_WHITESPACE, lower=True)
    shingle_lengths = np.minimum(words.counts, length)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    text_idx = get_segment_ids(shingle_counts)
    hashes = hash_sequences(
        words.hashes(),
        concat_ranges(words.bounds[:-1], shingle_counts),
        shingle_lengths[text_idx],
    )
    shingles, shingle_idx = np.unique(hashes, return_inverse=True)
    postings = distinct(shingle_idx << 32 | text_idx)
    return shingles, postings & 0xFFFFFFFF, find_run_bounds(postings >> 32)


def _list_document_shingles(texts: list[bytes], length: int) -> np.ndarray:
    """Return each shingle hash once per text that contains it."""
    shingles, _, bounds = _build_shingle_index(texts, length)
    return np.repeat(shingles, np.diff(bounds))


def _emit_shingle_postings(
    batches: Iterator[pa.RecordBatch], length: int, common: Broadcast, buckets: int
) -> Iterator[Columns]:
    row_id_counter = count(TaskContext.get().partitionId() << 33)
    for batch in batches:
        for row_slice, texts in iter_text_batches(batch["text"], TEXT_BYTES_PER_BATCH):
            row_ids = np.fromiter(row_id_counter, np.int64, len(texts))
            doc_columns = {
                "row": row_ids,
                "doc_id": batch["doc_id"][row_slice],
                "text_hash": batch["text_hash"][row_slice],
            }
            yield from _emit_batch_postings(
                doc_columns, texts, length, common.value, buckets
            )


def _emit_batch_postings(
    doc_columns: Columns,
    texts: list[bytes],
    length: int,
    common: np.ndarray,
    buckets: int,
) -> Iterator[Columns]:
    """Yield one shuffle block per bucket, then the document metadata block. The batch ID is its first row ID."""
    shingles, doc_idx, bounds = _build_shingle_index(texts, length)
    doc_freqs = np.diff(bounds)
    batch_id = doc_columns["row"][:1]
    doc_set_hashes, group_ids = np.unique(
        np.add.reduceat(mix64(doc_idx), bounds[:-1]), return_inverse=True
    )

    is_hot = is_hot_hash(shingles, common)
    bucket_ids = (shingles[~is_hot] // np.uint64((1 << 64) // buckets + 1)).astype(
        np.int64
    )
    bucket_bounds = find_run_bounds(bucket_ids)
    yield _fill_missing_columns(
        bucket=bucket_ids[bucket_bounds[:-1]],
        portion=batch_id.repeat(len(bucket_bounds) - 1),
        hashes=to_list_array(shingles[~is_hot].view(np.int64), bucket_bounds),
        groups=to_list_array(group_ids[~is_hot], bucket_bounds),
        holders=to_list_array(doc_freqs[~is_hot], bucket_bounds),
    )

    rep_idx = np.empty(len(doc_set_hashes), np.int64)
    rep_idx[group_ids] = np.arange(len(group_ids))
    members = np.sort(
        doc_idx[concat_ranges(bounds[rep_idx], doc_freqs[rep_idx])] << 32
        | get_segment_ids(doc_freqs[rep_idx])
    )
    doc_groups = to_list_array(
        members & 0xFFFFFFFF,
        lengths_to_offsets(np.bincount(members >> 32, minlength=len(texts))),
    )
    doc_metadata = records(
        **doc_columns,
        size=np.bincount(doc_idx, minlength=len(texts)),
        groups=doc_groups,
    )
    hot_bounds = np.array([0, is_hot.sum()])
    yield _fill_missing_columns(
        bucket=-1 - batch_id,
        portion=batch_id,
        hashes=to_list_array(shingles[is_hot].view(np.int64), hot_bounds),
        groups=to_list_array(group_ids[is_hot], hot_bounds),
        holders=to_list_array(np.full(is_hot.sum(), _MAX_DOC_FREQUENCY), hot_bounds),
        weights=to_list_array(np.ones(is_hot.sum(), np.int32), hot_bounds),
        roster=to_list_array(doc_metadata, np.array([0, len(texts)])),
    )


def _fill_missing_columns(**columns: np.ndarray | pa.Array) -> Columns:
    return (
        dict.fromkeys(_SHUFFLE_BLOCK_SCHEMA.names, pa.nulls(len(columns["portion"])))
        | columns
    )


def _assign_atoms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge one bucket's shared shingles into atoms and yield their weights per text batch and document group."""
    blocks = pa.concat_batches(list(batches))
    if blocks["roster"].null_count == 0:
        yield dict(zip(blocks.column_names, blocks.columns))
        return
    shingles = flatten(blocks["hashes"])
    order = np.argsort(shingles)
    bounds = find_run_bounds(shingles[order])
    doc_freqs = np.add.reduceat(
        flatten(blocks["holders"])[order], bounds[:-1], dtype=np.int64
    )
    shared_idx = np.flatnonzero(doc_freqs > 1)
    batch_counts = np.diff(bounds)[shared_idx]
    posting_idx = order[concat_ranges(bounds[shared_idx], batch_counts)]
    batch_ids = np.repeat(blocks["portion"].to_numpy(), list_lengths(blocks["hashes"]))[
        posting_idx
    ]
    group_ids = flatten(blocks["groups"])[posting_idx]
    atoms = np.repeat(
        np.add.reduceat(
            mix64(mix64(batch_ids) + group_ids.astype(np.uint64)),
            lengths_to_offsets(batch_counts)[:-1],
        ),
        batch_counts,
    )

    order = np.lexsort((atoms, batch_ids))
    atom_bounds = find_run_bounds(batch_ids[order], atoms[order])
    first_idx = order[atom_bounds[:-1]]
    batch_bounds = find_run_bounds(batch_ids[first_idx])
    yield _fill_missing_columns(
        portion=batch_ids[first_idx[batch_bounds[:-1]]],
        hashes=to_list_array(atoms[first_idx].view(np.int64), batch_bounds),
        groups=to_list_array(group_ids[first_idx], batch_bounds),
        holders=to_list_array(
            np.repeat(
                np.minimum(doc_freqs[shared_idx], _MAX_DOC_FREQUENCY), batch_counts
            )[first_idx],
            batch_bounds,
        ),
        weights=to_list_array(np.diff(atom_bounds), batch_bounds),
    )


def _assemble_profiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[Columns]:
    blocks = pa.concat_batches(list(batches))
    doc_metadata = pc.list_flatten(blocks["roster"])
    sizes = doc_metadata.field("size").to_numpy()
    atoms, first_idx, inverse_idx = np.unique(
        flatten(blocks["hashes"]), return_index=True, return_inverse=True
    )
    weights = np.bincount(inverse_idx, flatten(blocks["weights"]), len(atoms)).astype(
        np.int64
    )
    group_ids = flatten(blocks["groups"])[first_idx]
    doc_freqs = flatten(blocks["holders"])[first_idx]

    group_order = np.argsort(group_ids)
    member_idx, match_idx = find_matching_indices(
        flatten(doc_metadata.field("groups")), group_ids[group_order]
    )
    doc_idx = get_segment_ids(list_lengths(doc_metadata.field("groups")))[member_idx]
    atom_idx = group_order[match_idx]
    shared_counts = np.bincount(doc_idx, weights[atom_idx], len(sizes)).astype(np.int64)
    overlap_slack = shared_counts - (percent * sizes + 99) // 100
    order = np.lexsort((atom_idx, doc_freqs[atom_idx], doc_idx))
    order = order[overlap_slack[doc_idx[order]] >= 0]
    doc_idx = doc_idx[order]
    atom_idx = atom_idx[order]
    bounds = lengths_to_offsets(np.bincount(doc_idx, minlength=len(sizes)))
    cum_weights = lengths_to_offsets(weights[atom_idx])
    prefix_lengths = np.bincount(
        doc_idx[
            cum_weights[:-1] - cum_weights[bounds[doc_idx]] <= overlap_slack[doc_idx]
        ],
        minlength=len(sizes),
    )

    meets_threshold = 100 * shared_counts >= percent * (2 * sizes - shared_counts)
    salts = np.where(meets_threshold, -sizes, doc_metadata.field("row").to_numpy())
    doc_atoms = atoms[atom_idx]
    signatures = [
        (
            hashlib.blake2b(
                salt.tobytes() + doc_atoms[start:end].tobytes(), digest_size=16
            ).digest()
            if end > start
            else None
        )
        for salt, (start, end) in zip(salts, pairwise(bounds))
    ]
    yield {
        **{name: doc_metadata.field(name) for name in _DOCUMENT_FIELDS},
        "twin": signatures,
        "atoms": to_list_array(doc_atoms, bounds),
        "weights": to_list_array(weights[atom_idx], bounds),
        "leading": prefix_lengths,
    }
