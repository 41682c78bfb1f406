"""Exact substring deduplication across documents, using super-k-mer partitioning.

A *window* is a fixed number of consecutive words, and its *minimiser* is the smallest hash of its short n-grams.
Adjacent windows usually share a minimiser, so a whole *run* of them is shuffled to that minimiser's bucket as a single
string. Identical windows always land in the same bucket, where sorting finds them. Hashes are only used to partition
and sort windows; equality is checked on their bytes.

Two optimisations limit bucket size. Identical runs are deduplicated map-side, so even a very frequent passage is
shuffled once per text batch. Windows with a hot minimiser are partitioned by their own hash instead, to avoid skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, struct, substring

from trendspark.llm.arrays import (
    to_binary_array,
    codes,
    list_lengths,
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
from trendspark.llm.joins import left_join_sparse
from trendspark.llm.tasks import (
    Columns,
    annotate,
    bucket_count,
    map_batches,
    map_groups,
    iter_text_batches,
    get_unused_column_name,
)
from trendspark.llm.words import NON_WHITESPACE, TokenizedTexts, slice_to_binary_array
from trendspark.session import checkpoint_columns

MINIMISER_WORDS = 3
TEXT_BYTES_PER_BATCH = 3 << 20
TEXT_BYTES_PER_BUCKET = 2 << 20
DICTIONARY_EXCERPTS, EXCERPT_BYTES = 256, 1024

# The word range [``start``, ``end``) of a document. ``variant`` distinguishes different texts that share an ID.
_SPAN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("variant", "i4"), ("start", "i4"), ("end", "i4")]
)
_SPAN_SCHEMA = pa.schema(
    {name: pa.from_numpy_dtype(_SPAN_DTYPE[name]) for name in _SPAN_DTYPE.names}
)
# Spans already known to be duplicates are shuffled to negative buckets, without their strings.
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "spans": pa.binary(), "strings": pa.binary()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, balancing: SkewSettings = SkewSettings()
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched on the original input.
    Every input row is returned with the remaining ``text``, ``n_words`` (before removal), ``n_removed`` and ``removed``
    (half-open ranges of word indices). Each word is removed with its trailing whitespace; everything else is preserved.

    Null, empty and short texts are unchanged, and long texts are not truncated. Rows with the same ID are not
    deduplicated against each other, so duplicate rows get identical results and repeats within a document are kept.
    Rows with a null ID are excluded from matching. Existing columns with the output names are replaced, and an empty
    input gives an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts_df = (
        docs.select(_key().alias("key"), "text")
        .select("key.*", "text")
        .filter("doc_id IS NOT NULL")
    )
    buckets = bucket_count(docs, TEXT_BYTES_PER_BUCKET)
    hot_hashes = balancing.common_hashes(
        texts_df, partial(_compute_minimisers, window=window)
    )
    excerpts = docs.sparkSession.sparkContext.broadcast(
        _sample_excerpts(balancing.probe(texts_df))
    )
    partition_runs = partial(
        _partition_runs,
        window=window,
        common=hot_hashes,
        excerpts=excerpts,
        buckets=buckets,
    )
    find_duplicates = partial(_find_repeated_spans, window=window, excerpts=excerpts)
    duplicates_df = map_groups(
        map_batches(texts_df, partition_runs, _SHUFFLE_BLOCK_SCHEMA),
        "bucket",
        find_duplicates,
        _SPAN_SCHEMA,
    )

    join_key = get_unused_column_name(docs, "key")
    spans_col = get_unused_column_name(docs, "spans")
    by_document = duplicates_df.groupBy(struct("doc_id", "variant").alias(join_key))
    doc_spans_df = checkpoint_columns(
        by_document.agg(collect_set(struct("start", "end")).alias(spans_col))
    )
    joined_df = left_join_sparse(
        docs.withColumn(join_key, _key()), doc_spans_df, join_key
    )
    return annotate(
        joined_df, _remove_spans, _RESULT_SCHEMA, col(spans_col), isnull("text")
    ).drop(join_key, spans_col)


def _key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")
    )


def _find_minimiser_runs(
    words: TokenizedTexts, window: int, common: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's partition key and start and end word indices. A window's key depends only on its words."""
    hashes = words.hashes()
    ngram_size = min(MINIMISER_WORDS, window)
    min_hashes = hash_sequences(
        hashes, np.arange(len(words) - ngram_size + 1), ngram_size
    )
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    window_counts = np.maximum(words.counts - window + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    partition_keys = min_hashes[window_starts]
    if (is_hot := is_hot_hash(partition_keys, common)).any():
        partition_keys[is_hot] = hash_sequences(hashes, window_starts[is_hot], window)
    run_bounds = find_run_bounds(partition_keys, get_segment_ids(window_counts))
    return (
        partition_keys[run_bounds[:-1]],
        window_starts[run_bounds[:-1]],
        window_starts[run_bounds[1:] - 1] + window,
    )


def _compute_minimisers(texts: list[bytes], window: int) -> np.ndarray:
    return _find_minimiser_runs(
        TokenizedTexts.of(texts, NON_WHITESPACE), window, np.empty(0)
    )[0]


def _sample_excerpts(sample_df: DataFrame) -> bytes:
    """Build a compression dictionary from corpus excerpts, so that even small shuffle blocks compress well."""
    excerpts_df = sample_df.select(
        substring(col("text").cast("binary"), 1, EXCERPT_BYTES)
    ).dropna()
    return b" ".join(
        excerpt for (excerpt,) in excerpts_df.take(DICTIONARY_EXCERPTS)
    ).rjust(8)


def _load_compression_dictionary(excerpts: Broadcast) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(excerpts.value, zstandard.DICT_TYPE_RAWCONTENT)


def _partition_runs(
    batches: Iterator[pa.RecordBatch],
    window: int,
    common: Broadcast,
    excerpts: Broadcast,
    buckets: int,
) -> Iterator[Columns]:
    dictionary = _load_compression_dictionary(excerpts)
    compression_params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=5, hash_log=16
    )
    dictionary.precompute_compress(compression_params=compression_params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=compression_params
    ).compress

    def build_shuffle_blocks(documents: dict[tuple[int, int], bytes]) -> Columns:
        partition_keys, spans, strings = _extract_runs(documents, window, common.value)
        is_duplicate = _has_earlier_duplicate(strings, spans["doc_id"])
        bucket_ids = (mix64(partition_keys) % np.uint64(buckets)).astype(np.int64)
        order = np.flatnonzero(~is_duplicate)[
            np.argsort(bucket_ids[~is_duplicate], kind="stable")
        ]
        bounds = find_run_bounds(bucket_ids[order])
        sorted_strings = strings.take(order)
        packed = _concat_bytes(sorted_strings)
        byte_offsets = lengths_to_offsets(pc.binary_length(sorted_strings).to_numpy())[
            bounds
        ].tolist()
        duplicates_bucket = -1 - hash(next(iter(documents))) % buckets
        return {
            "bucket": np.append(duplicates_bucket, bucket_ids[order[bounds[:-1]]]),
            "spans": _encode_byte_planes(
                np.append(spans[is_duplicate], spans[order]),
                np.append(is_duplicate.sum(), np.diff(bounds)),
            ),
            "strings": [
                None,
                *(
                    compress(packed[start:stop])
                    for start, stop in pairwise(byte_offsets)
                ),
            ],
        }

    for batch in batches:
        for row_slice, texts in iter_text_batches(batch["text"], TEXT_BYTES_PER_BATCH):
            keys = zip(
                batch["doc_id"][row_slice].to_pylist(),
                batch["variant"][row_slice].to_pylist(),
            )
            yield build_shuffle_blocks(dict(zip(keys, texts)))


def _extract_runs(
    documents: dict[tuple[int, int], bytes], window: int, common: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the partition key, span and text of each run. ``documents`` maps ``(doc_id, variant)`` to text."""
    words = TokenizedTexts.of(list(documents.values()), NON_WHITESPACE)
    partition_keys, starts, ends = _find_minimiser_runs(words, window, common)
    text_idx = words.text_of(starts)
    spans = np.array([(*key, 0, 0) for key in documents], _SPAN_DTYPE)[text_idx]
    spans["start"], spans["end"] = (
        starts - words.bounds[text_idx],
        ends - words.bounds[text_idx],
    )
    joined_words, byte_offsets = words.spaced()
    return (
        partition_keys,
        spans,
        slice_to_binary_array(joined_words, byte_offsets[starts], byte_offsets[ends]),
    )


def _concat_bytes(strings: pa.Array) -> bytes:
    return b"".join(strings.to_numpy(zero_copy_only=False))


def _iter_byte_plane_indices(counts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the buffer indices of each byte plane, for consecutive blocks of ``counts`` spans.

    A block stores the first byte of every span, then the second, and so on. This lets shuffle compression reduce the
    high-order bytes to almost nothing.
    """
    base_idx = concat_ranges(
        lengths_to_offsets(counts)[:-1] * _SPAN_DTYPE.itemsize, counts
    )
    strides = np.repeat(counts, counts)
    return (base_idx + plane * strides for plane in range(_SPAN_DTYPE.itemsize))


def _encode_byte_planes(spans: np.ndarray, counts: np.ndarray) -> pa.Array:
    packed = np.empty(spans.nbytes, np.uint8)
    for indices, plane in zip(
        _iter_byte_plane_indices(counts),
        spans.view(np.uint8).reshape(-1, _SPAN_DTYPE.itemsize).T,
    ):
        packed[indices] = plane
    return to_binary_array(packed, lengths_to_offsets(counts * _SPAN_DTYPE.itemsize))


def _decode_byte_planes(blocks: pa.Array) -> np.ndarray:
    packed = np.frombuffer(_concat_bytes(blocks), np.uint8)
    counts = pc.binary_length(blocks).to_numpy() // _SPAN_DTYPE.itemsize
    return (
        np.stack(
            [packed[indices] for indices in _iter_byte_plane_indices(counts)], axis=1
        )
        .ravel()
        .view(_SPAN_DTYPE)
    )


def _has_earlier_duplicate(strings: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the strings that also occur with a smaller document ID."""
    string_codes = codes(strings)
    min_doc_ids = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, string_codes, doc_ids)
    return doc_ids > min_doc_ids[string_codes]


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int, excerpts: Broadcast
) -> Iterator[Columns]:
    """Yield one bucket's duplicate spans. Runs are deduplicated after each batch, so only distinct ones stay in memory."""
    decompress = zstandard.ZstdDecompressor(
        _load_compression_dictionary(excerpts)
    ).decompress
    spans = np.empty(0, _SPAN_DTYPE)
    strings = pa.array([], pa.large_binary())
    for batch in batches:
        batch_spans = _decode_byte_planes(batch["spans"])
        if batch["strings"].null_count:
            yield _spans_to_columns(batch_spans)
            continue
        packed = b"".join(
            map(decompress, batch["strings"].to_numpy(zero_copy_only=False))
        )
        word_ends = np.flatnonzero(np.frombuffer(packed, np.uint8) == ord(" ")) + 1
        batch_strings = to_binary_array(
            packed,
            np.append(
                0, word_ends[np.cumsum(batch_spans["end"] - batch_spans["start"]) - 1]
            ),
        )
        spans = np.concatenate([spans, batch_spans])
        strings = pa.concat_arrays([strings, batch_strings])
        is_duplicate = _has_earlier_duplicate(strings, spans["doc_id"])
        yield _spans_to_columns(spans[is_duplicate])
        spans = spans[~is_duplicate]
        strings = strings.filter(~is_duplicate)
    yield _spans_to_columns(_find_repeated_windows(spans, strings, window))


def _find_repeated_windows(
    spans: np.ndarray, strings: pa.Array, window: int
) -> np.ndarray:
    """Find duplicate spans by expanding runs into windows, sorting by hash and comparing bytes where hashes match."""
    words = TokenizedTexts.of([_concat_bytes(strings)], NON_WHITESPACE)
    lengths = spans["end"] - spans["start"]
    run_starts = lengths_to_offsets(lengths)[:-1]
    run_idx = get_segment_ids(lengths - window + 1)
    window_starts = concat_ranges(run_starts, lengths - window + 1)
    hashes = hash_sequences(words.hashes(), window_starts, window)
    order = np.argsort(hashes)
    counts = np.diff(find_run_bounds(hashes[order]))
    candidate_idx = np.sort(order[np.repeat(counts > 1, counts)])
    run_idx = run_idx[candidate_idx]
    window_starts = window_starts[candidate_idx]
    windows = slice_to_binary_array(
        words.data, words.starts[window_starts], words.ends[window_starts + window - 1]
    )
    is_duplicate = _has_earlier_duplicate(windows, spans["doc_id"][run_idx])
    run_idx = run_idx[is_duplicate]
    window_starts = window_starts[is_duplicate]

    span_bounds = find_run_bounds(
        run_idx, window_starts - np.arange(len(window_starts))
    )
    first_idx = span_bounds[:-1]
    duplicate_spans = spans[run_idx[first_idx]]
    duplicate_spans["start"] += (
        window_starts[first_idx] - run_starts[run_idx[first_idx]]
    )
    duplicate_spans["end"] = (
        duplicate_spans["start"] + np.diff(span_bounds) + window - 1
    )
    return duplicate_spans


def _spans_to_columns(spans: np.ndarray) -> Columns:
    return {name: np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names}


def _remove_spans(texts: list[bytes], spans: pa.Array, is_null: pa.Array) -> Columns:
    words = TokenizedTexts.of(texts, NON_WHITESPACE)
    word_offsets = np.repeat(words.bounds[:-1], list_lengths(spans))
    flat_spans = pc.list_flatten(spans)
    start_counts, end_counts = (
        np.bincount(
            word_offsets + flat_spans.field(name).to_numpy(), minlength=len(words) + 1
        )
        for name in ("start", "end")
    )
    removed_idx = np.flatnonzero(np.cumsum(start_counts - end_counts))
    word_text_idx = words.text_of(removed_idx)
    span_bounds = find_run_bounds(
        word_text_idx, removed_idx - np.arange(len(removed_idx))
    )
    text_idx = word_text_idx[span_bounds[:-1]]
    starts = removed_idx[span_bounds[:-1]]
    ends = removed_idx[span_bounds[1:] - 1] + 1
    byte_starts = (words.starts[starts] - words.text_starts[text_idx]).tolist()
    byte_ends = (
        np.append(words.starts, len(words.data))[ends] - words.text_starts[text_idx]
    ).tolist()
    bounds = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    deduplicated_texts = [
        b"".join(
            text[start:stop]
            for start, stop in zip(
                [0, *byte_ends[low:high]], [*byte_starts[low:high], None]
            )
        )
        for text, (low, high) in zip(texts, pairwise(bounds.tolist()))
    ]
    return {
        "text": pa.array(
            deduplicated_texts, pa.binary(), mask=is_null.to_numpy(zero_copy_only=False)
        ).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(word_text_idx, minlength=len(texts)),
        "removed": to_list_array(
            records(
                start=starts - words.bounds[text_idx], end=ends - words.bounds[text_idx]
            ),
            bounds,
        ),
    }
