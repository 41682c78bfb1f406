"""Count phrases using a prefix-free parse of the corpus (Boucher et al., 2019).

A *trigger* is a window of words whose hash is divisible by a modulus. Texts are split into content-defined chunks that
run from one trigger through the next, so adjacent chunks overlap by one window and a passage yields the same chunks at
any position. The *dictionary* holds the deduplicated chunks and their frequencies. Phrases are counted only in the
dictionary, so repeated text is read once. A chunk owns the phrases that start before its trailing window, which avoids
double-counting the overlaps.

Most phrases are rare, and shuffling them would move several times the corpus size. Phrases are therefore first counted
by hash in a distributed counter table. A counter is an upper bound on the count of every phrase mapped to it, so only
phrases whose counter reaches the threshold need an exact count, and there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from trendspark.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    get_segment_ids,
    concat_ranges,
    find_run_bounds,
    hash_sequences,
)
from trendspark.llm.counting import BloomFilter, partial_sum_by_key, sum_by_key
from trendspark.llm.tasks import (
    BUCKETS_PER_PARTITION,
    Columns,
    map_batches,
    map_groups,
    iter_text_batches,
)
from trendspark.llm.words import TokenizedTexts, build_byte_class, slice_to_binary_array
from trendspark.session import temporary_tables

UNDETERMINED = "und"
TEXT_BYTES_PER_PARTITION = 32 << 20
WORDS_PER_COUNTING_TASK = 1 << 26
# Each task aggregates at most 2 ** 22 counters.
MAX_BUCKET_BITS = 22
HASHES_PER_FLUSH = 1 << 21
# Target mean counter value, as a fraction of the minimum phrase count.
COUNTER_LOAD_FACTOR = 1 / 12

_WORD_BYTES = build_byte_class(rb"[^\x20\x09.,;:!?\x0A-\x0D]")
_BREAK_BYTES = build_byte_class(rb"[.,;:!?\x0A-\x0D]")
_WEIGHT_BITS = 16
_CHUNK_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "chunk": pa.binary(),
        "owned": pa.int64(),
        "frequency": pa.int64(),
    }
)
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "steps": pa.binary(), "weights": pa.binary()}
)
_COUNT_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.binary(), "count": pa.int64()}
)

# A batch of same-length phrase occurrences: (length in words, start word indices, phrase hashes).
Occurrences = tuple[int, np.ndarray, np.ndarray]


def build_chunk_dictionary(docs: DataFrame, window: int, modulus: int) -> DataFrame:
    """Return ``(lang, chunk, owned, frequency)`` for each distinct chunk of ``docs (text, lang)``.

    A chunk consists of lowercased words, each followed by a space, or by a period if punctuation or a line break came
    after it. A chunk owns its first ``owned`` words, so ``owned * frequency`` sums to the corpus word count.
    """
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    texts = docs.select(
        col("text").cast("string"), coalesce(lang, lit(UNDETERMINED)).alias("lang")
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunk_tables = (
                _parse_chunks(text_batch, batch["lang"][rows], window, modulus)
                for rows, text_batch in iter_text_batches(batch["text"])
            )
            yield from partial_sum_by_key(chunk_tables)

    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        _get_shuffle_partitions(docs), math.ceil(total_bytes / TEXT_BYTES_PER_PARTITION)
    )
    chunks = map_batches(texts, parse_partition, _CHUNK_SCHEMA).repartition(
        num_partitions, "chunk"
    )
    return chunks.groupBy("lang", "chunk", "owned").agg(
        F.sum("frequency").alias("frequency")
    )


def _parse_chunks(
    texts: list[bytes], langs: pa.Array, window: int, modulus: int
) -> pa.Table:
    words = TokenizedTexts.of(texts, _WORD_BYTES, lower=True)
    normalized, offsets = words.spaced()
    buffer = np.frombuffer(bytearray(normalized), np.uint8)
    after_break = words.starts.searchsorted(
        np.flatnonzero(np.frombuffer(words.data.translate(_BREAK_BYTES), bool))
    )
    buffer[offsets[after_break[after_break > 0]] - 1] = ord(".")

    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
    )
    triggers = window_starts[
        hash_sequences(words.hashes(), window_starts, window) % modulus == 0
    ]
    starts = np.union1d(triggers, words.bounds[:-1][words.counts > 0])
    text_ids = words.text_of(starts)
    next_starts = np.append(starts, len(words))[1:]
    ends = np.minimum(next_starts + window, words.bounds[text_ids + 1])
    chunks = slice_to_binary_array(buffer.tobytes(), offsets[starts], offsets[ends])
    return pa.table(
        [
            langs.take(text_ids),
            chunks,
            next_starts - starts,
            np.ones(len(starts), np.int64),
        ],
        _CHUNK_SCHEMA.names,
    )


@dataclass(frozen=True)
class _ChunkBatch:
    """Tokenized chunks, with each word's chunk id, language-seeded hash, and weight for phrases starting at it."""

    words: TokenizedTexts
    langs: pa.DictionaryArray
    chunk: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def all_of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_ChunkBatch]:
        for batch in batches:
            for rows, chunks in iter_text_batches(batch["chunk"]):
                words = TokenizedTexts.of(chunks, _WORD_BYTES)
                chunk_ids = get_segment_ids(words.counts)
                weights = np.zeros(len(words), np.int64)
                owned, frequency, seed = (
                    batch[name][rows].to_numpy()
                    for name in ("owned", "frequency", "seed")
                )
                weights[concat_ranges(words.bounds[:-1], owned)] = frequency.repeat(
                    owned
                )
                hashes = words.hashes() ^ seed.view(np.uint64)[chunk_ids]
                yield cls(
                    words,
                    batch["lang"][rows].dictionary_encode(),
                    chunk_ids,
                    hashes,
                    weights,
                )

    def occurrences(
        self,
        max_words: int,
        short_filter: _FrequencyFilter | None,
        long_filter: _FrequencyFilter | None,
    ) -> Iterator[Occurrences]:
        """Yield owned phrases by length.

        ``short_filter`` applies to unigrams and every bigram in a phrase; ``long_filter`` applies to longer phrases.
        """

        def apply_filter(
            frequency_filter: _FrequencyFilter | None,
            starts: np.ndarray,
            hashes: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            indices = (
                np.flatnonzero(frequency_filter.passes(hashes))
                if frequency_filter
                else slice(None)
            )
            return starts[indices], hashes[indices]

        owned_starts = np.flatnonzero(self.weights)
        yield 1, *apply_filter(short_filter, owned_starts, self.hashes[owned_starts])
        can_extend = np.frombuffer(self.words.data, np.uint8)[self.words.ends] == ord(
            " "
        )
        can_extend[self.words.bounds[1:] - 1] = False
        starts = np.flatnonzero(can_extend)
        starts, hashes = apply_filter(
            short_filter,
            starts,
            mix64(self.hashes[starts] * GOLDEN_GAMMA + self.hashes[starts + 1]),
        )
        can_extend[:] = False
        can_extend[starts] = True
        indices = np.flatnonzero(self.weights[starts])
        starts, hashes = starts[indices], hashes[indices]
        yield 2, starts, hashes
        for length in range(3, max_words + 1):
            indices = np.flatnonzero(can_extend[starts + length - 2])
            starts = starts[indices]
            starts, hashes = apply_filter(
                long_filter,
                starts,
                mix64(
                    hashes[indices] * GOLDEN_GAMMA + self.hashes[starts + length - 1]
                ),
            )
            yield length, starts, hashes

    def counts(self, length: int, starts: np.ndarray) -> pa.Table:
        phrases = slice_to_binary_array(
            self.words.data,
            self.words.starts[starts],
            self.words.ends[starts + length - 1],
        )
        lang_ids = self.langs.indices.take(self.chunk[starts])
        sums = sum_by_key(
            pa.table([lang_ids, phrases, self.weights[starts]], _COUNT_SCHEMA.names)
        )
        return sums.set_column(0, "lang", self.langs.dictionary.take(sums["lang"]))


@dataclass(frozen=True)
class _FrequencyFilter:
    """Filter for hashes whose counter, indexed by their top ``bits`` bits, may have reached the frequency threshold."""

    bits: int
    high_counters: BloomFilter

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self.high_counters.may_hold(mix64(hashes >> (64 - self.bits)))


def count_frequent_phrases(
    dictionary: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Return the exact ``(lang, phrase, count)`` of every word and phrase that occurs at least ``min_count`` times.

    ``dictionary`` is the materialized output of :func:`build_chunk_dictionary` with ``window >= max_words - 1``.
    """
    chunks = dictionary.withColumn("seed", xxhash64("lang"))
    num_words = (
        dictionary.agg(
            F.sum(col("owned") * F.least("frequency", lit(min_count)))
        ).first()[0]
        or 0
    )
    bits = max(16, int(2 * num_words / min_count / COUNTER_LOAD_FACTOR).bit_length())
    build_filter = partial(
        _build_frequency_filter,
        chunks,
        bits=min(bits, 63 - _WEIGHT_BITS),
        least=min_count,
    )
    short_filter = build_filter(
        lambda chunk_batch: chunk_batch.occurrences(2, None, None)
    )
    long_filter = build_filter(
        lambda chunk_batch: (
            ngrams
            for ngrams in chunk_batch.occurrences(max_words, short_filter, None)
            if ngrams[0] > 2
        )
    )

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return partial_sum_by_key(
            chunk_batch.counts(length, starts)
            for chunk_batch in _ChunkBatch.all_of(batches)
            for length, starts, _ in chunk_batch.occurrences(
                max_words, short_filter, long_filter
            )
        )

    # Each task emits nearly every frequent phrase regardless of its input size, so use fewer, larger tasks.
    num_tasks = max(
        chunks.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_words / WORDS_PER_COUNTING_TASK),
    )
    partial_counts = map_batches(
        chunks.coalesce(num_tasks), count_phrases, _COUNT_SCHEMA
    )
    by_phrase = partial_counts.groupBy(
        "lang", col("phrase").cast("string").alias("phrase")
    )
    return by_phrase.agg(F.sum("count").alias("count")).filter(
        col("count") >= min_count
    )


def _build_frequency_filter(
    chunks: DataFrame,
    select: Callable[[_ChunkBatch], Iterator[Occurrences]],
    bits: int,
    least: int,
) -> _FrequencyFilter:
    """Sum the selected occurrences into ``2 ** bits`` counters and build a filter from those that reach ``least``."""
    least = min(least, (1 << _WEIGHT_BITS) - 1)
    bucket_id_bits = (
        BUCKETS_PER_PARTITION * _get_shuffle_partitions(chunks)
    ).bit_length()
    bucket_bits = min(MAX_BUCKET_BITS, max(0, bits - bucket_id_bits))

    def emit_counter_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for chunk_batch in _ChunkBatch.all_of(batches):
            for _, starts, hashes in select(chunk_batch):
                counter_ids = (hashes >> (64 - bits)).view(np.int64)
                buffer.append(
                    counter_ids << _WEIGHT_BITS
                    | np.minimum(chunk_batch.weights[starts], least)
                )
            if sum(map(len, buffer)) >= HASHES_PER_FLUSH:
                yield _pack_shuffle_blocks(np.concatenate(buffer), bucket_bits, least)
                buffer = []
        if buffer:
            yield _pack_shuffle_blocks(np.concatenate(buffer), bucket_bits, least)

    def aggregate_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(1 << bucket_bits, np.int64)
        for batch in batches:
            first_counter_id = batch["bucket"][0].as_py() << bucket_bits
            for deltas, weights in zip(
                batch["steps"].to_pylist(), batch["weights"].to_pylist()
            ):
                totals[np.frombuffer(deltas, "<u4").cumsum()] += np.frombuffer(
                    weights, "<u2"
                )
        yield {
            "hash": mix64(first_counter_id + np.flatnonzero(totals >= least)).view(
                np.int64
            )
        }

    with temporary_tables(chunks.sparkSession) as materialize:
        frequent_counters = map_groups(
            map_batches(chunks, emit_counter_updates, _SHUFFLE_BLOCK_SCHEMA),
            "bucket",
            aggregate_counters,
            pa.schema({"hash": pa.int64()}),
        )
        return _FrequencyFilter(bits, BloomFilter.of(materialize(frequent_counters)))


def _pack_shuffle_blocks(entries: np.ndarray, bucket_bits: int, least: int) -> Columns:
    """Return one row per bucket with delta-encoded counter ids and their summed weights, capped at ``least``."""
    entries.sort()
    run_starts = find_run_bounds(entries >> _WEIGHT_BITS)[:-1]
    weights = np.minimum(
        np.add.reduceat(entries & ((1 << _WEIGHT_BITS) - 1), run_starts), least
    ).astype("<u2")
    counter_ids = entries[run_starts] >> _WEIGHT_BITS
    bounds = find_run_bounds(counter_ids >> bucket_bits)
    deltas = np.diff(counter_ids, prepend=0).astype("<u4")
    buckets, deltas[bounds[:-1]] = np.divmod(counter_ids[bounds[:-1]], 1 << bucket_bits)
    return {
        "bucket": buckets,
        "steps": to_binary_array(deltas, 4 * bounds),
        "weights": to_binary_array(weights, 2 * bounds),
    }


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
