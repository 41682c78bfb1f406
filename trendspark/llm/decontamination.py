"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

Item :mod:`anchors` and document windows of the same width are embedded by random :mod:`walks` and hashed by sampling.
Candidate text spans are joined to items on these hash keys, and each pair is verified by exact edit distance, so there
are no false positives.

The corpus is scanned once regardless of benchmark size, and two Bloom filters of bounded size ensure that the scan
emits only candidate spans. The first holds the benchmark's unigrams, bigrams and trigrams: text with too few of them
cannot match any item (the q-gram lemma) and is not embedded. The second holds the hash keys. Neither reduces recall.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    isnotnull,
    md5,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from trendspark.llm.anchors import Hasher, design_hasher, get_size_class
from trendspark.llm.arrays import (
    GOLDEN_GAMMA,
    codes,
    mix64,
    to_list_array,
    lengths_to_offsets,
    get_segment_ids,
    records,
    find_run_bounds,
)
from trendspark.llm.counting import BloomFilter
from trendspark.llm.tasks import (
    Columns,
    annotate,
    map_batches,
    iter_text_batches,
    get_unused_column_name,
)
from trendspark.llm.words import ALPHANUMERIC, TokenizedTexts, slice_to_binary_array
from trendspark.operators.skew import look_up
from trendspark.session import checkpoint_columns, run_concurrently, temporary_tables

PAIRS_PER_BATCH = 512

_NGRAM_SIZES = (1, 2, 3)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_NORMALISED_SCHEMA = pa.schema({"words": pa.binary(), "length": pa.int64()})
_KEY_SCHEMA = pa.schema({"item": pa.int64(), "hash": pa.int64()})
_CANDIDATE_TYPE = pa.struct(
    {"first": pa.int64(), "stretch": pa.binary(), "keys": pa.list_(pa.int64())}
)
_PASSAGE_SCHEMA = pa.schema(
    {"name": pa.string()}
    | dict.fromkeys(("item", "item_id", "start", "end", "edits"), pa.int64())
)


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    A passage leaks an item if their word-level edit distance is at most ``edit_percent`` of the item's length.
    ``recall`` applies to passages exactly at that threshold, regardless of edit positions or location in the document.
    Closer matches have higher recall, and exact matches are always found.
    """

    edit_percent: int = 20
    recall: float = 0.98
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.edit_percent < 50 and 0 < self.recall < 1):
            raise ValueError(f"Invalid settings: {self}")

    def allowed_edits(self, length: int | np.ndarray) -> int | np.ndarray:
        return length * self.edit_percent // 100


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: LeakSettings = LeakSettings(),
    keep_text: bool = True,
) -> DataFrame:
    """Add a ``leaks`` column with the closest passage for each of the ``items (item_id, text)`` found in a document.

    Words are runs of letters, marks and digits in any script, after NFKC normalisation and case folding, so differences
    in case, ligatures and typographic punctuation do not count as edits. Each leak has the ``item_id``, the half-open
    word range ``start`` to ``end``, and the number of word ``edits``. Scanned rows are checkpointed, and only those
    with a candidate span are shuffled; set ``keep_text=False`` to drop ``text`` from both and from the result.

    Null and empty documents have no leaks, long documents are not truncated, and each row is searched independently.
    Items with a null id or no words are ignored, and items are deduplicated. Ties between passages go to the one that
    ends first. An existing ``leaks`` column is replaced. Empty ``items`` gives empty lists, and empty ``docs`` gives an
    empty result.
    """
    row_id_col = get_unused_column_name(docs, "row")
    candidates_col = get_unused_column_name(docs, "suspects")
    items = (
        items.select(col("item_id").cast("long"), col("text").cast("string"))
        .dropna()
        .distinct()
    )
    with temporary_tables(docs.sparkSession) as materialise:
        normalised_items = (
            annotate(items, _normalise_items, _NORMALISED_SCHEMA)
            .filter("length > 0")
            .drop("text")
        )
        normalised_items = materialise(
            normalised_items.withColumn("item", monotonically_increasing_id())
        )
        classes = _build_size_classes(normalised_items, settings)
        hash_dfs = [
            map_batches(normalised_items, emit, _KEY_SCHEMA)
            for emit in (_emit_ngrams, partial(_emit_keys, classes))
        ]
        ngrams, keys = run_concurrently(
            docs.sparkSession,
            materialise,
            [hash_dfs[0].select("hash").distinct(), hash_dfs[1]],
        )
        prefilter = _BenchmarkPrefilter(
            classes,
            *run_concurrently(docs.sparkSession, BloomFilter.of, [ngrams, keys]),
            settings,
        )

        schema = pa.schema({candidates_col: pa.list_(_CANDIDATE_TYPE)})
        scanned = annotate(
            docs.drop("leaks"),
            lambda texts: {candidates_col: prefilter.suspects(texts)},
            schema,
        )
        scanned = scanned.withColumn(
            row_id_col, when(F.size(candidates_col) > 0, monotonically_increasing_id())
        )
        scanned = checkpoint_columns(scanned if keep_text else scanned.drop("text"))
        spans = scanned.select(col(row_id_col).alias("row"), inline(candidates_col))
        leaks = checkpoint_columns(
            _find_closest_passages(spans, normalised_items, keys, settings)
        ).toDF(row_id_col, "leaks")
    has_candidates = isnotnull(row_id_col)
    base_docs = scanned.drop(candidates_col)
    annotated = (
        base_docs.filter(has_candidates)
        .join(leaks, row_id_col, "left")
        .withColumn("leaks", coalesce("leaks", array()))
    )
    return annotated.drop(row_id_col).unionByName(
        base_docs.filter(~has_candidates).drop(row_id_col).withColumn("leaks", array())
    )


@dataclass(frozen=True)
class _SizeClass:
    lengths: list[int]
    hasher: Hasher


def _build_size_classes(
    normalised_items: DataFrame, settings: LeakSettings
) -> list[_SizeClass]:
    """Group item lengths into size classes, each with its own hasher.

    Only distinct lengths are collected to the driver; a billion-word benchmark has fewer than 45,000 of them.
    """
    lengths = np.sort(
        normalised_items.select("length").distinct().toArrow()["length"].to_numpy()
    )
    make_hasher = partial(
        design_hasher,
        edit_percent=settings.edit_percent,
        recall=settings.recall,
        seed=settings.seed,
    )
    class_ids = get_size_class(lengths)
    return [
        _SizeClass(lengths[class_ids == class_id].tolist(), make_hasher(class_id))
        for class_id in np.unique(class_ids).tolist()
    ]


def _normalise_words(texts: list[bytes]) -> TokenizedTexts:
    normalised = [
        unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
        for text in texts
    ]
    cleaned = pc.replace_substring_regex(
        pa.array(normalised, pa.large_string()), _NON_ASCII_SEPARATOR, " "
    )
    return TokenizedTexts.of(cleaned.cast(pa.large_binary()).to_pylist(), ALPHANUMERIC)


def _normalise_items(texts: list[bytes]) -> Columns:
    words = _normalise_words(texts)
    return {
        "words": slice_to_binary_array(
            words.data, words.text_starts[:-1], words.text_starts[1:]
        ),
        "length": words.counts,
    }


def _hash_ngrams(word_hashes: np.ndarray) -> Iterator[np.ndarray]:
    ngram_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for size in _NGRAM_SIZES:
        ngram_hashes = mix64(ngram_hashes[:-1] * GOLDEN_GAMMA + word_hashes[size - 1 :])
        yield ngram_hashes


def _iter_item_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, TokenizedTexts]]:
    for batch in batches:
        for rows, texts in iter_text_batches(batch["words"]):
            yield batch["item"][rows].to_numpy(), TokenizedTexts.of(texts, ALPHANUMERIC)


def _emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for items, words in _iter_item_batches(batches):
        item_by_word = items.repeat(words.counts)
        for size, ngram_hashes in zip(_NGRAM_SIZES, _hash_ngrams(words.hashes())):
            valid_starts = np.flatnonzero(
                item_by_word[: len(ngram_hashes)] == item_by_word[size - 1 :]
            )
            yield {
                "item": item_by_word[valid_starts],
                "hash": ngram_hashes[valid_starts].view(np.int64),
            }


def _emit_keys(
    classes: list[_SizeClass], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for items, words in _iter_item_batches(batches):
        word_hashes = words.hashes().view(np.int64)
        for size_class in classes:
            members = np.flatnonzero(np.isin(words.counts, size_class.lengths))
            for member, keys in size_class.hasher.item_keys(
                word_hashes, words.bounds[members], words.counts[members]
            ):
                yield {"item": items[members[member]], "hash": keys}


@dataclass(frozen=True)
class _BenchmarkPrefilter:
    """Selects candidate spans during the corpus scan, using Bloom filters built from the benchmark."""

    classes: list[_SizeClass]
    grams: BloomFilter
    keys: BloomFilter
    settings: LeakSettings

    def suspects(self, texts: list[bytes]) -> pa.Array:
        """Return each text's distinct spans that may share a hash key with an item, along with those keys."""
        words = _normalise_words(texts)
        word_hashes = words.hashes()
        padding = (
            0,
            2 * max((size_class.lengths[-1] for size_class in self.classes), default=0)
            + _NGRAM_SIZES[-1],
        )
        hit_prefix_sums = [
            lengths_to_offsets(np.pad(self.grams.may_hold(hashes), padding))
            for hashes in _hash_ngrams(word_hashes)
        ]
        results = [(np.empty(0, np.int64), pa.array([], _CANDIDATE_TYPE))]
        for size_class in self.classes:
            starts = self._possible_starts(
                hit_prefix_sums, len(words), size_class.lengths
            )
            results += (
                [self._embed(words, word_hashes.view(np.int64), starts, size_class)]
                if len(starts)
                else []
            )
        text_ids = np.concatenate([ids for ids, _ in results])
        candidates = pa.concat_arrays([spans for _, spans in results])
        return to_list_array(
            candidates.take(np.argsort(text_ids, kind="stable")),
            lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))),
        )

    def _reach(self, length: int) -> int:
        return length + self.settings.allowed_edits(length)

    def _possible_starts(
        self, hit_prefix_sums: list[np.ndarray], count: int, lengths: list[int]
    ) -> np.ndarray:
        """Return the start positions with enough q-gram hits to match an item of one of the given lengths.

        By the q-gram lemma, each edit destroys at most ``q`` q-grams.
        """

        def get_required_hits(length: int, size: int) -> int:
            return length - size + 1 - size * self.settings.allowed_edits(length)

        window_size = self._reach(lengths[-1])
        trigram_sums = hit_prefix_sums[-1]
        min_hits = min(
            get_required_hits(length, _NGRAM_SIZES[-1]) for length in lengths
        )
        starts = np.flatnonzero(
            trigram_sums[window_size : window_size + count] - trigram_sums[:count]
            >= min_hits
        )
        is_candidate = np.zeros(len(starts), bool)
        for length in lengths:
            ends, sizes = starts + self._reach(length) + 1, _NGRAM_SIZES[:length]
            hit_counts = (
                (size, sums[ends - size] - sums[starts])
                for size, sums in zip(sizes, hit_prefix_sums)
            )
            is_candidate |= np.all(
                [hits >= get_required_hits(length, size) for size, hits in hit_counts],
                axis=0,
            )
        return starts[is_candidate]

    def _embed(
        self,
        words: TokenizedTexts,
        word_hashes: np.ndarray,
        starts: np.ndarray,
        size_class: _SizeClass,
    ) -> tuple:
        """Merge nearby start positions into spans covering all their passages, and hash each distinct span."""
        text_ids = words.text_of(starts)
        window_size = self._reach(size_class.lengths[-1])
        bounds = find_run_bounds(
            text_ids, (starts - words.bounds[text_ids]) // (4 * window_size)
        )
        text_ids = text_ids[bounds[:-1]]
        span_starts = starts[bounds[:-1]]
        span_ends = np.minimum(
            starts[bounds[1:] - 1] + window_size, words.bounds[text_ids + 1]
        )
        spans = slice_to_binary_array(
            words.data, words.starts[span_starts], words.ends[span_ends - 1]
        )
        span_codes = codes(spans)
        unique_idx = np.unique(span_codes, return_index=True)[1]
        hits = []
        for span_code, keys in size_class.hasher.stretch_keys(
            word_hashes, span_starts[unique_idx], (span_ends - span_starts)[unique_idx]
        ):
            hits.append(np.stack([span_code, keys])[:, self.keys.may_hold(keys)])
        span_code, keys = np.concatenate(hits, axis=1)
        key_counts = np.bincount(span_code, minlength=len(unique_idx))
        candidate_idx = np.unique(
            text_ids * len(unique_idx) + span_codes, return_index=True
        )[1]
        candidate_idx = candidate_idx[key_counts[span_codes[candidate_idx]] > 0]
        span_keys = to_list_array(keys, lengths_to_offsets(key_counts)).take(
            span_codes[candidate_idx]
        )
        candidates = records(
            first=(span_starts - words.bounds[text_ids])[candidate_idx],
            stretch=spans.take(candidate_idx),
            keys=span_keys,
        )
        return text_ids[candidate_idx], candidates.cast(_CANDIDATE_TYPE)


def _find_closest_passages(
    spans: DataFrame,
    normalised_items: DataFrame,
    keys: DataFrame,
    settings: LeakSettings,
) -> DataFrame:
    """Return ``(row, leaks)`` with the closest passage for each document and item.

    Spans are deduplicated, so one shared by many documents is joined and verified once. Items with similar wording
    share hundreds of keys, so each key is mapped to a fingerprint of its item set. A span then joins to those items
    once per set rather than once per key.
    """
    hashed_spans = spans.withColumn(
        "name", concat(md5("stretch"), F.hex(xxhash64("keys")))
    )
    distinct_spans = hashed_spans.select(
        "name", "stretch", array_distinct("keys").alias("keys")
    ).distinct()
    item_sets = (
        keys.distinct().groupBy("hash").agg(bit_xor(xxhash64("item")).alias("set"))
    )
    set_members = (
        look_up(keys, item_sets, "hash", "inner").select("set", "item").distinct()
    )
    matched_sets = look_up(
        distinct_spans.select("name", explode("keys").alias("hash")),
        item_sets,
        "hash",
        "inner",
    )
    pairs = (
        look_up(
            matched_sets.select("name", "set").distinct(), set_members, "set", "inner"
        )
        .select("name", "item")
        .distinct()
    )
    text_pairs = look_up(
        look_up(pairs, distinct_spans.drop("keys"), "name", "inner"),
        normalised_items,
        "item",
        "inner",
    )
    num_partitions = spans.sparkSession.sparkContext.defaultParallelism
    passages = map_batches(
        text_pairs.repartition(num_partitions, "name", "item"),
        partial(_verify_candidates, settings),
        _PASSAGE_SCHEMA,
    )
    alignment = struct(
        "edits", expr("first + end AS end"), expr("first + start AS start")
    )
    matches = look_up(
        hashed_spans.select("row", "first", "name"), passages, "name", "inner"
    )
    best_matches = matches.groupBy("row", "item", "item_id").agg(
        F.min(alignment).alias("at")
    )
    leak = struct(
        "item_id", "at.start", "at.end", col("at.edits").cast("int").alias("edits")
    )
    return best_matches.groupBy("row").agg(array_sort(collect_list(leak)))


def _verify_candidates(
    settings: LeakSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for pairs in (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(PAIRS_PER_BATCH)
    ):
        items, spans = (
            TokenizedTexts.of(pairs[name].to_pylist(), ALPHANUMERIC)
            for name in ("words", "stretch")
        )
        item_tokens, span_tokens = np.split(
            codes(pa.concat_arrays([items.strings(), spans.strings()])), [len(items)]
        )
        # Each item word missing from the span costs an edit. This lower bound cheaply rejects most random collisions.
        is_missing = ~np.isin(
            get_segment_ids(items.counts) << 32 | item_tokens,
            get_segment_ids(spans.counts) << 32 | span_tokens,
        )
        max_edits = settings.allowed_edits(items.counts)
        matches = []
        item_tokens = np.split(item_tokens, items.bounds[1:])
        span_tokens = np.split(span_tokens, spans.bounds[1:])
        for pair_idx in np.flatnonzero(
            np.add.reduceat(is_missing, items.bounds[:-1], dtype=np.int64) <= max_edits
        ):
            start, end, edits = _align_passage(
                item_tokens[pair_idx], span_tokens[pair_idx]
            )
            matches += (
                [(pair_idx, start, end, edits)] if edits <= max_edits[pair_idx] else []
            )
        pair_idx, start, end, edits = (
            np.array(matches, np.int64).reshape(-1, 4).T.copy()
        )
        id_columns = {
            name: pairs[name].take(pair_idx) for name in ("name", "item", "item_id")
        }
        yield id_columns | {"start": start, "end": end, "edits": edits}


def _align_passage(item: np.ndarray, span: np.ndarray) -> tuple[int, int, int]:
    """Return the start, end and edit distance of the substring of ``span`` that best matches ``item``.

    Each cell of the edit distance table packs the cost into its high bits and the passage start into its low bits.
    """
    edit_cost = 1 << 32
    dp_row = np.arange(len(span) + 1)
    insertion_costs = dp_row * edit_cost
    for word in item:
        substitution_costs = dp_row[:-1] + edit_cost * (span != word)
        dp_row += edit_cost
        np.minimum(dp_row[1:], substitution_costs, out=dp_row[1:])
        dp_row = np.minimum.accumulate(dp_row - insertion_costs) + insertion_costs
    end = int(np.argmin(dp_row >> 32))
    edits, start = divmod(int(dp_row[end]), edit_cost)
    return start, end, edits
