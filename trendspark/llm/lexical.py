"""Batch document ranking with an integer variant of BM25.

A score is the dot product of query weights and document impacts, so a tile of queries is scored against a tile of
documents with one matrix multiplication. Each query tile has its own vocabulary, small enough for dense matrices. The
products are computed in double precision, in chunks whose sums stay below 2 ** 53, so every score is an exact integer.

The corpus is scanned twice, once for statistics and once for scoring. Its texts and postings are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    desc,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from trendspark.llm.arrays import (
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    find_run_bounds,
)
from trendspark.llm.counting import BloomFilter, partial_sum_by_key
from trendspark.llm.ranking import get_top_k_per_group
from trendspark.llm.shared import SharedTable, shared
from trendspark.llm.tasks import Columns, map_batches, map_groups, iter_text_batches
from trendspark.llm.words import ALPHANUMERIC, TokenizedTexts
from trendspark.operators.skew import look_up
from trendspark.session import checkpoint_columns, temporary_tables

WEIGHT_SCALE = 1000
TILE_BYTES = 2 << 20
# Document tiles a task keeps in memory per pass over the queries, and query tiles it reads at a time.
HELD_DOCUMENT_TILES, HELD_QUERY_TILES = 8, 64
# 32 MB: enough for the running top 20 scores of 200,000 items.
MAX_CACHED_SCORES = 1 << 22

# Impacts are below one million, so they fit in 20 bits.
_EXACT_BITS, _IMPACT_BITS = 53, 20
# Sentinel keys for the document count and total length. Terms never contain spaces, so these cannot collide with one.
_DOCUMENTS, _LENGTH = b" documents", b" length"
_TERM_SCHEMA = pa.schema(
    {"item": pa.int64(), "term": pa.binary(), "hash": pa.int64(), "repeats": pa.int64()}
)
_DOC_FREQUENCY_SCHEMA = pa.schema({"term": pa.binary(), "df": pa.int64()})
_TILE_SCHEMA = pa.schema(
    {"terms": pa.list_(pa.binary())}
    | dict.fromkeys(("items", "rows", "columns", "weights"), pa.list_(pa.int64()))
)
_HIT_SCHEMA = pa.schema(dict.fromkeys(("item", "doc_id", "score"), pa.int64()))


@dataclass(frozen=True)
class SearchSettings:
    """BM25 search settings. ``saturation_tenths`` is ``10 * k1`` and ``length_percent`` is ``100 * b``.

    Tile sizes do not affect the results.
    """

    top: int = 20
    saturation_tenths: int = 12
    length_percent: int = 25
    items_per_tile: int = 64
    documents_per_tile: int = 1024
    terms_per_product: int = 512

    def __post_init__(self) -> None:
        sizes = (
            self.top,
            self.items_per_tile,
            self.documents_per_tile,
            self.terms_per_product,
        )
        if (
            min(sizes) < 1
            or max(sizes) >= 2**31
            or self.saturation_tenths < 0
            or not 0 <= self.length_percent <= 100
        ):
            raise ValueError(f"Invalid settings: {self}")


def rank_documents(
    docs: DataFrame, items: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the top ``docs (doc_id, text)`` for each query in ``items (item_id, text)``.

    The output columns are ``(item_id, rank, doc_id, score)``.

    Terms are runs of letters, digits and non-ASCII characters, with only A-Z lowercased. Given ``N`` documents that
    have at least one term and ``L`` terms in total, a document with ``n`` terms has the length norm
    ``m = 75 + 25 * n * N div L``. A term with frequency ``tf`` in that document has the impact
    ``10**9 * tf div (1000 * tf + 12 * m)``, and a term with document frequency ``df`` has the weight
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. The score is the sum of weight times impact over the item's terms,
    including repeats. Only positive scores are returned, and ties are broken by the smaller id.

    Null and empty texts have no terms, and long texts are never truncated. ``docs`` is not deduplicated; a document
    with a null id counts towards the statistics but is never returned. The distinct texts of an ``item_id``, which may
    be null, are combined into one query. Other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    queries = items.groupBy("item_id").agg(
        concat_ws(" ", collect_set(col("text").cast("string"))).alias("text")
    )
    with temporary_tables(docs.sparkSession) as materialize:
        indexed_queries = materialize(
            queries.withColumn("item", monotonically_increasing_id())
        )
        query_terms = materialize(
            map_batches(
                indexed_queries.select("item", "text"), _emit_terms, _TERM_SCHEMA
            )
        )
        count_fn = partial(_count_doc_frequencies, wanted=BloomFilter.of(query_terms))
        partial_counts = map_batches(
            docs.select("text"), count_fn, _DOC_FREQUENCY_SCHEMA
        )
        doc_frequencies = materialize(
            partial_counts.groupBy("term").agg(F.sum("df").alias("df"))
        )
        stat_exprs = {
            key: F.sum(when(col("term") == key, col("df")))
            for key in (_DOCUMENTS, _LENGTH)
        }
        corpus = _CorpusStats(
            *(value or 1 for value in doc_frequencies.agg(*stat_exprs.values()).first())
        )

        idf = floor(WEIGHT_SCALE * ln((2 * corpus.documents + 2) / (2 * col("df") + 1)))
        tile_id = pmod(
            xxhash64("item"),
            lit(max(1, math.ceil(indexed_queries.count() / settings.items_per_tile))),
        )
        matched_terms = look_up(query_terms, doc_frequencies, "term", "inner").filter(
            idf > 0
        )
        entries = matched_terms.select(
            tile_id.alias("tile"),
            "item",
            "term",
            (idf * col("repeats")).alias("weight"),
        )
        with shared(map_groups(entries, "tile", _pack_tile, _TILE_SCHEMA)) as tiles:
            score_fn = partial(
                _score_documents, tiles=tiles, corpus=corpus, settings=settings
            )
            hits = map_batches(docs.dropna(subset="doc_id"), score_fn, _HIT_SCHEMA)
            top_hits = get_top_k_per_group(
                hits, ["item"], [desc("score"), "doc_id"], settings.top
            )
            return checkpoint_columns(
                top_hits.join(indexed_queries, "item").select(
                    "item_id", "rank", "doc_id", "score"
                )
            )


class _CorpusStats(NamedTuple):
    documents: int
    length: int


class _Postings(NamedTuple):
    """Inverted index over distinct ``terms``.

    ``bounds`` holds each term's offsets into ``texts`` (text indices) and ``counts`` (term frequencies).
    """

    terms: pa.Array
    bounds: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, tokens: TokenizedTexts, mask: np.ndarray | None = None) -> _Postings:
        strings = tokens.strings()
        text_idx = get_segment_ids(tokens.counts)
        encoded = (
            strings if mask is None else strings.filter(mask)
        ).dictionary_encode()
        pairs = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 32
            | (text_idx if mask is None else text_idx[mask])
        )
        run_bounds = find_run_bounds(pairs)
        unique_pairs = pairs[run_bounds[:-1]]
        return cls(
            encoded.dictionary,
            find_run_bounds(unique_pairs >> 32),
            unique_pairs.astype(np.int32),
            np.diff(run_bounds),
        )


def _emit_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            postings = _Postings.of(TokenizedTexts.of(texts, ALPHANUMERIC, lower=True))
            term_idx = get_segment_ids(np.diff(postings.bounds))
            hashes = TokenizedTexts.of(
                postings.terms.to_pylist(), ALPHANUMERIC
            ).hashes()
            yield {
                "item": batch["item"][rows].take(postings.texts),
                "term": postings.terms.take(term_idx),
                "hash": hashes.view(np.int64)[term_idx],
                "repeats": postings.counts,
            }


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch], wanted: BloomFilter
) -> Iterator[Columns]:
    def count_batch(texts: list[bytes]) -> pa.Table:
        tokens = TokenizedTexts.of(texts, ALPHANUMERIC, lower=True)
        postings = _Postings.of(tokens, wanted.may_hold(tokens.hashes()))
        terms = pa.concat_arrays(
            [postings.terms, pa.array([_DOCUMENTS, _LENGTH], postings.terms.type)]
        )
        totals = [np.count_nonzero(tokens.counts), len(tokens)]
        return pa.table(
            {"term": terms, "df": np.append(np.diff(postings.bounds), totals)}
        )

    return partial_sum_by_key(
        count_batch(texts)
        for batch in batches
        for _, texts in iter_text_batches(batch["text"])
    )


def _pack_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pack a query tile into one row holding its vocabulary and its sparse weight matrix in COO format."""
    entries = pa.Table.from_batches(list(batches))
    items, rows = np.unique(entries["item"].to_numpy(), return_inverse=True)
    encoded = entries["term"].combine_chunks().dictionary_encode()
    arrays = (
        encoded.dictionary,
        items,
        rows,
        encoded.indices,
        entries["weight"].to_numpy(),
    )
    yield {
        name: to_list_array(array, np.array([0, len(array)]))
        for name, array in zip(_TILE_SCHEMA.names, arrays)
    }


class _DocumentTile(NamedTuple):
    """A tile of documents sorted by id, whose postings store impacts instead of term frequencies."""

    ids: np.ndarray
    postings: _Postings

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        texts: list[bytes],
        corpus: _CorpusStats,
        settings: SearchSettings,
    ) -> _DocumentTile:
        order = np.argsort(ids)
        tokens = TokenizedTexts.of(
            [texts[row] for row in order], ALPHANUMERIC, lower=True
        )
        postings = _Postings.of(tokens)
        b_percent = settings.length_percent
        # Use Python integers because this product can overflow 64 bits.
        norms = np.array(
            [
                100 - b_percent + b_percent * n * corpus.documents // corpus.length
                for n in tokens.counts.tolist()
            ]
        )
        impacts = (
            10**9
            * postings.counts
            // (
                1000 * postings.counts
                + settings.saturation_tenths * norms[postings.texts]
            )
        )
        return cls(ids[order], postings._replace(counts=impacts.astype(np.int32)))

    def scores(
        self, weights: np.ndarray, term_ids: np.ndarray, terms_per_product: int
    ) -> np.ndarray:
        """Return the exact product of the integer ``weights`` (one column per term id) and the impact matrix.

        Weights too large for a single exact product, such as those of a very long query, are split into digits.
        """
        digit_bits = _EXACT_BITS - _IMPACT_BITS - (terms_per_product - 1).bit_length()
        scores = np.zeros((len(weights), len(self.ids)), np.int64)
        for start in range(0, len(term_ids), terms_per_product):
            chunk = slice(start, start + terms_per_product)
            impacts = self._impacts(term_ids[chunk])
            for shift in range(
                0, int(weights[:, chunk].max()).bit_length(), digit_bits
            ):
                digits = (weights[:, chunk] >> shift) & ((1 << digit_bits) - 1)
                scores += (digits.astype(np.float64) @ impacts).astype(
                    np.int64
                ) << shift
        return scores

    def _impacts(self, term_ids: np.ndarray) -> np.ndarray:
        _, bounds, doc_idx, impacts = self.postings
        sizes = bounds[term_ids + 1] - bounds[term_ids]
        posting_idx = concat_ranges(bounds[term_ids], sizes)
        dense = np.zeros((len(term_ids), len(self.ids)))
        dense[get_segment_ids(sizes), doc_idx[posting_idx]] = impacts[posting_idx]
        return dense


class _TopScoreTracker:
    """Tracks the ``top`` scores per item within a task so that lower-scoring documents can be pruned.

    Query tiles that do not fit in the cache emit the top hits of every document tile; the final result is the same.
    """

    def __init__(self, top: int, capacity: int = MAX_CACHED_SCORES):
        self._top = top
        self._room = capacity
        self._best = {}

    def contenders(self, tile_key: int, scores: np.ndarray) -> np.ndarray:
        """Update the tile's running top-k and return a mask of the ``scores`` that can still make the final top-k.

        Ties with a cached score are kept because they may win on a smaller id.
        """
        if tile_key not in self._best and len(scores) * self._top <= self._room:
            self._best[tile_key] = np.zeros((len(scores), self._top), np.int64)
            self._room -= self._best[tile_key].size
        if (top_scores := self._best.get(tile_key)) is None:
            return _mask_top_k_per_row(scores, self._top)
        top_scores[:] = np.partition(
            np.hstack([top_scores, scores]), -self._top, axis=1
        )[:, -self._top :]
        return _mask_top_k_per_row(scores, self._top) & (scores >= top_scores[:, :1])


def _score_documents(
    batches: Iterator[pa.RecordBatch],
    tiles: SharedTable,
    corpus: _CorpusStats,
    settings: SearchSettings,
) -> Iterator[Columns]:
    doc_tiles = (
        _DocumentTile.of(chunk["doc_id"][rows].to_numpy(), texts, corpus, settings)
        for batch in batches
        for chunk in pa.table(batch).to_batches(settings.documents_per_tile)
        for rows, texts in iter_text_batches(chunk["text"], TILE_BYTES)
    )
    tracker = _TopScoreTracker(settings.top)
    while buffered_tiles := list(islice(doc_tiles, HELD_DOCUMENT_TILES)):
        for query_tiles in tiles.blocks(HELD_QUERY_TILES):
            for doc_tile in buffered_tiles:
                hits = _find_top_hits(
                    query_tiles, doc_tile, tracker, settings.terms_per_product
                )
                yield dict(zip(_HIT_SCHEMA.names, map(np.concatenate, zip(*hits))))


def _find_top_hits(
    query_tiles: pa.RecordBatch,
    doc_tile: _DocumentTile,
    tracker: _TopScoreTracker,
    terms_per_product: int,
) -> Iterator[tuple]:
    all_term_ids = (
        pc.index_in(query_tiles["terms"].flatten(), doc_tile.postings.terms)
        .fill_null(-1)
        .to_numpy()
    )
    for tile_idx, term_ids in enumerate(
        np.split(
            all_term_ids, lengths_to_offsets(list_lengths(query_tiles["terms"]))[1:-1]
        )
    ):
        items, rows, columns, values = (
            query_tiles[name][tile_idx].values.to_numpy()
            for name in _TILE_SCHEMA.names[1:]
        )
        term_mask = term_ids >= 0
        weights = np.zeros((len(items), term_mask.sum()), np.int64)
        entry_mask = term_mask[columns]
        weights[rows[entry_mask], term_mask.cumsum()[columns[entry_mask]] - 1] = values[
            entry_mask
        ]
        scores = doc_tile.scores(weights, term_ids[term_mask], terms_per_product)
        item_idx, doc_idx = np.nonzero(tracker.contenders(items[0], scores))
        yield items[item_idx], doc_tile.ids[doc_idx], scores[item_idx, doc_idx]


def _mask_top_k_per_row(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the ``count`` highest positive scores in each row, breaking ties by the lowest column index."""
    kth = max(scores.shape[1] - count, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    above = scores > threshold
    tied = scores == threshold
    return (
        above | tied & (tied.cumsum(axis=1) <= count - above.sum(axis=1, keepdims=True))
    ) & (scores > 0)
