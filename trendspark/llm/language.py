"""Compression-based language identification.

Each language has a raw-content zstandard dictionary built from excerpts in that language. A text is assigned the
language whose dictionary compresses it to the fewest bytes. Texts are compressed in chunks: otherwise a long text would
soon be encoded only with back-references to itself, and the dictionaries would stop making a difference.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    length,
    lit,
    row_number,
    substring,
)

from trendspark.errors import NotTrainableError
from trendspark.llm.arrays import get_segment_ids
from trendspark.llm.tasks import Columns, annotate, uniform
from trendspark.llm.words import ALPHABETIC, TokenizedTexts

UNDETERMINED = "und"
CHUNK_BYTES = 2048

# The fast strategy with a target length disables literal compression, so sizes reflect only dictionary matches.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 5,
    "hash_log": 17,
    "window_log": 19,
}
# Without this padding, zstandard would not search a chunk's last bytes and would store short chunks uncompressed.
_TAIL_PADDING = bytes(48)
_RESULT_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "lang_margin": pa.float64(), "lang_rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageDictionaries:
    """Raw dictionary content for each language, ordered by descending language frequency."""

    contents: dict[str, bytes]

    def sizes(self, texts: list[bytes]) -> np.ndarray:
        """Return compressed sizes by language and text. With a single language, add a no-dictionary baseline row."""
        normalised = _normalise_texts(texts)
        starts = [range(0, len(text), CHUNK_BYTES) for text in normalised]
        chunks = [
            b" " + text[i : i + CHUNK_BYTES] + _TAIL_PADDING
            for text, offsets in zip(normalised, starts)
            for i in offsets
        ]
        text_idx = get_segment_ids(np.array([len(offsets) for offsets in starts]))
        chunk_sizes = (
            np.fromiter(map(len, map(encoder.compress, chunks)), float)
            for encoder in self._encoders
        )
        return np.stack(
            [np.bincount(text_idx, sizes, len(texts)) for sizes in chunk_sizes]
        )

    @cached_property
    def _encoders(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters.from_level(
            1, **_COMPRESSION_PARAMS
        )
        dictionaries = [
            zstandard.ZstdCompressionDict(text, zstandard.DICT_TYPE_RAWCONTENT)
            for text in self.contents.values()
        ]
        for dictionary in dictionaries:
            dictionary.precompute_compress(compression_params=params)
        candidates = dictionaries if len(dictionaries) > 1 else [*dictionaries, None]
        return [
            zstandard.ZstdCompressor(dict_data=candidate, compression_params=params)
            for candidate in candidates
        ]

    def __reduce__(self) -> tuple:
        return type(self), (self.contents,)


def fit_languages(
    docs: DataFrame,
    excerpts: int = 300,
    max_languages: int = 500,
    excerpt_characters: int = 400,
) -> LanguageDictionaries:
    """Build a dictionary for each non-null ``lang`` from the middle of at most ``excerpts`` of its distinct texts.

    Excerpts are capped at ``excerpt_characters``. The three limits bound how much data is collected and broadcast.
    Texts without letters are ignored. Raises ``NotTrainableError`` if there are more than ``max_languages`` languages.
    """
    excerpt_start = greatest(
        lit(1), ((length("text") - excerpt_characters) / 2).cast("int")
    )
    valid = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}")).select(
        col("lang").cast("string"),
        uniform(col("text")).alias("draw"),
        substring("text", excerpt_start, excerpt_characters)
        .cast("binary")
        .alias("excerpt"),
    )
    counts = dict(
        valid.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise NotTrainableError(
            f"There are more than {max_languages} languages; raise max_languages to learn them all"
        )
    if not counts:
        return LanguageDictionaries({})
    count_map = create_map(*(lit(value) for entry in counts.items() for value in entry))
    candidates = valid.filter(col("draw") * count_map[col("lang")] < 2 * excerpts + 20)
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled = (
        candidates.distinct().withColumn("rank", rank).filter(col("rank") <= excerpts)
    )
    by_language = {
        lang: [] for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))
    }
    for row in sorted(sampled.collect()):
        by_language[row.lang].append(bytes(row.excerpt))
    return LanguageDictionaries(
        {
            lang: b"".join(_normalise_texts(texts)).rjust(8)
            for lang, texts in by_language.items()
        }
    )


def identify_languages(
    docs: DataFrame, dictionaries: LanguageDictionaries, min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``lang_margin`` and ``lang_rejected``, using only the letters of the full text.

    The margin, from 0 to 1, is the fraction of bytes the best language saves over the runner-up. A margin below
    ``min_margin`` rejects the text, and ``lang_pred`` is then only a best guess. Ties go to the more frequent language.

    Null texts and texts without letters are rejected as ``und`` with margin 0, as is every text if no language was
    fitted. Duplicate rows get identical results, existing output columns are overwritten, and empty input gives empty
    output.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def identify(texts: list[bytes], has_letter: pa.Array) -> Columns:
        languages = np.array([*broadcast_dicts.value.contents, UNDETERMINED], object)
        best = np.full(len(texts), -1)
        margin = np.zeros(len(texts))
        if len(languages) > 1:
            sizes = broadcast_dicts.value.sizes(texts)
            is_valid = has_letter.fill_null(False).to_numpy(zero_copy_only=False)
            by_language = sizes[: len(languages) - 1]
            runner_up = np.sort(sizes, axis=0)[1]
            best = np.where(is_valid, by_language.argmin(axis=0), -1)
            margin = (
                is_valid
                * (runner_up - by_language.min(axis=0))
                / np.maximum(runner_up, 1)
            )
        rejected = (best < 0) | (margin < min_margin)
        return {
            "lang_pred": languages[best],
            "lang_margin": margin,
            "lang_rejected": rejected,
        }

    return annotate(docs, identify, _RESULT_SCHEMA, col("text").rlike(r"\p{L}"))


def _normalise_texts(texts: list[bytes]) -> list[bytes]:
    """Reduce texts to lowercase, space-terminated words. Case, digits and punctuation say little about a language."""
    words = TokenizedTexts.of(
        [text.decode(errors="replace").lower().encode() for text in texts], ALPHABETIC
    )
    buffer, offsets = words.spaced()
    return [
        buffer[start:end]
        for start, end in zip(offsets[words.bounds[:-1]], offsets[words.bounds[1:]])
    ]
