"""Bloom filtering and map-side aggregation for counting strings across a corpus with little shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

from trendspark.llm.tasks import Columns

# 64 MB, sized for 16 million hashes. At four times that load, the false positive rate is about 5%.
MAX_FILTER_WORDS = 1 << 23
HASHES_PER_WORD = 2
# Number of partial sums a task buffers before flushing.
HELD_ROWS = 1 << 19

_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter of bounded size. It has no false negatives; false positives increase as it fills."""

    words: Broadcast

    @classmethod
    def of(cls, hashes: DataFrame, max_words: int = MAX_FILTER_WORDS) -> BloomFilter:
        """Build a filter from a materialised DataFrame of uniformly distributed ``hash`` values.

        Bits are set on the executors; only the resulting 64-bit words are collected to the driver.
        """
        num_words = min(
            max_words, 1 << (hashes.count() // HASHES_PER_WORD).bit_length()
        )
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        by_word = hashes.groupBy(
            shiftright("hash", _WORD_SHIFT).bitwiseAND(num_words - 1)
        )
        indices, values = by_word.agg(bit_or(expr(bitmask_expr))).toArrow().columns
        words = np.zeros(num_words, np.int64)
        words[indices.to_numpy()] = values.to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(words))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words.value
        hashes = hashes.view(np.int64)
        word = words[(hashes >> _WORD_SHIFT) & (len(words) - 1)]
        all_bits_set = 1
        for shift in _BIT_SHIFTS:
            all_bits_set = all_bits_set & (word >> ((hashes >> shift) & 63))
        return all_bits_set.astype(bool)


def sum_by_key(table: pa.Table) -> pa.Table:
    """Sum the last column, grouping by all other columns."""
    *key_cols, value_col = table.column_names
    # Arrow groups binary keys much faster with 32-bit offsets.
    fields = (
        field.with_type(pa.binary()) if field.type == pa.large_binary() else field
        for field in table.schema
    )
    sums = (
        table.cast(pa.schema(fields))
        .group_by(key_cols, use_threads=False)
        .aggregate([(value_col, "sum")])
    )
    return sums.select([*key_cols, f"{value_col}_sum"]).rename_columns(
        table.column_names
    )


def partial_sum_by_key(tables: Iterable[pa.Table]) -> Iterator[Columns]:
    """Apply :func:`sum_by_key` across a task's tables in bounded memory. A key may be emitted more than once."""
    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(table)
        # Re-aggregate only once the buffer has doubled, to keep the amortised cost per row constant.
        if sum(map(len, buffer)) > max(HELD_ROWS // 2, 2 * len(buffer[0])):
            buffer = [sum_by_key(pa.concat_tables(buffer))]
            if len(buffer[0]) > HELD_ROWS:
                yield from _to_column_batches(buffer.pop())
    if buffer:
        yield from _to_column_batches(sum_by_key(pa.concat_tables(buffer)))


def _to_column_batches(table: pa.Table) -> Iterator[Columns]:
    return (
        dict(zip(table.column_names, batch.columns))
        for batch in table.to_batches(1 << 16)
    )
