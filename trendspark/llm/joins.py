"""Join sparse results back to documents without shuffling the unmatched texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from trendspark.llm.tasks import get_unused_column_name
from trendspark.operators.skew import look_up

BITMAP_WORDS = 1 << 20


def left_join_sparse(
    rows: DataFrame, lookup: DataFrame, key: str, bitmap_words: int = BITMAP_WORDS
) -> DataFrame:
    """Left-join wide ``rows`` to a materialised ``lookup`` table that matches only some of them.

    Each lookup key sets one bit in a bitmap (a single-hash Bloom filter), and rows whose bit is unset bypass the join.
    The bitmap is capped at ``bitmap_words`` 64-bit words, so it can always be broadcast. As it fills up, more false
    positives go through the join, but the result is unchanged. ``rows`` is scanned twice.
    """
    word_col = get_unused_column_name(rows, "word")
    bits_col = get_unused_column_name(rows, "bits")
    word_idx = pmod(shiftright(xxhash64(key), 6), lit(bitmap_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_idx.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    probed = rows.join(broadcast(bitmap), word_idx == col(word_col), "left")
    might_match = coalesce(bits_col, lit(0)).bitwiseAND(bit_mask) != 0
    candidates, unmatched = (
        probed.filter(cond).drop(word_col, bits_col)
        for cond in (might_match, ~might_match)
    )
    return unmatched.unionByName(
        look_up(candidates, lookup, key), allowMissingColumns=True
    )
