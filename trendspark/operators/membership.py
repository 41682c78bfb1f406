"""Bloom filtering that drops non-matching rows in the scan stage, before they are processed or shuffled."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# Caps the filter at 64 MB, enough for 33 million keys. At twice that many, the false positive rate is 3%.
MAX_BLOCKS = 2**20
_WORDS_PER_BLOCK = 8


def apply_bloom_filter(
    df: DataFrame, wanted: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Return all rows whose ``key`` is in ``wanted``, plus a few false positives, without shuffling ``df``.

    Uses a blocked Bloom filter: each key hashes to one block of eight 64-bit words and sets one bit per word. The
    filter is a plain aggregate of at most ``max_blocks`` rows, so it can be broadcast for any number of keys. Exceeding
    its capacity only raises the false positive rate. ``wanted`` is read twice, so pass a materialized DataFrame.
    """
    num_blocks = min(
        max_blocks,
        max(1, math.ceil(wanted.count() * BITS_PER_KEY / (64 * _WORDS_PER_BLOCK))),
    )
    block_id = pmod(xxhash64(key), lit(num_blocks))
    masks = {
        f"_word{word_index}": _bit_mask(key, word_index)
        for word_index in range(_WORDS_PER_BLOCK)
    }
    bloom_df = wanted.groupBy(block_id.alias("_block")).agg(
        *(bit_or(mask).alias(word) for word, mask in masks.items())
    )
    bit_checks = (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    return df.join(
        broadcast(bloom_df), [block_id == col("_block"), *bit_checks], "semi"
    )


def _bit_mask(key: str, word_index: int) -> Column:
    bit_index = shiftright(xxhash64(key, lit(1)), 6 * word_index).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
