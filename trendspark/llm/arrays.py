"""Small NumPy and Arrow idioms that the operators use inside their tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into unsigned 64-bit hashes. Different values stay different."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """One hash for each slice of ``hashes``. It depends on the values and their order, not on where they stand."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=sums[1:])
    rewind = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA_INVERSE))
    return mix64((sums[starts + lengths] - sums[starts]) * rewind[starts])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive slices of these lengths start, followed by where the last one ends."""
    result = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=result[1:])
    return result


def get_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of consecutive slices of these lengths, the number of its slice."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[find_run_bounds(ordered)[:-1]]


def find_matching_indices(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The index pairs at which the two arrays hold the same value."""
    first = np.searchsorted(sorted_keys, keys)
    counts = np.searchsorted(sorted_keys, keys, "right") - first
    return get_segment_ids(counts), concat_ranges(first, counts)


def codes(values: pa.Array) -> np.ndarray:
    """Number the values from 0 so that equal values, and only those, get equal numbers. Null counts as a value."""
    return (
        pc.dictionary_encode(values, null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A list column whose rows are the slices between ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(content: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows are the slices between the 64-bit ``bounds``. Nothing is copied."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of a list column."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each row of a list column; 0 for null."""
    return pc.list_value_length(column).fill_null(0).to_numpy()


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """A struct column with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
