"""Operations on vectors, which are represented as array columns throughout the library."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_repeat,
    arrow_udf,
    get,
    greatest,
    lit,
    size,
    zip_with,
)

from trendspark.functions.literals import nested_literal
from trendspark.session import ship_package

POOLING_STRATEGIES = ("cls", "mean")
_ELEMENT_NAME_PATTERN = re.compile(r"(.+)_(0|[1-9][0-9]*)")


def element_name(vector_name: str, index: int) -> str:
    """Return the column or feature name of a vector element."""
    return f"{vector_name}_{index}"


def split_element_name(name: str) -> tuple[str, int | None]:
    """Split a name such as ``title_emb_7`` into ``("title_emb", 7)``. The index is None without a numeric suffix."""
    match = _ELEMENT_NAME_PATTERN.fullmatch(name)
    return (match[1], int(match[2])) if match else (name, None)


def infer_vector_width(names: Iterable[str], vector_name: str) -> int:
    """Return the minimum width that covers the elements of ``vector_name`` in ``names``, or 0 if there are none."""
    elements = map(split_element_name, names)
    return max(
        (
            index + 1
            for prefix, index in elements
            if prefix == vector_name and index is not None
        ),
        default=0,
    )


def select_elements(vector: Column, indexes: Sequence[int]) -> Column:
    """Select the elements at the zero-based ``indexes``, in the given order."""
    index_array = nested_literal(list(indexes), "array<int>")
    # Referencing the vector expression inside the lambda would re-evaluate it for every index.
    return zip_with(
        array_repeat(vector, len(indexes)),
        index_array,
        lambda values, index: get(values, index),
    )


def validate_pooling_strategy(strategy: str) -> None:
    if strategy not in POOLING_STRATEGIES:
        raise ValueError(
            f"Unknown pooling strategy {strategy!r}; use one of {POOLING_STRATEGIES}"
        )


def pool_tokens(hidden_states: Column, attention_mask: Column, strategy: str) -> Column:
    """Pool padded token embeddings into a single vector.

    ``cls`` takes the first token's embedding. ``mean`` averages tokens with mask 1, or returns zeros if there are none.
    """
    validate_pooling_strategy(strategy)
    cls_embedding = get(hidden_states, 0).cast("array<double>")
    if strategy == "cls":
        return cls_embedding
    unmasked_states = F.filter(
        hidden_states, lambda _, index: get(attention_mask, index) == 1
    )
    token_count = greatest(size(array_remove(attention_mask, 0)), lit(1))
    return aggregate(
        unmasked_states,
        array_repeat(lit(0.0), size(cls_embedding)),
        lambda acc, state: zip_with(acc, state, lambda left, right: left + right),
        lambda acc: zip_with(
            acc, array_repeat(token_count, size(acc)), lambda value, n: value / n
        ),
    )


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix with one row per non-null vector."""
    non_null_vectors = vectors.drop_null()
    lengths = non_null_vectors.value_lengths().to_numpy()
    if (lengths != width).any():
        raise ValueError(
            f"Expected vectors of width {width}, found {lengths[lengths != width][0]}"
        )
    values = non_null_vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(non_null_vectors), width)


def from_matrix(matrix: np.ndarray, valid_mask: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, inserting a null wherever ``valid_mask`` is false."""
    valid_mask = np.full(len(matrix), True) if valid_mask is None else valid_mask
    offsets = np.concatenate([[0], np.cumsum(valid_mask * matrix.shape[1])])
    values = pa.array(np.asarray(matrix, dtype=np.float64).ravel())
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=pa.array(~valid_mask)
    )


def map_vectors(
    vector: Column | str, width: int, function: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix function to whole Arrow batches of vectors, preserving nulls.

    Spark SQL has no matrix multiplication, and its array lambdas are interpreted one element at a time.
    """
    ship_package(SparkSession.active())

    @arrow_udf("array<double>")
    def apply_to_batch(vectors: pa.Array) -> pa.Array:
        valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
        return from_matrix(function(to_matrix(vectors, width)), valid_mask)

    return apply_to_batch(vector)
