"""Best-fit packing of documents into training sequences, with at most one document per source or cluster in each.

Pieces are hash-partitioned into groups of bounded size. Each group is a representative sample of the corpus, so a
dominant source or cluster is spread across all groups, and each is large enough for best fit to waste little capacity.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from trendspark.llm.arrays import codes, get_segment_ids
from trendspark.llm.tasks import Columns, map_groups
from trendspark.llm.tokens import count_tokens
from trendspark.session import checkpoint_columns

COPIES_PER_BUNDLE = 64

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "cluster": pa.int64(),
        "token_start": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    [*_PIECE_SCHEMA, pa.field("bin_id", pa.int64()), pa.field("bin_offset", pa.int64())]
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    vocabulary_file: str | None = None,
    cluster_col: str | None = None,
) -> DataFrame:
    """Pack documents with :func:`pack_best_fit`, sizing each by its token count plus one end-of-text token.

    ``docs`` must have a ``source`` column. ``cluster_col`` names an integer column, such as the connected component
    from a similarity join; by default, identical texts form a cluster. A null or empty text has only the end-of-text
    token.
    """
    cluster_id = (
        col(cluster_col) if cluster_col else when(col("text") != "", xxhash64("text"))
    )
    token_counts = count_tokens(
        docs.select("doc_id", "text", "source", cluster_id.alias("cluster")),
        vocabulary_file,
    )
    return pack_best_fit(
        token_counts.withColumn("n_tokens", col("n_tokens") + 1), capacity
    )


def pack_best_fit(
    items: DataFrame, capacity: int = 2048, pieces_per_group: int = 4096
) -> DataFrame:
    """Pack ``items (doc_id, n_tokens, source, cluster)`` into bins of ``capacity`` tokens, returning one row per piece.

    A piece covers ``n_tokens`` tokens of its document starting at ``token_start``, and is placed at ``bin_offset`` in
    bin ``bin_id``. Only documents longer than a bin are split, into full-size pieces and a remainder, and no tokens are
    dropped. ``cluster`` is an integer id shared by duplicates. A source that makes up a fraction ``s`` of the pieces
    limits bins to ``1 / s`` pieces on average; pass null sources to disable this constraint.

    A null source or cluster never conflicts. A null, zero or negative token count produces one empty piece. Duplicate
    rows are each packed, and null ids are treated like any other id. Equal-sized pieces are placed in id order, and
    ties between bins go to the one opened first, so the result does not depend on the partitioning. Other columns are
    ignored, and empty input returns no rows.
    """
    if min(capacity, pieces_per_group) < 1:
        raise ValueError("The capacity and the size of a group must be positive")
    length = greatest(col("n_tokens").cast("long"), lit(0)).alias("length")
    typed_items = items.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("cluster").cast("long"),
        length,
    )
    pieces = (
        checkpoint_columns(typed_items.groupBy(typed_items.columns).count())
        .withColumn(
            "token_start",
            explode(expr(f"sequence(0, greatest(length - 1, 0), {capacity}L)")),
        )
        .withColumn(
            "n_tokens", least(col("length") - col("token_start"), lit(capacity))
        )
    )
    n_groups = math.ceil(
        (pieces.agg(F.sum("count")).first()[0] or 1) / pieces_per_group
    )
    bundle_starts = expr(f"sequence(0, count - 1, {COPIES_PER_BUNDLE}L)")
    bundles = pieces.withColumn("first_copy", explode(bundle_starts)).select(
        *_PIECE_SCHEMA.names,
        least(col("count") - col("first_copy"), lit(COPIES_PER_BUNDLE)).alias("copies"),
        pmod(xxhash64(*_PIECE_SCHEMA.names, "first_copy"), lit(n_groups)).alias(
            "group"
        ),
    )
    return map_groups(
        bundles,
        "group",
        partial(_pack_group, capacity=capacity, groups=n_groups),
        _RESULT_SCHEMA,
    )


def assign_best_fit_bins(
    sizes: list[int], source_bits: list[int], cluster_bits: list[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and offset of each piece. Sources and clusters are single-bit masks, or 0 for no constraint.

    Open bins are kept sorted by remaining capacity. The search starts at the first bin with enough space and scans
    forward until it finds one with no source or cluster conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    n_bins = 0
    for size, source_bit, cluster_bit in zip(sizes, source_bits, cluster_bits):
        for position in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_idx, source_mask, cluster_mask = open_bins[position]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[position]
                break
        else:
            remaining = capacity
            bin_idx = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        yield bin_idx, capacity - remaining
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_idx,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )


def _pack_group(
    batches: Iterator[pa.RecordBatch], capacity: int, groups: int
) -> Iterator[Columns]:
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in _PIECE_SCHEMA.names),
    ]
    bundles = pa.concat_batches(list(batches)).sort_by(sort_keys)
    pieces = bundles.take(get_segment_ids(bundles["copies"].to_numpy()))
    assignments = assign_best_fit_bins(
        pieces["n_tokens"].to_pylist(),
        _encode_conflict_bits(pieces["source"]),
        _encode_conflict_bits(pieces["cluster"]),
        capacity,
    )
    bin_idx, offsets = map(np.array, zip(*assignments))
    columns = {name: pieces[name] for name in _PIECE_SCHEMA.names}
    yield columns | {
        "bin_id": bin_idx * groups + pieces["group"].to_numpy(),
        "bin_offset": offsets,
    }


def _encode_conflict_bits(values: pa.Array) -> list[int]:
    """Assign a distinct bit to each repeated value. Nulls and unique values cannot conflict and are encoded as 0."""
    value_codes = codes(values)
    is_repeated = (
        np.bincount(value_codes, values.is_valid().to_numpy(zero_copy_only=False)) > 1
    )
    return [
        1 << position >> 1
        for position in (np.cumsum(is_repeated) * is_repeated)[value_codes].tolist()
    ]
