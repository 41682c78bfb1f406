"""Deterministic stratified splits with exact per-class sizes, and class weights for imbalanced data."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    md5,
    substring,
    try_divide,
    when,
)

from trendspark.errors import NotTrainableError

SEED = 42
TEST_FRACTION = Fraction(1, 5)
# Hex digits of the hash resolved per pass (256 buckets).
_BUCKET_DIGITS = 2


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the negative (label 0) and positive (label 1) classes."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, rows: DataFrame) -> ClassCounts:
        return cls(
            *rows.agg(count_if(col("label") == 0), count_if(col("label") == 1)).first()
        )

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    @property
    def rarest_share(self) -> float:
        return min(self.negatives, self.positives) / max(self.total, 1)

    @property
    def boosting_weight(self) -> Column:
        """Sample weight: ``negatives / positives`` for positives, otherwise 1. Always 1 if a class is absent."""
        ratio = self.negatives / self.positives if self.rarest_share else 1.0
        return when(col("label") == 1, ratio).otherwise(1.0)

    @property
    def balanced_weight(self) -> Column:
        """Sample weight such that each class sums to half the total row count."""
        class_count = when(col("label") == 1, self.positives).otherwise(self.negatives)
        return try_divide(lit(self.total / 2), class_count)

    def require_both(self) -> ClassCounts:
        if not self.rarest_share:
            raise NotTrainableError(
                f"Training needs both labels, but the rows hold {self}"
            )
        return self


def with_split(
    rows: DataFrame,
    by_label: bool = True,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for the first ``test_fraction`` of each class in hash order, else ``train``.

    Set ``by_label`` to False to disable stratification. ``rows`` is scanned more than once, so materialize it first.
    """
    split_index = _assign_split_index(rows, [test_fraction], by_label, seed)
    return rows.withColumn("split", when(split_index == 0, "test").otherwise("train"))


def with_folds(rows: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each class, fold sizes differ by at most one row."""
    return rows.withColumn(
        "fold",
        _assign_split_index(
            rows, [Fraction(n, folds) for n in range(1, folds)], True, seed
        ),
    )


def get_train_split(rows: DataFrame) -> DataFrame:
    return rows.filter(col("split") == "train")


def get_test_split(rows: DataFrame) -> DataFrame:
    return rows.filter(col("split") == "test")


def _assign_split_index(
    rows: DataFrame, fractions: Sequence[Fraction], by_label: bool, seed: int
) -> Column:
    """Return each row's split index, dividing each stratum in hash order at ``fractions``, rounded to whole rows."""
    stratum = col("label") if by_label else lit(0)
    sort_key = concat(md5(concat(lit(f"{seed}:"), "video_id")), "video_id")
    boundaries = _find_split_boundaries(
        rows.select(stratum.alias("stratum"), sort_key.alias("place")), fractions
    )
    at_or_before = (
        (stratum == b.stratum) & (substring(sort_key, 1, len(b.bucket)) <= b.bucket)
        for b in boundaries
    )
    return len(fractions) - sum((flag.cast("int") for flag in at_or_before), lit(0))


class _SplitBoundary(NamedTuple):
    """A boundary within a stratum, located after the first ``rows`` sort keys with the prefix ``bucket``."""

    stratum: int
    bucket: str
    rows: int

    def narrowed(self, sizes: dict[str, int]) -> _SplitBoundary:
        """Refine the boundary to a longer prefix. ``sizes`` holds the row count per longer prefix, sorted by prefix."""
        sub_buckets = [bucket for bucket in sizes if bucket.startswith(self.bucket)]
        offsets = [0, *accumulate(sizes[bucket] for bucket in sub_buckets)]
        index = bisect_left(offsets, self.rows) - 1
        return _SplitBoundary(
            self.stratum, sub_buckets[index], self.rows - offsets[index]
        )


def _find_split_boundaries(
    keys_df: DataFrame, fractions: Sequence[Fraction]
) -> list[_SplitBoundary]:
    """For each stratum and fraction with a nonzero target row count, find the bucket that ends at that count.

    Ranking a whole class would put half the table into one task. Instead, rows are counted by sort key prefix, and
    any bucket that contains a boundary is recounted with a longer prefix. The table is never sorted, each pass
    collects a few hundred counts, and about five passes are enough for a trillion rows.
    """
    prefix_length, boundaries = _BUCKET_DIGITS, []
    sizes = _count_rows_per_bucket(keys_df, prefix_length)
    pending = [
        _SplitBoundary(stratum, "", target_count)
        for stratum, buckets in sizes.items()
        for fraction in fractions
        if (target_count := int(sum(buckets.values()) * fraction + Fraction(1, 2)))
    ]
    while pending:
        refined, pending = [
            boundary.narrowed(sizes[boundary.stratum]) for boundary in pending
        ], []
        for boundary in refined:
            # A prefix shorter than requested is a complete sort key, which only duplicate IDs can share.
            resolved = (
                boundary.rows == sizes[boundary.stratum][boundary.bucket]
                or len(boundary.bucket) < prefix_length
            )
            (boundaries if resolved else pending).append(boundary)
        if pending:
            in_pending_bucket = substring("place", 1, prefix_length).isin(
                [boundary.bucket for boundary in pending]
            )
            prefix_length += _BUCKET_DIGITS
            sizes = _count_rows_per_bucket(
                keys_df.filter(in_pending_bucket), prefix_length
            )
    return boundaries


def _count_rows_per_bucket(
    keys_df: DataFrame, prefix_length: int
) -> dict[int, dict[str, int]]:
    sizes = defaultdict(dict)
    for stratum, bucket, size in sorted(
        keys_df.groupBy("stratum", substring("place", 1, prefix_length))
        .count()
        .collect()
    ):
        sizes[stratum][bucket] = size
    return sizes
