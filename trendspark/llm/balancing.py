"""Skew detection: find hot hashes whose bucket size would grow with the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from trendspark.llm.tasks import Columns, map_batches, iter_text_batches

MAX_HOT_HASHES = 1_000_000


@dataclass(frozen=True)
class SkewSettings:
    """Sampling settings for hot hash detection.

    A hash is hot if it appears at least ``occurrences`` times in a ``1 / one_in`` sample of the documents.
    These settings only affect how work is distributed, never the results.
    """

    one_in: int = 256
    occurrences: int = 64

    def __post_init__(self) -> None:
        if min(self.one_in, self.occurrences) < 1:
            raise ValueError(f"Invalid settings: {self}")

    def probe(self, docs: DataFrame) -> DataFrame:
        """Sample the ``text`` column. Sampling by row also detects skew from many rows that share one ID."""
        return docs.select("text").sample(1 / self.one_in, seed=0)

    def common_hashes(
        self, docs: DataFrame, hash_fn: Callable[[list[bytes]], np.ndarray]
    ) -> Broadcast:
        """Broadcast up to ``MAX_HOT_HASHES`` hot hashes produced by ``hash_fn``, sorted in ascending order."""

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for _, texts in iter_text_batches(batch["text"]):
                    yield {"hash": hash_fn(texts).view(np.int64)}

        counts_df = (
            map_batches(self.probe(docs), hash_batches, pa.schema({"hash": pa.int64()}))
            .groupBy("hash")
            .count()
        )
        hot_df = (
            counts_df.filter(col("count") >= self.occurrences)
            .orderBy(desc("count"))
            .limit(MAX_HOT_HASHES)
        )
        return docs.sparkSession.sparkContext.broadcast(
            np.sort(hot_df.toArrow()["hash"].to_numpy().view(np.uint64))
        )


def is_hot_hash(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Return a mask of the ``hashes`` found in ``common``, the sorted array from :meth:`SkewSettings.common_hashes`."""
    if not len(common):
        return np.zeros(len(hashes), bool)
    return common[common.searchsorted(hashes) % len(common)] == hashes
