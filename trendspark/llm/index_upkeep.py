"""Maintenance of a stored :mod:`neighbour index <neighbours>`: measuring recall and upserting vectors."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    xxhash64,
)

from trendspark.llm.neighbours import (
    GraphSettings,
    build_index,
    find_exact_neighbours,
    find_nearest_neighbours,
    filter_valid_vectors,
)
from trendspark.operators.skew import look_up
from trendspark.session import checkpoint_columns, temporary_tables

log = logging.getLogger(__name__)


class RecallProbe:
    """Estimate the top-``count`` recall of ``index`` on a hash-based sample of up to ``sample_size`` queries.

    The ground truth is computed once, by comparing each sampled query with every indexed vector.
    """

    def __init__(
        self,
        index: DataFrame,
        queries: DataFrame,
        count: int = 10,
        sample_size: int = 500,
    ):
        sampled = (
            filter_valid_vectors(queries)
            .distinct()
            .orderBy(xxhash64("vec_id", "embedding"))
            .limit(sample_size)
        )
        self._index = index
        self._queries = checkpoint_columns(sampled)
        self._count = count
        self._truth = find_exact_neighbours(index, self._queries, count).select(
            "query_id", "vec_id"
        )

    def recall(self, settings: GraphSettings = GraphSettings()) -> float:
        """Return the fraction of true neighbours found with these settings, or 1 if there are no true neighbours."""
        results = find_nearest_neighbours(
            self._index, self._queries, self._count, settings
        ).select(*self._truth.columns)
        return 1 - self._truth.exceptAll(results).count() / max(1, self._truth.count())

    def widen(
        self, target_recall: float, settings: GraphSettings = GraphSettings()
    ) -> GraphSettings:
        """Double the search beam until recall reaches ``target_recall`` or the beam covers the largest shard."""
        (max_shard_size,) = self._index.agg(F.max("node") + 1).first()
        while (
            settings.search_beam < (max_shard_size or 0)
            and (recall := self.recall(settings)) < target_recall
        ):
            log.info(
                "A beam of %d finds only %.3f of the true neighbours",
                settings.search_beam,
                recall,
            )
            settings = replace(settings, search_beam=2 * settings.search_beam)
        return settings


def update_index(
    index: DataFrame, vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Return a new index with ``vectors (vec_id, embedding)`` upserted by id.

    An invalid vector, such as a null, deletes its id. The old node remains as a tombstone that searches can still
    traverse. Only shards left less than half full are rebuilt, together with the new vectors.

    Duplicate rows count once, rows with a null id and extra columns are ignored, and the update is idempotent.
    """
    node_key = ["shard", "width", "node"]
    nodes = index.withColumn("width", size("embedding"))
    changed_ids = vectors.select(col("vec_id").cast("long")).distinct()
    outdated = look_up(
        nodes.select(*node_key, explode("vec_ids").alias("vec_id")),
        changed_ids,
        "vec_id",
        "semi",
    )
    nodes = look_up(
        nodes,
        outdated.groupBy(node_key).agg(collect_list("vec_id").alias("outdated")),
        node_key,
    )
    with temporary_tables(index.sparkSession) as materialise:
        remaining_ids = coalesce(array_except("vec_ids", "outdated"), "vec_ids")
        nodes = materialise(
            nodes.withColumn("vec_ids", remaining_ids).select(*index.columns)
        )
        shard_sizes = nodes.groupBy("shard").agg(
            F.sum(size("vec_ids")).alias("vectors")
        )
        retained_shards = materialise(
            shard_sizes.filter(2 * col("vectors") >= settings.vectors_per_shard).select(
                "shard"
            )
        )
        to_reindex = nodes.join(retained_shards, "shard", "anti").select(
            explode("vec_ids").alias("vec_id"), "embedding"
        )
        new_shards = build_index(
            to_reindex.unionByName(filter_valid_vectors(vectors)), settings
        )
        (next_shard_id,) = retained_shards.agg(
            coalesce(F.max("shard") + 1, lit(0))
        ).first()
        renumbered = new_shards.withColumn("shard", col("shard") + next_shard_id)
        return checkpoint_columns(
            nodes.join(retained_shards, "shard", "semi").unionByName(renumbered)
        )
