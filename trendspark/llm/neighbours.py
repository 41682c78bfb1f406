"""Approximate nearest neighbour search by Euclidean distance, using one pruned :mod:`graph <graphs>` per shard.

Vectors are hash-partitioned by id, so duplicate embeddings do not skew the shards. Every query runs against every
shard, and the candidates are reranked by exact distance on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, isnotnull, lit, pmod, xxhash64

from trendspark.llm.arrays import (
    distinct,
    flatten,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    find_run_bounds,
)
from trendspark.llm.graphs import ProximityGraph
from trendspark.llm.ranking import get_top_k_per_group
from trendspark.llm.shared import SharedTable, shared
from trendspark.llm.tasks import Columns, map_groups
from trendspark.session import checkpoint_columns

# Use at least PARALLEL_SHARDS shards, unless that would leave fewer than MIN_SHARD_VECTORS vectors per shard.
PARALLEL_SHARDS, MIN_SHARD_VECTORS = 12, 1024
WAVE_GROWTH = 8

_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
# Parallel arrays of query index within the batch, node index and distance.
_Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building and searching the graph index.

    Each node has up to ``degree`` edges, found by a beam search of width ``build_beam`` and pruned with factor
    ``alpha``.

    A wider ``search_beam`` improves recall. The defaults keep recall above 0.9 on a full shard of uniformly random
    64-dimensional vectors, which are far harder to search than embeddings. Shards are searched in waves of increasing
    size, starting with ``first_wave`` shards; this reduces shuffle volume and does not affect the results.
    """

    degree: int = 48
    alpha: float = 1.2
    build_beam: int = 48
    search_beam: int = 160
    vectors_per_shard: int = 16_384
    first_wave: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(
                self.degree,
                self.alpha,
                self.build_beam,
                self.search_beam,
                self.vectors_per_shard,
                self.first_wave,
            )
            < 1
        ):
            raise ValueError(f"Invalid settings: {self}")


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Build a graph index ``(shard, node, vec_ids, embedding, edges)`` from ``vectors (vec_id, embedding)``.

    The index is a plain table that can be saved and searched repeatedly. Duplicate vectors within a shard are merged
    into one node holding all their ids, and each vector dimension gets a separate graph.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite element.
    Duplicate rows are indexed once. Other columns are ignored, and empty input returns no rows.
    """
    valid_vectors = filter_valid_vectors(vectors)
    n_vectors = valid_vectors.count()
    n_shards = max(
        1,
        math.ceil(n_vectors / settings.vectors_per_shard),
        min(PARALLEL_SHARDS, n_vectors // MIN_SHARD_VECTORS),
    )
    sharded = valid_vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(n_shards)).cast("int")
    )
    element_type = (
        pa.float32()
        if dict(valid_vectors.dtypes)["embedding"] == "array<float>"
        else pa.float64()
    )
    list_fields = {
        "vec_ids": pa.list_(pa.int64()),
        "embedding": pa.list_(element_type),
        "edges": pa.list_(pa.int32()),
    }
    schema = pa.schema({"shard": pa.int32(), "node": pa.int32(), **list_fields})
    build_fn = partial(_build_shard, settings=settings)
    return checkpoint_columns(
        map_groups(
            sharded.repartitionById(n_shards, "shard"), "shard", build_fn, schema
        )
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    count: int = 10,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return the ``count`` approximate nearest neighbours of each row in ``queries (vec_id, embedding)``.

    The output columns are ``(query_id, rank, vec_id, score)``. ``score`` is the exact Euclidean distance in double
    precision, and ties are broken by the smaller id. A query is only compared with vectors that have the same dimension
    and a different id; if there are fewer than ``count``, all are returned.

    Queries are filtered and deduplicated as in :func:`build_index`. Different vectors that share an id are ranked
    separately, both as queries and as neighbours. An empty query table or index returns no rows.
    """
    return _search(
        index, queries, count, max(settings.search_beam, 2 * count), settings.first_wave
    )


def find_exact_neighbours(
    index: DataFrame, queries: DataFrame, count: int = 10
) -> DataFrame:
    """Like :func:`find_nearest_neighbours`, but using a brute-force scan of the index instead of graph traversal."""
    return _search(index, queries, count, None, GraphSettings.first_wave)


def _search(
    index: DataFrame, queries: DataFrame, count: int, beam: int | None, first_wave: int
) -> DataFrame:
    valid_queries = (
        filter_valid_vectors(queries).distinct().withColumnRenamed("vec_id", "query_id")
    )
    valid_queries = valid_queries.withColumn("query", xxhash64("embedding"))
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    query_keys = ["query_id", "query"]
    bounded_queries = valid_queries.withColumn("bound", lit(math.inf))
    top_hits = None
    start = 0
    end = first_wave
    while start < n_shards:
        wave = index.filter(col("shard").between(start, end - 1)).repartitionById(
            min(end, n_shards) - start, "shard"
        )
        with shared(bounded_queries) as shared_queries:
            search_fn = partial(
                _search_shard, queries=shared_queries, count=count, beam=beam
            )
            hits = map_groups(wave, "shard", search_fn, _NEIGHBOUR_SCHEMA)
            candidates = (
                hits if top_hits is None else hits.unionByName(top_hits.drop("rank"))
            )
            top_hits = checkpoint_columns(
                get_top_k_per_group(candidates, query_keys, ["score", "vec_id"], count)
            )
        # Later shards only emit hits within a query's current k-th distance, so each wave shuffles a similar volume.
        bounds = top_hits.filter(col("rank") == count).select(
            *query_keys, col("score").alias("bound")
        )
        bounded_queries = valid_queries.join(bounds, query_keys, "left").fillna(
            math.inf, "bound"
        )
        start = end
        end = WAVE_GROWTH * end
    return top_hits.select("query_id", "rank", "vec_id", "score")


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)`` for rows with a non-null id and a finite, non-zero vector."""
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    embedding = (
        col("embedding") if is_float32 else col("embedding").cast("array<double>")
    )
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), embedding.alias("embedding")
    )
    is_finite = forall("embedding", lambda element: F.abs(element) < math.inf)
    return typed_vectors.filter(
        isnotnull("vec_id")
        & is_finite
        & exists("embedding", lambda element: element != 0)
    )


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table | pa.RecordBatch, np.ndarray]]:
    dims = list_lengths(rows["embedding"])
    for dim in np.unique(dims):
        group = rows.filter(dims == dim)
        yield group, flatten(group["embedding"]).reshape(-1, dim)


def _to_search_precision(vectors: np.ndarray) -> np.ndarray:
    """Upcast to float64 if squaring could overflow or underflow float32, which otherwise suffices for graph search."""
    magnitudes = np.abs(vectors).max(axis=1)
    return (
        vectors
        if 1e-12 < magnitudes.min() and magnitudes.max() < 1e12
        else vectors.astype(np.float64)
    )


def _build_shard(
    batches: Iterator[pa.RecordBatch], settings: GraphSettings
) -> Iterator[Columns]:
    for rows, vectors in _group_by_dimension(
        pa.Table.from_batches(list(batches)).sort_by("vec_id")
    ):
        # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
        vector_bytes = (vectors + 0).view(f"V{vectors[0].nbytes}").ravel()
        _, unique_idx, inverse_idx = np.unique(
            vector_bytes, return_index=True, return_inverse=True
        )
        order = _choose_insertion_order(vectors[unique_idx], settings.seed)
        points = vectors[unique_idx[order]]
        edges = ProximityGraph.build(
            _to_search_precision(points),
            settings.degree,
            settings.build_beam,
            settings.alpha,
        ).edges
        nodes, ids = np.unique(
            np.column_stack(
                [np.argsort(order)[inverse_idx], rows["vec_id"].to_numpy()]
            ),
            axis=0,
        ).T
        yield {
            "shard": np.full(len(points), rows["shard"][0].as_py()),
            "node": np.arange(len(points)),
            "vec_ids": to_list_array(ids, find_run_bounds(nodes)),
            "embedding": to_list_array(
                points.ravel(), np.arange(len(points) + 1) * points.shape[1]
            ),
            "edges": to_list_array(
                edges[edges >= 0], lengths_to_offsets((edges >= 0).sum(axis=1))
            ),
        }


def _choose_insertion_order(points: np.ndarray, seed: int) -> np.ndarray:
    """Return a random permutation that starts with the point closest to the centroid."""
    order = np.random.default_rng(seed).permutation(len(points))
    entry_idx = np.linalg.norm(
        points[order] - points.mean(axis=0, dtype=np.float64), axis=1
    ).argmin()
    return np.roll(order, -entry_idx)


@dataclass(frozen=True)
class _Shard:
    """A graph loaded from the index. Node ``n`` has the ascending ids ``ids[id_bounds[n]:id_bounds[n + 1]]``."""

    graph: ProximityGraph
    ids: np.ndarray
    id_bounds: np.ndarray

    @classmethod
    def load(cls, nodes: pa.Table, points: np.ndarray) -> _Shard:
        degrees = list_lengths(nodes["edges"])
        edges = np.full((len(points), degrees.max()), -1, np.int32)
        edges[get_segment_ids(degrees), concat_ranges(0, degrees)] = flatten(
            nodes["edges"]
        )
        return cls(
            ProximityGraph(_to_search_precision(points), edges),
            flatten(nodes["vec_ids"]),
            lengths_to_offsets(list_lengths(nodes["vec_ids"])),
        )

    def nearest(
        self, queries: pa.RecordBatch, vectors: np.ndarray, count: int, beam: int | None
    ) -> Columns:
        query_idx, nodes, distances = (
            self._walk(vectors, beam)
            if beam
            else self._scan(queries["query_id"], vectors, count)
        )
        # Only a node's smallest ids can make the top-k. Take one extra in case the query's own id is among them.
        n_ids = np.minimum(np.diff(self.id_bounds)[nodes], count + 1) * (
            distances <= queries["bound"].to_numpy()[query_idx]
        )
        ids, query_idx, distances = (
            self.ids[concat_ranges(self.id_bounds[nodes], n_ids)],
            query_idx.repeat(n_ids),
            distances.repeat(n_ids),
        )
        order = np.lexsort((ids, distances, query_idx))
        order = order[(ids != queries["query_id"].to_numpy()[query_idx])[order]]
        top_idx = order[
            concat_ranges(0, np.diff(find_run_bounds(query_idx[order]))) < count
        ]
        query_columns = {
            name: queries[name].take(query_idx[top_idx])
            for name in ("query", "query_id")
        }
        return {**query_columns, "vec_id": ids[top_idx], "score": distances[top_idx]}

    def _walk(self, vectors: np.ndarray, beam: int) -> _Candidates:
        beams = self.graph.search(vectors, beam)
        query_idx = np.nonzero(beams >= 0)[0]
        nodes = beams[beams >= 0]
        return (
            query_idx,
            nodes,
            _compute_distances(self.graph.points[nodes], vectors[query_idx]),
        )

    def _scan(
        self, query_ids: pa.Array, vectors: np.ndarray, count: int
    ) -> _Candidates:
        """Return each query's ``count`` nearest nodes plus ties, excluding nodes that hold only the query's own id."""
        id_nodes = get_segment_ids(np.diff(self.id_bounds))
        candidates = []
        for query_idx, (query_id, vector) in enumerate(
            zip(query_ids.to_numpy(), vectors)
        ):
            nodes = distinct(id_nodes[self.ids != query_id])
            distances = _compute_distances(self.graph.points[nodes], vector)
            in_top_k = distances <= np.sort(distances)[:count].max(initial=0.0)
            candidates.append(
                (
                    np.full(in_top_k.sum(), query_idx),
                    nodes[in_top_k],
                    distances[in_top_k],
                )
            )
        return tuple(map(np.concatenate, zip(*candidates)))


def _compute_distances(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points.astype(np.float64) - queries).sum(axis=1))


def _search_shard(
    batches: Iterator[pa.RecordBatch],
    queries: SharedTable,
    count: int,
    beam: int | None,
) -> Iterator[Columns]:
    node_groups = _group_by_dimension(
        pa.Table.from_batches(list(batches)).sort_by("node")
    )
    shards_by_dim = {
        points.shape[1]: _Shard.load(nodes, points) for nodes, points in node_groups
    }
    for query_batch in queries.blocks(
        min(shard.graph.batch_size for shard in shards_by_dim.values())
    ):
        for query_group, vectors in _group_by_dimension(query_batch):
            if shard := shards_by_dim.get(vectors.shape[1]):
                yield shard.nearest(query_group, vectors, count, beam)
