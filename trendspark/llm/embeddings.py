"""Find near-duplicate embeddings using :mod:`cap_filters` and verify them by exact cosine similarity.

Embeddings tend to share a dominant direction, which would make them all pass the same few filters. They are therefore
recentred on a point near their group's mean before filtering. This widens the angles between linked pairs by a known
amount, which is offset by extra repetitions.

A cluster of near-duplicates shares hundreds of filters, so joining vectors on filters would emit each pair many times.
Instead, each vector is assigned to the *cell* of its most frequent filter, which puts a cluster in one or a few cells,
and cells are joined on their members' filters. Each vector pair belongs to exactly one cell pair, where it is verified
by matrix multiplication. Vectors within half the threshold angle of their cell's centroid are guaranteed to link to
each other and skip verification.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from trendspark.llm.arrays import (
    flatten,
    list_lengths,
    mix64,
    to_list_array,
    lengths_to_offsets,
)
from trendspark.llm.cap_filters import design_filters
from trendspark.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    summarise_links,
)
from trendspark.llm.postings import Postings, find_shared_postings
from trendspark.llm.tasks import Columns, map_batches
from trendspark.operators.skew import look_up
from trendspark.session import checkpoint_columns, temporary_tables

VECTORS_PER_DECODING = 256
VECTORS_PER_BUCKET, MIN_BUCKETS = 8192, 16
# The origin is kept far enough inside the unit sphere that linked pairs retain at least this cosine after recentring.
LEAST_SEEN_COSINE = 0.72
# Below this group size or mean cosine, random collisions cost less than the extra repetitions that recentring needs.
MIN_CENTRED_GROUP, MIN_CENTRED_COSINE = 200, 0.1


@dataclass(frozen=True)
class CosineSettings:
    """Settings for embedding deduplication.

    Pairs with similarity exactly ``cosine`` are found with probability ``recall``; more similar pairs have higher
    recall. The code has ``directions_per_vector`` directions for each vector in the largest comparison group, so the
    number of random collisions per vector stays constant as the data grows.
    """

    cosine: float = 0.93
    recall: float = 0.999
    directions_per_vector: int = 1000
    vectors_per_tile: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        sizes = (self.directions_per_vector, self.vectors_per_tile)
        if not (0 < self.cosine < 1 and 0 < self.recall < 1 and min(sizes) > 0):
            raise ValueError(f"Invalid settings: {self}")


def find_embedding_duplicates(
    vectors: DataFrame, settings: CosineSettings = CosineSettings()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding, label)``.

    Vectors are compared if they have the same non-null label and the same dimension. They are linked if their cosine
    similarity, in double precision, is at least ``settings.cosine``. ``n_links`` counts direct links, ``component_id``
    is the smallest id in the connected component, and ``kept`` flags the rows with that id.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Each row is treated as a
    separate vector, so duplicate rows link to each other. ``component_id`` is null only if every id in the component is
    null. Other columns are ignored, and empty input gives an empty result.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    dedup_key = when(
        is_valid,
        array(*(xxhash64(lit(salt), "label", "embedding") for salt in range(2))),
    )
    keyed_vectors = vectors.select(
        col("vec_id").cast("long"), "embedding", "label", dedup_key.alias("twin")
    )
    with temporary_tables(vectors.sparkSession) as materialise:
        points = materialise(_merge_exact_duplicates(keyed_vectors))
        postings = materialise(
            _build_postings(
                points, materialise(_compute_group_origins(points, settings)), settings
            )
        )
        members = materialise(
            _mark_cores(
                materialise(_assign_primary_filters(postings).join(points, "node")),
                settings,
            )
        )
        link_summaries = materialise(
            _verify_cells(members, settings).unionByName(_link_cores(members))
        )
        valid_rows = look_up(
            keyed_vectors.filter("twin IS NOT NULL"),
            assign_components(points, link_summaries),
            "twin",
        )
        invalid_rows = keyed_vectors.filter("twin IS NULL").withColumns(
            {"n_links": lit(0), "component_id": col("vec_id")}
        )
        result = valid_rows.unionByName(invalid_rows).select(
            "vec_id", "n_links", "component_id"
        )
        return checkpoint_columns(
            result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        )


def _merge_exact_duplicates(rows: DataFrame) -> DataFrame:
    return (
        rows.filter("twin IS NOT NULL")
        .groupBy(
            "twin", xxhash64("label", size("embedding")).alias("group"), "embedding"
        )
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _compute_group_origins(points: DataFrame, settings: CosineSettings) -> DataFrame:
    """Return each group's vector ``count`` and the ``origin`` to recentre on, which is null if not recentring."""
    unit_vector = array_to_vector(
        arrow_udf(_normalise_vectors, "array<double>")("embedding")
    )
    mean = vector_to_array(Summarizer.mean(col("unit"))).alias("mean")
    group_stats = (
        points.select("group", unit_vector.alias("unit"))
        .groupBy("group")
        .agg(F.count("*").alias("count"), mean)
    )
    group_stats = group_stats.withColumn(
        "cosine", aggregate("mean", lit(0.0), lambda acc, x: acc + x**2)
    )
    max_origin_norm = max(
        0.0, 1 - math.sqrt((1 - settings.cosine) / (1 - LEAST_SEEN_COSINE))
    )
    origin = transform(
        "mean", lambda x: x * least(lit(1.0), max_origin_norm / sqrt("cosine"))
    )
    should_recentre = (col("count") >= MIN_CENTRED_GROUP) & (
        col("cosine") >= MIN_CENTRED_COSINE
    )
    return group_stats.select(
        "group", "count", when(should_recentre, origin).alias("origin")
    )


def _build_postings(
    points: DataFrame, groups: DataFrame, settings: CosineSettings
) -> DataFrame:
    """Return ``(node, filter)`` postings for all filters shared within a group. A few singleton filters may remain."""
    max_group_size, num_vectors = (
        count or 1 for count in groups.agg(F.max("count"), F.sum("count")).first()
    )
    emit_postings = partial(
        _emit_filter_postings,
        directions=settings.directions_per_vector * max_group_size,
        settings=settings,
    )
    with_origins = look_up(
        points.select("node", "group", "embedding"),
        groups.drop("count").dropna(),
        "group",
    )
    shared_postings = find_shared_postings(
        with_origins,
        emit_postings,
        max(MIN_BUCKETS, math.ceil(num_vectors / VECTORS_PER_BUCKET)),
    )
    # Truncated filter hashes can collide across groups, whose vectors must never be compared.
    filter_key = xxhash64("group", "filter").alias("filter")
    return shared_postings.join(points.select("node", "group"), "node").select(
        "node", filter_key
    )


def _recentre_vectors(
    origins: pa.Array, vectors: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the recentred, renormalised vectors and a lower bound on each one's cosine to any linked neighbour."""
    origin = np.zeros_like(vectors)
    origin[list_lengths(origins) > 0] = flatten(origins).reshape(-1, vectors.shape[1])
    radius = np.linalg.norm(vectors - origin, axis=1)
    max_sq_distance = 2 - 2 * cosine
    neighbour_radius = np.maximum(
        np.sqrt((radius**2 - max_sq_distance).clip(0)),
        1 - np.linalg.norm(origin, axis=1),
    )
    return (vectors - origin) / radius[:, None], (
        radius**2 + neighbour_radius**2 - max_sq_distance
    ) / (2 * radius * neighbour_radius)


def _emit_filter_postings(
    batches: Iterator[pa.RecordBatch], directions: int, settings: CosineSettings
) -> Iterator[Postings]:
    for batch in batches:
        widths = list_lengths(batch["embedding"])
        for width in np.unique(widths).tolist():
            min_cosine = (
                LEAST_SEEN_COSINE if batch["origin"].null_count < len(batch) else 1.0
            )
            filters = design_filters(
                width,
                directions,
                settings.cosine,
                settings.recall,
                settings.seed,
                min_cosine,
            )
            same_width_rows = batch.filter(widths == width)
            for offset in range(0, len(same_width_rows), VECTORS_PER_DECODING):
                chunk = same_width_rows.slice(offset, VECTORS_PER_DECODING)
                recentred = _recentre_vectors(
                    chunk["origin"],
                    _normalise_flat(chunk["embedding"]).reshape(-1, width),
                    settings.cosine,
                )
                rows, filter_hashes = map(
                    np.concatenate, zip(*filters.passed(*recentred))
                )
                yield chunk["node"].to_numpy()[rows], mix64(
                    filter_hashes.view(np.int64) ^ chunk["group"].to_numpy()[rows]
                )


def _normalise_flat(vectors: pa.Array) -> np.ndarray:
    """L2-normalise the vectors without overflow and return their flattened elements. Zero vectors stay zero."""
    values = flatten(vectors).astype(np.float64)
    widths = list_lengths(vectors)
    starts = lengths_to_offsets(widths)[:-1]
    eps = np.finfo(np.float64).smallest_subnormal
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts).clip(eps), widths)
    return values / np.repeat(
        np.sqrt(np.add.reduceat(values**2, starts)).clip(eps), widths
    )


def _normalise_vectors(vectors: pa.Array) -> pa.Array:
    return to_list_array(
        _normalise_flat(vectors), lengths_to_offsets(list_lengths(vectors))
    )


def _assign_primary_filters(postings: DataFrame) -> DataFrame:
    """For each vector with shared filters, return those ``filters`` and the most frequent one as ``home``."""
    shared_postings = look_up(
        postings,
        postings.groupBy("filter").count().filter("count > 1"),
        "filter",
        "inner",
    )
    primary_filter = F.max(struct("count", "filter"))["filter"]
    return shared_postings.groupBy("node").agg(
        primary_filter.alias("home"), collect_list("filter").alias("filters")
    )


def _mark_cores(assigned_points: DataFrame, settings: CosineSettings) -> DataFrame:
    """Split each primary filter's vectors into two cells: the ``core`` near the centroid, and the remainder."""
    mean = vector_to_array(Summarizer.mean(array_to_vector(col("embedding"))))
    centroids = assigned_points.groupBy("home").agg(mean.alias("centre"))
    centroid_cosine = nanvl(
        arrow_udf(_compute_cosines, "double")("embedding", "centre"), lit(0.0)
    )
    flagged = look_up(assigned_points, centroids, "home").withColumn(
        "core", centroid_cosine > math.sqrt((1 + settings.cosine) / 2) + 1e-9
    )
    return flagged.select(
        xxhash64("home", "core").alias("cell"),
        "core",
        "node",
        "copies",
        "embedding",
        "filters",
    )


def _compute_cosines(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array(
        np.add.reduceat(
            _normalise_flat(first) * _normalise_flat(second),
            lengths_to_offsets(list_lengths(first))[:-1],
        )
    )


def _link_cores(members: DataFrame) -> DataFrame:
    core_members = members.filter("core")
    cell_totals = core_members.groupBy("cell").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return look_up(core_members, cell_totals, "cell").selectExpr(
        "node", "root", "total - copies AS links"
    )


def _verify_cells(members: DataFrame, settings: CosineSettings) -> DataFrame:
    """Join cells on shared filters and compare the vectors of each cell pair in tiles of bounded size."""
    cell_filters = members.select(
        "cell", "core", explode("filters").alias("filter")
    ).distinct()
    cell_pairs = look_up(
        cell_filters.hint("rebalance"),
        cell_filters.selectExpr("filter", "cell AS other_cell"),
        "filter",
        "inner",
    )
    cell_pairs = (
        cell_pairs.filter("cell < other_cell OR cell = other_cell AND NOT core")
        .select("cell", "other_cell")
        .distinct()
    )
    tile_counts = members.groupBy("cell").agg(
        ceil(F.count("*") / settings.vectors_per_tile).alias("strips")
    )
    tiles = (
        look_up(members, tile_counts, "cell")
        .groupBy("cell", pmod(xxhash64("node"), "strips").alias("strip"))
        .agg(collect_list(struct("node", "copies", "embedding")).alias("vectors"))
    )
    other_tiles = tiles.toDF(*(f"other_{name}" for name in tiles.columns))
    tile_pairs = (
        look_up(look_up(cell_pairs, tiles, "cell"), other_tiles, "other_cell")
        .filter("cell < other_cell OR strip <= other_strip")
        .selectExpr(
            "vectors",
            "other_vectors",
            "cell = other_cell AND strip = other_strip AS same",
        )
    )
    return map_batches(
        tile_pairs.hint("rebalance"),
        partial(_verify_tiles, cosine=settings.cosine),
        LINK_SUMMARY_SCHEMA,
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], cosine: float
) -> Iterator[Columns]:
    for batch in batches:
        summaries, same_tile_flags = [], batch["same"].to_pylist()
        for left, right, is_same_tile in zip(
            _decode_tiles(batch["vectors"]),
            _decode_tiles(batch["other_vectors"]),
            same_tile_flags,
        ):
            nodes, copy_counts, vectors = (
                left if is_same_tile else map(np.concatenate, zip(left, right))
            )
            right_offset = 0 if is_same_tile else len(left[0])
            source, target = np.nonzero(left[2] @ vectors[right_offset:].T >= cosine)
            endpoints = np.stack([source, target + right_offset])[
                :, source < target + right_offset
            ]
            summaries.append(
                summarise_links(
                    nodes, copy_counts, endpoints.ravel(), endpoints[::-1].ravel()
                )
            )
        yield {
            name: np.concatenate([summary[name] for summary in summaries])
            for name in LINK_SUMMARY_SCHEMA.names
        }


def _decode_tiles(
    column: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the node ids, copy counts and unit vectors for each tile in a list column."""
    members = pc.list_flatten(column)
    nodes = members.field("node").to_numpy()
    copy_counts = members.field("copies").to_numpy()
    values = _normalise_flat(members.field("embedding"))
    offsets = lengths_to_offsets(list_lengths(members.field("embedding")))
    for start, end in pairwise(lengths_to_offsets(list_lengths(column))):
        yield nodes[start:end], copy_counts[start:end], values[
            offsets[start] : offsets[end]
        ].reshape(end - start, -1)
