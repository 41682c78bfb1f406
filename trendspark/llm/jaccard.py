"""Exact similarity self-join of documents, using the Jaccard distance between their shingle sets.

Each document is a *home* member of the Voronoi region of its nearest pivot. It is also replicated to every region
where the triangle inequality cannot rule out a match. Regions with many home members are recursively split around new
pivots. Finally, each region compares its home members with all its members, so every document is compared with each of
its matches exactly once.

Unrelated texts are all at distance 1, so a few global pivots would be equidistant from nearly every document and the
distance bounds would replicate every document to every region. The initial pivots are instead selected locally, among
documents that share rare shingles, and a document is only checked against regions that contain one of its rarest
shingles (prefix filtering). No other region can contain a match.

Pivots cannot split a large cluster of near-duplicates, and comparing all its pairs is too expensive. Connected
components do not need every pair: the cluster is first linked through a probe sample of a few hundred members, and only
documents left outside its largest component are searched further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from trendspark.llm.arrays import (
    flatten,
    list_lengths,
    mix64,
    lengths_to_offsets,
    get_segment_ids,
    find_run_bounds,
)
from trendspark.llm.balancing import SkewSettings
from trendspark.llm.components import (
    LINK_SUMMARY_SCHEMA,
    connected_components,
    assign_components,
    summarise_links,
)
from trendspark.llm.shingles import build_shingle_profiles
from trendspark.llm.tasks import Columns, map_batches
from trendspark.operators.skew import look_up
from trendspark.session import checkpoint_columns, temporary_tables

PIVOT_SELECTION_ROUNDS = 3
PIVOTS_PER_SPLIT = 4
PROBE_SIZE = 256
ATOMS_PER_PRODUCT = 2048
MAX_BROADCAST_KEYS = 1_000_000
_EPSILON = 1e-9

Materialiser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class JoinSettings:
    """Jaccard join settings. ``percent`` and ``shingle_words`` define a link; the rest never affect which pairs match.

    Each side of a tile has about ``points_per_tile`` documents, or fewer if their atoms exceed ``atoms_per_tile``. The
    default ``balancing`` treats a shingle as a hot key from about 250,000 documents; rarer ones add less to a bucket
    than its normal load. ``count_links`` adds each document's link count, which requires comparing all pairs in a
    cluster of near-duplicates.
    """

    percent: int = 75
    shingle_words: int = 5
    count_links: bool = False
    homes_per_region: int = 256
    points_per_tile: int = 1024
    atoms_per_tile: int = 2_000_000
    balancing: SkewSettings = SkewSettings(one_in=4096)

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.homes_per_region,
            self.points_per_tile,
            self.atoms_per_tile,
        )
        if not 0 < self.percent <= 100 or min(sizes) < 1:
            raise ValueError(f"Invalid settings: {self}")

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked documents, plus a floating-point tolerance."""
        return 1 - self.percent / 100 + _EPSILON


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, linked, text_hash)`` for every row of ``docs``.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each document becomes a set of shingles, identified by
    64-bit hashes; a text shorter than one shingle counts as a single shingle. Two documents are linked when their
    intersection is at least ``percent`` of their union. ``component_id`` is the smallest id in the connected component,
    and ``linked`` is true if the document has any link. With ``count_links``, ``n_links`` counts its direct links.

    Null and blank texts have an empty set and are never linked. Texts are never truncated. Every row is a separate
    document, even if it is a duplicate or shares its id; ``text_hash`` is ``xxhash64(text)`` and distinguishes texts
    that share an id. A null id is never the ``component_id`` of a component with a non-null id. Other columns are
    ignored, and empty input gives empty output.
    """
    with temporary_tables(docs.sparkSession) as materialise:
        profiles = materialise(
            build_shingle_profiles(
                docs, settings.shingle_words, settings.percent, settings.balancing
            )
        )
        rows = profiles.select(
            "doc_id", col("size").alias("n_shingles"), "text_hash", "twin"
        )
        points = materialise(_merge_duplicate_profiles(profiles))
        members, summaries = (
            _add_region_sizes(
                _assign_initial_regions(points, settings, materialise),
                settings,
                materialise,
            ),
            [],
        )
        if (
            not settings.count_links
            and not members.filter(_is_oversized(settings)).isEmpty()
        ):
            summaries.append(
                materialise(
                    _probe_oversized_regions(
                        members.filter(_is_oversized(settings)), points, settings
                    )
                )
            )
            members = _add_region_sizes(
                _prune_connected_members(members, summaries[0], settings, materialise),
                settings,
                materialise,
            )
        summaries.append(
            _join_regions(
                _split_regions(members, points, settings, materialise), points, settings
            )
        )
        link_summary = materialise(reduce(DataFrame.union, summaries))
        # After pruning, a link may have been found from only one of its endpoints.
        link_summary = (
            link_summary
            if settings.count_links
            else link_summary.withColumn("links", lit(1))
        )
        assigned = look_up(
            rows.filter("twin IS NOT NULL"),
            assign_components(points, link_summary),
            "twin",
        )
        singletons = rows.filter("twin IS NULL").withColumns(
            {"n_links": lit(0), "component_id": col("doc_id")}
        )
        link_cols = [
            expr("n_links > 0 AS linked"),
            *(["n_links"] if settings.count_links else []),
        ]
        result = assigned.unionByName(singletons).select(
            "doc_id", "n_shingles", "component_id", *link_cols, "text_hash"
        )
        return checkpoint_columns(result)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_join` component, with all its columns.

    Rows with that document's id and text are deduplicated to one. Unlinked rows are always kept. The texts are shuffled
    only if more than ``MAX_BROADCAST_KEYS`` documents are dropped.
    """
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    duplicate_keys = checkpoint_columns(
        jaccard_join(docs, settings)
        .filter("linked")
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(F.max(is_canonical).alias("first"), count("*").alias("rows"))
        .filter("NOT first OR rows > 1")
    )
    n_keys, n_canonical_keys = duplicate_keys.agg(count("*"), count_if("first")).first()
    maybe_broadcast = broadcast if n_keys <= MAX_BROADCAST_KEYS else lambda df: df
    key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )
    keyed = docs.select(struct("*").alias("document"), key.alias("key"))
    deduped = keyed.join(maybe_broadcast(duplicate_keys), "key", "left_anti")
    if n_canonical_keys:
        deduped = deduped.unionByName(
            keyed.join(
                maybe_broadcast(duplicate_keys.filter("first")), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped.select("document.*")


def _merge_duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Merge documents with identical profiles into one point, so that duplicates are compared only once."""
    profile_cols = [
        any_value(name).alias(name) for name in ("size", "atoms", "weights", "leading")
    ]
    return (
        profiles.filter("twin IS NOT NULL")
        .groupBy("twin")
        .agg(
            F.min("row").alias("node"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            *profile_cols,
        )
    )


def _assign_initial_regions(
    points: DataFrame, settings: JoinSettings, materialise: Materialiser
) -> DataFrame:
    """Assign each point to its nearest candidate pivot and replicate it to other regions within the distance bounds.

    Returns ``(region, node, listed, home)``. In each selection round, every prefix atom picks the min-hash point that
    contains it, and every point takes the min-hash pick of its atoms. Points that share an atom therefore converge on
    a few pivots, however many points there are.
    """
    prefix_atoms = points.select(
        "node", explode(F.slice("atoms", 1, col("leading"))).alias("atom")
    )
    choice_cols = [f"choice_{round_idx}" for round_idx in range(PIVOT_SELECTION_ROUNDS)]
    min_hash_aggs = [
        min_by(name, xxhash64(lit(name), name)).alias(name) for name in choice_cols
    ]
    atom_choices = (
        prefix_atoms.withColumns(dict.fromkeys(choice_cols, col("node")))
        .groupBy("atom")
        .agg(*min_hash_aggs)
    )
    node_choices = (
        look_up(prefix_atoms, atom_choices, "atom").groupBy("node").agg(*min_hash_aggs)
    )
    candidate_pivots = node_choices.select(
        "node", explode(array_distinct(array(*choice_cols))).alias("pivot")
    )
    by_node = _add_pivot_distance(candidate_pivots, points).groupBy("node", "listed")
    nearest = by_node.agg(F.min(struct("distance", "pivot")).alias("nearest"))
    home_members = materialise(
        nearest.select("node", "listed", "nearest.pivot", "nearest.distance")
    )

    region_atoms = (
        prefix_atoms.join(home_members, "node").select("atom", "pivot").distinct()
    )
    candidate_replicas = (
        look_up(prefix_atoms, region_atoms, "atom", "inner")
        .select("node", "pivot")
        .distinct()
    )
    candidate_replicas = candidate_replicas.join(
        home_members, ["node", "pivot"], "left_anti"
    )
    distance_bounds = home_members.groupBy("pivot").agg(
        (F.min("distance") - settings.radius).alias("inner"),
        (F.max("distance") + settings.radius).alias("outer"),
    )
    replicas = look_up(
        _add_pivot_distance(candidate_replicas, points), distance_bounds, "pivot"
    )
    replicas = replicas.filter(col("distance").between(col("inner"), col("outer")))
    member_cols = ("pivot AS region", "node", "listed")
    return home_members.selectExpr(*member_cols, "true AS home").union(
        replicas.selectExpr(*member_cols, "false AS home")
    )


def _add_region_sizes(
    members: DataFrame, settings: JoinSettings, materialise: Materialiser
) -> DataFrame:
    """Add each region's ``homes`` and ``members`` counts and the dimensions of its tile grid."""
    grid = _count_strips(col("home"), settings).alias("tile_rows"), _count_strips(
        lit(True), settings
    ).alias("tile_columns")
    region_sizes = members.groupBy("region").agg(
        count_if("home").alias("homes"), count("*").alias("members"), *grid
    )
    return materialise(look_up(members, region_sizes, "region"))


def _is_oversized(settings: JoinSettings) -> Column:
    return col("members") > settings.points_per_tile


def _probe_oversized_regions(
    oversized: DataFrame, points: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compare each oversized region's home members with a small sample of its members: a single column of tiles."""
    n_columns = greatest("tile_columns", floor(col("members") / PROBE_SIZE))
    return _join_regions(
        oversized.withColumn("tile_columns", n_columns),
        points,
        settings,
        first_column_only=True,
    )


def _prune_connected_members(
    members: DataFrame,
    probe_links: DataFrame,
    settings: JoinSettings,
    materialise: Materialiser,
) -> DataFrame:
    """Replace an oversized region's home members with the members outside its largest component, if those are fewer.

    Every undiscovered link has such a member as an endpoint, and home members are compared with all members.
    """
    oversized = members.filter(_is_oversized(settings)).join(
        connected_components(probe_links), "node", "left"
    )
    oversized = materialise(oversized.withColumn("root", coalesce("root", "node")))
    n_outside = (F.sum("count") - F.max("count")).alias("outsiders")
    component_sizes = oversized.groupBy("region", "root").count()
    largest_components = component_sizes.groupBy("region").agg(
        max_by("root", "count").alias("main"), n_outside
    )
    is_home = expr("if(outsiders < homes, root != main, home) AS home")
    others = members.filter(~_is_oversized(settings)).select(
        "region", "node", "listed", "home"
    )
    return others.union(
        look_up(oversized, materialise(largest_components), "region").select(
            "region", "node", "listed", is_home
        )
    )


def _split_regions(
    regions: DataFrame,
    points: DataFrame,
    settings: JoinSettings,
    materialise: Materialiser,
) -> DataFrame:
    """Split regions recursively and return ``(region, node, home, tile_rows, tile_columns)`` for the leaf regions.

    Any match of a home member of pivot ``p`` is at most two radii farther from ``p`` than from its own nearest pivot.
    If a split would not halve a region's comparisons, the region is too dense for pivots and is only tiled.
    """
    leaves = []
    n_comparisons = F.sum(col("homes").cast("double"))
    while not (
        parents := regions.filter(col("homes") > settings.homes_per_region)
    ).isEmpty():
        pivot_bucket = pmod(xxhash64("region", "node"), lit(PIVOTS_PER_SPLIT))
        pivots = (
            parents.filter("home")
            .groupBy("region", pivot_bucket)
            .agg(F.min("node").alias("pivot"))
        )
        distances = _add_pivot_distance(
            look_up(parents.drop("listed"), pivots.select("region", "pivot"), "region"),
            points,
        )
        sort_key = struct("distance", xxhash64("node", "pivot"), "pivot")
        members = materialise(
            distances.withColumn(
                "nearest", F.min(sort_key).over(Window.partitionBy("region", "node"))
            )
            .filter(col("distance") <= col("nearest.distance") + 2 * settings.radius)
            .select(
                xxhash64("region", "pivot").alias("region"),
                "node",
                "listed",
                (col("home") & (col("pivot") == col("nearest.pivot"))).alias("home"),
                col("region").alias("parent"),
            )
        )
        children = _add_region_sizes(members, settings, materialise)
        cost_before = parents.groupBy("region").agg(n_comparisons.alias("before"))
        cost_after = children.groupBy(col("parent").alias("region")).agg(
            n_comparisons.alias("after")
        )
        accepted_splits = materialise(
            cost_before.join(cost_after, "region")
            .filter("2 * after <= before")
            .select("region")
        )
        leaves.append(look_up(regions, accepted_splits, "region", "anti"))
        regions = look_up(
            children, accepted_splits.toDF("parent"), "parent", "semi"
        ).drop("parent")
    return reduce(DataFrame.unionByName, leaves, regions)


def _count_strips(condition: Column, settings: JoinSettings) -> Column:
    """Count the tile rows or columns needed to keep members matching ``condition`` within the point and atom limits."""
    n_points = count_if(condition)
    n_atoms = F.sum(when(condition, col("listed")))
    return least(
        n_points,
        ceil(
            greatest(
                n_points / settings.points_per_tile, n_atoms / settings.atoms_per_tile
            )
        ),
    )


def _add_pivot_distance(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Add the Jaccard ``distance`` between ``node`` and ``pivot``, and the node's atom count as ``listed``."""
    pivots = points.selectExpr(
        "node AS pivot", "size AS pivot_size", "atoms AS pivot_atoms"
    )
    joined = pairs.join(points.select("node", "size", "atoms", "weights"), "node").join(
        pivots, "pivot"
    )
    # Mark the UDF nondeterministic, or Spark would evaluate it again in a second worker for a filter on the distance.
    overlap = arrow_udf(_compute_overlap_weight, "long").asNondeterministic()(
        "atoms", "weights", "pivot_atoms"
    )
    distance = expr("if(node = pivot, 0D, 1 - common / (size + pivot_size - common))")
    metric_cols = distance.alias("distance"), F.size("atoms").alias("listed")
    return joined.withColumn("common", overlap).select(*pairs.columns, *metric_cols)


def _compute_overlap_weight(
    atoms: pa.Array, weights: pa.Array, others: pa.Array
) -> pa.Array:
    row = get_segment_ids(list_lengths(atoms))
    other_row = get_segment_ids(list_lengths(others))
    is_shared = np.isin(
        flatten(atoms) ^ mix64(row).view(np.int64),
        flatten(others) ^ mix64(other_row).view(np.int64),
        True,
    )
    return pa.array(
        np.bincount(row[is_shared], flatten(weights)[is_shared], len(atoms)).astype(
            np.int64
        )
    )


def _join_regions(
    regions: DataFrame,
    points: DataFrame,
    settings: JoinSettings,
    first_column_only: bool = False,
) -> DataFrame:
    """Compare home members with all members. Large regions are tiled, with home members by row and all by column."""
    bucketed = regions.filter("tile_rows > 0").withColumns(
        {
            "own_row": pmod(xxhash64("node"), "tile_rows"),
            "own_column": pmod(xxhash64("node"), "tile_columns"),
        }
    )
    is_query = col("home") & (col("tile_row") == col("own_row"))
    last_column = lit(0) if first_column_only else col("tile_columns") - 1
    all_rows = sequence(lit(0), col("tile_rows") - 1)
    all_columns = sequence(lit(0), last_column)
    target_rows = when(col("own_column") <= last_column, all_rows).when(
        col("home"), array("own_row")
    )
    target_columns = when(is_query, all_columns).otherwise(array("own_column"))
    tiles = (
        bucketed.withColumn("tile_row", explode(target_rows))
        .withColumn("tile_column", explode(target_columns))
        .select(
            xxhash64("region", "tile_row", "tile_column").alias("tile"),
            "node",
            is_query.alias("asks"),
            (col("tile_column") == col("own_column")).alias("answers"),
        )
        .join(points.select("node", "copies", "size", "atoms", "weights"), "node")
    )
    join_tiles = partial(_join_tiles, percent=settings.percent)
    return map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile", "node"),
        join_tiles,
        LINK_SUMMARY_SCHEMA,
    )


def _join_tiles(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[Columns]:
    for batch in _rebatch_by_tile(batches):
        tile, node, copies, size, is_query, is_candidate = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("tile", "node", "copies", "size", "asks", "answers")
        )
        lengths = list_lengths(batch["atoms"])
        atoms = flatten(batch["atoms"])
        weights = flatten(batch["weights"])
        offsets = lengths_to_offsets(lengths)
        summaries = []
        for start, end in pairwise(find_run_bounds(tile)):
            if end - start == 1:
                continue
            rows = slice(start, end)
            atom_slice = slice(offsets[start], offsets[end])
            left = np.flatnonzero(is_query[rows])
            right = np.flatnonzero(is_candidate[rows])
            intersection = _count_intersections(
                lengths[rows], atoms[atom_slice], weights[atom_slice], left, right
            )
            union = size[rows][left, None] + size[rows][right] - intersection
            source, target = np.nonzero(
                (100 * intersection >= percent * union) & (left[:, None] != right)
            )
            summaries.append(
                summarise_links(node[rows], copies[rows], left[source], right[target])
            )
        if summaries:
            yield {
                name: np.concatenate([part[name] for part in summaries])
                for name in LINK_SUMMARY_SCHEMA.names
            }


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by tile so that no tile spans more than one batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = find_run_bounds(rows["tile"].to_numpy())[-2]
        yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _count_intersections(
    lengths: np.ndarray,
    atoms: np.ndarray,
    weights: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right profiles, using matrix products of bounded width."""
    unique_atoms, atom_idx = np.unique(atoms, return_inverse=True)
    point_idx = get_segment_ids(lengths)
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(unique_atoms), ATOMS_PER_PRODUCT):
        width = min(ATOMS_PER_PRODUCT, len(unique_atoms) - start)
        in_block = (atom_idx >= start) & (atom_idx < start + width)
        matrix = np.zeros((len(lengths), width))
        matrix[point_idx[in_block], atom_idx[in_block] - start] = weights[in_block]
        intersections += matrix[left] @ np.sign(matrix[right]).T
    return intersections
