import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import (
    blank_separated,
    classes,
    documents,
    apply_random_edits,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from trendspark.llm import jaccard, queries, shingles
from trendspark.llm.balancing import SkewSettings
from trendspark.llm.jaccard import JoinSettings, drop_near_duplicates, jaccard_join
from trendspark.session import temporary_tables

COLUMNS = ("doc_id", "n_shingles", "linked", "component_id")


def brute_force_jaccard(
    rows: list[tuple], percent: int = 75, length: int = 5, links: type = bool
) -> list[tuple]:
    tokenized_texts = [blank_separated(lowercase_ascii(row[1])) for row in rows]
    shingle_sets = [
        {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))}
        - {()}
        for words in tokenized_texts
    ]

    def is_near_duplicate(i: int, j: int) -> bool:
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 100 * overlap >= percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    ids = [row[0] for row in rows]
    results = zip(ids, shingle_sets, classes(ids, is_near_duplicate))
    return to_sorted_tuples(
        (doc_id, len(shingle_set), links(n_links), component_id)
        for doc_id, shingle_set, (n_links, component_id) in results
    )


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with near duplicates, a transitive chain, exact duplicates, boilerplate and borderline pairs."""
    rng = random.Random(9)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 40)
    chain_words = generate_text(rng, 400).split()
    texts = [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(90)]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 300, 2)]
    texts += [original.upper()] * 30
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(0, 14))}" for _ in range(40)
    ]
    for prefix_length in (33, 34):
        words = generate_text(rng, 44).split()
        texts += [" ".join(words), "\n".join(words[:prefix_length])]
    texts += ["one two", "ONE\ttwo ", "one two three", "a a a a a a a", "a a a a a"]
    return [*zip(rng.sample(range(5000), len(texts)), texts), *make_edge_case_rows(rng)]


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(homes_per_region=12, points_per_tile=16),
        JoinSettings(homes_per_region=2, points_per_tile=16),
        JoinSettings(count_links=True, homes_per_region=12, points_per_tile=16),
        JoinSettings(count_links=True, percent=40, shingle_words=2),
        JoinSettings(
            count_links=True, balancing=SkewSettings(one_in=2, occurrences=15)
        ),
    ],
)
def test_join_matches_brute_force_regardless_of_region_partitioning(
    spark, small_batches, settings
):
    rows = make_near_duplicate_corpus()
    link_column, link_type = (
        ("n_links", int) if settings.count_links else ("linked", bool)
    )
    result_df = (
        jaccard_join(documents(spark, rows), settings)
        .withColumn("linked", col(link_column))
        .select(*COLUMNS)
    )
    assert to_sorted_tuples(result_df) == brute_force_jaccard(
        rows, settings.percent, settings.shingle_words, link_type
    )


def test_separable_region_is_split_by_pivots_without_losing_links(spark):
    settings = JoinSettings(count_links=True, percent=90, homes_per_region=30)
    n_clusters = 8
    # Place the clusters along a line so that each is closer to some pivots than to others.
    atoms_expr = f"sequence(id % {n_clusters} * 5, id % {n_clusters} * 5 + 19) AS atoms"
    columns = (
        "id AS node",
        "1L AS copies",
        "20L AS size",
        atoms_expr,
        "array_repeat(1, 20) AS weights",
    )
    points_df = spark.range(20 * n_clusters).selectExpr(*columns)
    members_df = points_df.selectExpr(
        "0L AS region", "node", "20 AS listed", "true AS home"
    )
    with temporary_tables(spark) as store:
        regions_df = jaccard._split_regions(
            jaccard._add_region_sizes(members_df, settings, store),
            points_df,
            settings,
            store,
        )
        link_counts_df = (
            jaccard._join_regions(regions_df, points_df, settings)
            .groupBy("node")
            .agg(F.sum("links"))
        )
        assert regions_df.select("region").distinct().count() > 1
        assert dict(link_counts_df.collect()) == dict.fromkeys(
            range(20 * n_clusters), 19
        )


def test_tile_row_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    row_counts = []
    map_batches = jaccard.map_batches
    rng = random.Random(1)

    def spy_map_batches(tiles_df, *args):
        row_counts[-1] += tiles_df.count()
        return map_batches(tiles_df, *args)

    monkeypatch.setattr(jaccard, "map_batches", spy_map_batches)
    original = generate_text(rng, 200)
    for size in (4000, 8000):
        row_counts.append(0)
        result_df = jaccard_join(
            documents(
                spark,
                [
                    (doc_id, apply_random_edits(rng, original, 2))
                    for doc_id in range(size)
                ],
            )
        )
        assert result_df.filter("component_id = 0").count() == size
    assert row_counts[1] < 2.5 * row_counts[0] and row_counts[1] < 4 * size


def test_frequent_shingles_are_not_shuffled_to_buckets(
    spark, small_batches, monkeypatch
):
    shuffle_inputs = {}
    map_groups = shingles.map_groups

    def spy_map_groups(blocks_df, key, *args):
        shuffle_inputs[key] = blocks_df
        return map_groups(blocks_df, key, *args)

    monkeypatch.setattr(shingles, "map_groups", spy_map_groups)
    rng = random.Random(4)
    passage = generate_text(rng, 30)
    docs_df = documents(
        spark, [(7, f"{passage} word{i} {generate_text(rng, 9)}") for i in range(200)]
    )
    profiles_df = shingles.build_shingle_profiles(
        docs_df, 5, 50, SkewSettings(one_in=4, occurrences=10)
    )
    shuffled_hashes = (
        shuffle_inputs["bucket"]
        .filter("bucket >= 0")
        .selectExpr("explode(hashes)")
        .collect()
    )
    assert len(shuffled_hashes) == len(set(shuffled_hashes)) == 200 * 10
    assert {(row["size"], sum(row.weights)) for row in profiles_df.collect()} == {
        (36, 26)
    }


def test_long_near_duplicates_are_distributed_across_tiles(spark, monkeypatch):
    atoms_by_tile = []
    map_batches = jaccard.map_batches

    def spy_map_batches(tiles_df, *args):
        atoms_by_tile.extend(
            n_atoms
            for _, n_atoms in tiles_df.groupBy("tile")
            .agg(F.sum(F.size("atoms")))
            .collect()
        )
        return map_batches(tiles_df, *args)

    monkeypatch.setattr(jaccard, "map_batches", spy_map_batches)
    rng = random.Random(5)
    original = generate_text(rng, 3000)
    rows = [(doc_id, apply_random_edits(rng, original, 35)) for doc_id in range(100)]
    result_df = jaccard_join(
        documents(spark, rows), JoinSettings(count_links=True, atoms_per_tile=20_000)
    )
    assert to_sorted_tuples(
        result_df.select("doc_id", "n_shingles", "n_links", "component_id")
    ) == brute_force_jaccard(rows, links=int)
    assert max(atoms_by_tile) < 4 * 20_000


def test_jaccard_classes_query_matches_brute_force(spark, medium_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    ]
    assert to_sorted_tuples(
        queries.jaccard_classes(spark, medium_dir).select(*COLUMNS)
    ) == brute_force_jaccard(rows)


def test_drop_near_duplicates_keeps_one_row_per_component_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(2)
    text = generate_text(rng, 100)
    other_text = generate_text(rng, 100)
    docs_df = documents(
        spark,
        [
            (3, text),
            (3, text),
            (4, f"{text} more"),
            (4, other_text),
            (None, text),
            (5, None),
            (6, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (3, text),
        (4, other_text),
        (5, None),
        (6, None),
    ]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        JoinSettings(percent=0)
