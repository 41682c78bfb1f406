import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import classes, to_sorted_tuples, with_conflicting_columns
from trendspark.llm import embeddings, queries
from trendspark.llm.cap_filters import design_filters
from trendspark.llm.embeddings import CosineSettings, find_embedding_duplicates


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decode_returns_exactly_the_directions_above_cap_threshold():
    filters = design_filters(64, 2500, 0.93, 0.99, 1)
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(50, 64)))
    directions = np.array(
        [[*left, *right] for left in filters.words[0].T for right in filters.words[1].T]
    )
    row_indices, direction_indices, _ = filters.decode(vectors)
    assert len(row_indices) > 50
    assert sorted(zip(row_indices, direction_indices)) == sorted(
        zip(*np.nonzero(vectors @ directions.T >= filters.cap))
    )


@pytest.mark.parametrize(
    ("width", "directions"), [(3, 1000), (64, 5_000_000), (200, 100_000)]
)
def test_filters_meet_target_recall_at_cosine_threshold(width, directions):
    rng = np.random.default_rng(2)
    filters = design_filters(width, directions, 0.93, 0.99, 1)
    vectors = l2_normalize(rng.normal(size=(500, width)))
    sides = (vectors, rotate_vectors(rng, vectors, 0.93))
    left_postings, right_postings = (
        {pair for batch in filters.passed(side) for pair in zip(*batch)}
        for side in sides
    )
    assert len({row for row, _ in left_postings & right_postings}) >= 0.97 * len(
        vectors
    )


def test_duplicate_components_match_brute_force(spark, small_batches):
    rng = np.random.default_rng(3)
    centre, *others = l2_normalize(rng.normal(size=(60, 16)))
    chain = [others[0]]
    for _ in range(20):
        chain.append(rotate_vectors(rng, chain[-1], 0.95))
    vectors = [
        *others,
        *chain,
        *(rotate_vectors(rng, centre, rng.uniform(0.96, 0.999)) * 7 for _ in range(80)),
    ]
    vectors += [
        rotate_vectors(rng, others[1], 0.9301),
        rotate_vectors(rng, others[2], 0.9299),
        *[centre] * 20,
        centre * 1e-200,
    ]
    rows = [
        (int(vec_id), vector.tolist(), 1)
        for vec_id, vector in zip(rng.permutation(900), vectors)
    ]
    rows += [
        rows[0],
        (None, rows[5][1], 1),
        (901, centre.tolist(), 2),
        (902, centre[:8].tolist(), 1),
    ]
    n_valid = len(rows)
    for invalid_vector in (
        None,
        [],
        [0.0] * 16,
        [None] + [1.0] * 15,
        [np.nan] * 16,
        [np.inf] * 16,
    ):
        rows += [
            (len(rows) + 1000, invalid_vector, 1),
            (len(rows) + 2000, invalid_vector, 1),
        ]
    rows += [(903, centre.tolist(), None), (904, centre.tolist(), None)]
    unit_vectors = [
        l2_normalize(np.array(vector) / np.abs(vector).max())
        for _, vector, _ in rows[:n_valid]
    ]

    def is_near_duplicate(i: int, j: int) -> bool:
        comparable = max(i, j) < n_valid and len(rows[i][1]) == len(rows[j][1])
        return (
            comparable
            and rows[i][2] == rows[j][2]
            and unit_vectors[i] @ unit_vectors[j] >= 0.93
        )

    ids = [row[0] for row in rows]
    expected = [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (n_links, component_id) in zip(ids, classes(ids, is_near_duplicate))
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )
    result_df = find_embedding_duplicates(
        vectors_df, CosineSettings(recall=0.999999, vectors_per_tile=8)
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


@pytest.mark.parametrize("mean_cosine", [0.0, 0.5])
def test_embedding_dedup_finds_threshold_pairs_with_subquadratic_comparisons(
    spark, tmp_path, monkeypatch, mean_cosine
):
    comparisons = []
    map_batches = embeddings.map_batches

    def spy_map_batches(df, *args):
        if "other_vectors" in df.columns:
            comparisons.extend(
                df.selectExpr("sum(size(vectors) * size(other_vectors))").first()
            )
        return map_batches(df, *args)

    monkeypatch.setattr(embeddings, "map_batches", spy_map_batches)
    rng = np.random.default_rng(4)
    for size in (2000, 4000):
        mean_direction = l2_normalize(rng.normal(size=64))
        vectors = l2_normalize(
            np.sqrt(mean_cosine) * mean_direction
            + np.sqrt(1 - mean_cosine) * l2_normalize(rng.normal(size=(size, 64)))
        )
        vectors[0] = mean_direction
        vectors[-200:] = rotate_vectors(rng, vectors[:200], 0.9301)
        (data_dir := tmp_path / str(size)).mkdir()
        table = pa.table(
            {"vec_id": range(size), "embedding": vectors.tolist(), "label": [1] * size}
        )
        pq.write_table(table, data_dir / "embeddings.parquet")
        duplicates_df = queries.embedding_dedup(spark, str(data_dir)).filter("NOT kept")
        actual = dict(duplicates_df.select("vec_id", "component_id").collect())
        assert (
            actual.items() <= {(size - 200 + n, n) for n in range(200)}
            and len(actual) >= 198
            and size - 200 in actual
        )
    assert comparisons[1] < 2.8 * comparisons[0] and comparisons[1] < 5 * size
