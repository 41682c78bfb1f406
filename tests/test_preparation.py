import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat
from tests.building import make_df, records, read_table_records, collect_sorted_tuples
from trendspark.errors import NotTrainableError
from trendspark.learning import categories, splitting
from trendspark.learning.preparation import Preprocessor, impute
from trendspark.learning.projection import Projection
from trendspark.learning.scaling import NumericFeature, Scaling
from trendspark.operators import statistics
from trendspark.plans.preparation_sql import STANDARDIZED_FEATURES
from trendspark.plans.titles import feature_medians_approx


def make_labelled_df(spark, negatives, positives):
    return spark.range(negatives + positives).selectExpr(
        "string(id) AS video_id", f"int(id < {positives}) AS label"
    )


def get_expected_test_ids(ids):
    sorted_ids = sorted(
        map(str, ids),
        key=lambda video_id: hashlib.md5(f"42:{video_id}".encode()).hexdigest(),
    )
    return set(sorted_ids[: round(len(sorted_ids) / 5)])


def collect_test_ids(df):
    return {row["video_id"] for row in records(splitting.get_test_split(df))}


def collect_features(preprocessor, df):
    return np.array([row["features"] for row in records(preprocessor.apply(df))])


@pytest.mark.parametrize(
    ("negatives", "positives", "digits"), [(3, 2, 2), (0, 8, 2), (20_003, 1_012, 1)]
)
def test_stratified_split_holds_out_one_fifth_of_each_label(
    spark, monkeypatch, negatives, positives, digits
):
    monkeypatch.setattr(splitting, "_BUCKET_DIGITS", digits)
    expected = get_expected_test_ids(range(positives)) | get_expected_test_ids(
        range(positives, positives + negatives)
    )
    assert (
        collect_test_ids(
            splitting.with_split(make_labelled_df(spark, negatives, positives))
        )
        == expected
    )


def test_duplicate_videos_stay_in_the_same_split(spark):
    videos_df = make_labelled_df(spark, 7, 0)
    split_counts = collect_sorted_tuples(
        splitting.with_split(videos_df.union(videos_df))
        .groupBy("video_id", "split")
        .count()
    )
    assert [count for *_, count in split_counts] == [2] * 7


def test_unstratified_split_ignores_label(spark):
    assert collect_test_ids(
        splitting.with_split(make_labelled_df(spark, 97, 6), by_label=False)
    ) == get_expected_test_ids(range(103))


def test_folds_differ_by_at_most_one_video_per_label(spark):
    sizes = Counter(
        collect_sorted_tuples(
            splitting.with_folds(make_labelled_df(spark, 100, 5), 3).select(
                "label", "fold"
            )
        )
    )
    assert [sorted(sizes[label, fold] for fold in range(3)) for label in (0, 1)] == [
        [33, 33, 34],
        [1, 2, 2],
    ]


@pytest.mark.parametrize(
    ("negatives", "positives", "expected"),
    [(6, 2, [(0, 1, 2 / 3), (1, 3, 2)]), (0, 4, [(1, 1, 0.5)])],
)
def test_class_weights(spark, negatives, positives, expected):
    df = make_labelled_df(spark, negatives, positives)
    counts = splitting.ClassCounts.of(df)
    assert (
        collect_sorted_tuples(
            df.select(
                "label", counts.boosting_weight, counts.balanced_weight
            ).distinct()
        )
        == expected
    )


def test_medians_are_exact_beyond_sketch_accuracy(spark):
    df = spark.range(100_000, numPartitions=7).selectExpr(
        "exp(20 * rand(1)) AS skewed",
        "id AS ordered",
        "id % 2 AS halves",
        "if(id % 3 = 0, 0.5, rand(2)) AS copies",
        "if(id % 5 = 0, double('NaN'), nullif(id % 1001, 7)) AS gaps",
    )
    actual = {
        row.feature: row.median
        for row in statistics.exact_medians(df, df.columns).collect()
    }
    assert actual == df.toPandas().median().to_dict()


def test_wide_vector_medians_are_exact_and_use_hash_aggregation(
    spark, monkeypatch, capsys
):
    rng = np.random.default_rng(0)
    matrix = 1000 + rng.normal(size=(40, 1539)) * np.logspace(-9, 6, 1539)
    matrix[:, 0], matrix[:, 1] = [-np.inf, -1e308, 0, 5e-324, np.inf] * 8, [
        -3.0,
        np.inf,
    ] * 20
    middle_buckets = statistics._middle_buckets
    monkeypatch.setattr(
        statistics,
        "_middle_buckets",
        lambda df, by: df.explain() or middle_buckets(df, by),
    )
    df = make_df(
        spark, "v array<double>, none int", [(vector, None) for vector in matrix]
    )
    actual = {
        row.feature: row.median
        for row in statistics.exact_medians(df, df.columns).collect()
    }
    assert actual == {"none": None} | {
        f"v_{index}": median for index, median in enumerate(np.median(matrix, axis=0))
    }
    query_plans = capsys.readouterr().out
    assert (
        " HashAggregate" in query_plans
        and "ObjectHash" not in query_plans
        and "SortAggregate" not in query_plans
    )


def test_approximate_median_rank_error_is_within_half_a_percent(spark, medium_dir):
    stats_by_feature = {
        row["feature"]: row
        for row in records(feature_medians_approx(spark, medium_dir))
    }
    assert len(stats_by_feature) == 128
    for modality in ("title", "image"):
        vectors = np.array(
            [
                row[f"{modality}_emb"]
                for row in read_table_records(medium_dir, f"{modality}_vectors")
            ]
        )
        for index, values in enumerate(vectors.T):
            _, *exact_stats, estimate = stats_by_feature[
                f"{modality}_emb_{index}"
            ].values()
            assert exact_stats == [len(values), values.min(), values.max()]
            assert max(np.mean(values < estimate), np.mean(values > estimate)) <= 0.505


SCHEMA = (
    "n int, flat double, empty int, v array<float>, word string, thumbnail_cluster int"
)
COLUMNS = ["n", "flat", "empty", "v", "word", "thumbnail_cluster", "absent"]
TRAIN_ROWS = [
    (1, 0.1, None, [1], "b", 3),
    (2, 0.1, None, [2], "a", 11),
    (3, 0.1, None, None, "b", 11),
    (10, 0.1, None, [float("nan")], "a", None),
    (None, 0.1, None, [6], None, 3),
]


def test_imputes_with_interpolated_median_and_smallest_mode(spark):
    train_df = make_df(spark, SCHEMA, TRAIN_ROWS)
    assert collect_sorted_tuples(statistics.feature_defaults(train_df, COLUMNS)) == [
        ("empty", "numeric", None, None, 5),
        ("flat", "numeric", 0.1, None, 0),
        ("n", "numeric", 2.5, None, 1),
        ("thumbnail_cluster", "categorical", None, "11", 1),
        ("v_0", "numeric", 2, None, 2),
        ("word", "categorical", None, "a", 1),
    ]
    all_null_df = make_df(spark, SCHEMA, [[None] * 6]).drop("v")
    assert collect_sorted_tuples(impute(all_null_df, train_df, COLUMNS)) == [
        (2.5, 0.1, 0, "a", "11", 5)
    ]


def test_preprocessor_imputes_then_scales_and_drops_first_category(spark):
    preprocessor = Preprocessor.fit(make_df(spark, SCHEMA, TRAIN_ROWS), COLUMNS)
    feature_names = [
        "num__n",
        "num__flat",
        "num__empty",
        "num__v_0",
        "cat__word_b",
        "cat__thumbnail_cluster_3",
    ]
    assert preprocessor.input_names == feature_names
    n = np.array([1, 2, 3, 10, 2.5])
    v = np.array([1, 2, 2, 2, 6])
    expected = [
        [(7 - n.mean()) / n.std(), 0, 0, (0 - v.mean()) / v.std(), 1, 0],
        [(2.5 - n.mean()) / n.std(), 0, 0, (2 - v.mean()) / v.std(), 0, 1],
    ]
    unseen_df = make_df(
        spark, SCHEMA, [(7, 9.0, 9, [0], "b", 7), (None, None, None, None, "new", 3)]
    )
    np.testing.assert_allclose(collect_features(preprocessor, unseen_df), expected)


def test_preprocessor_aligns_input_to_stored_feature_order_and_defaults(spark):
    feature_defaults = [
        ("v_1", None),
        ("absent", 5.0),
        ("n", None),
        ("undefined", None),
        ("v_0", None),
    ]
    preprocessor = Preprocessor(
        Scaling(
            tuple(
                NumericFeature(name, default, 1.0, 2.0)
                for name, default in feature_defaults
            )
        )
    )
    aligned = collect_features(
        preprocessor, make_df(spark, "n int, v array<float>", [(3, [7, 9])])
    )
    assert aligned.tolist() == [[4, 2, 1, -0.5, 3]]
    with pytest.raises(Exception, match="expects v vectors of width 2"):
        collect_features(
            preprocessor, make_df(spark, "n int, v array<float>", [(3, [7, 9, 11])])
        )


def test_high_cardinality_column_is_encoded_without_collecting_to_driver(
    spark, monkeypatch
):
    df = spark.range(1_500_000).selectExpr(
        "id", "format_string('%07d', least(id, 999999)) AS tag"
    )
    collected, original_collect = [], type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected.append(original_collect(self)) or collected[-1],
    )
    vocabulary = categories.VocabularyTable.fit(df, ["tag"])
    assert (vocabulary.width, vocabulary.defaults) == (999_999, {"tag": "0999999"})
    assert (
        vocabulary.encode(df).where("tag_number = least(id, 999999)").count()
        == 1_500_000
    )
    assert max(map(len, collected)) == 1


def test_sparse_and_dense_one_hot_encodings_match_feature_names(spark):
    schema = "word string, none string, code int"
    train_df = make_df(
        spark,
        schema,
        [("😀", None, 3), ("\uffee", None, 11), ("", None, 3), (None, None, None)] * 2,
    )
    vocabulary = categories.VocabularyTable.fit(
        train_df, train_df.columns, slice_rows=2
    )
    feature_names = ["cat__word_\uffee", "cat__word_😀", "cat__code_3"]
    assert collect_sorted_tuples(vocabulary.input_names) == list(
        enumerate(feature_names)
    )
    encoded_df = vocabulary.encode(
        make_df(spark, schema, [("😀", "x", None), (None, None, 11), ("new", None, 3)])
    )
    dense_col = concat(*map(vocabulary.indicators, train_df.columns))
    actual = sorted(
        encoded_df.select(
            dense_col, vocabulary.sparse_indicators, vocabulary.active_names
        ).collect()
    )
    assert [dense for dense, _, _ in actual] == [[0, 0, 0], [0, 0, 1], [0, 1, 1]]
    for dense, sparse, active_names in actual:
        assert sparse.toArray().tolist() == dense and active_names == [
            feature_names[index] for index in sparse.indices
        ]


def test_model_vocabulary_enforces_max_entries(spark):
    assert (
        len(
            categories.fit_vocabularies(
                make_labelled_df(spark, 100_001, 0), ["video_id"]
            )[0].entries
        )
        == 100_001
    )
    with pytest.raises(NotTrainableError, match="too many"):
        categories.fit_vocabularies(
            make_labelled_df(spark, 6, 0), ["video_id"], max_entries=5
        )


@pytest.mark.parametrize("copies", [1, 3])
def test_zero_variance_vectors_project_to_zero(spark, copies):
    df = make_df(spark, "v array<float>", [([1, 2, 3],)] * copies)
    components = Projection.fit(df, col("v"), 5).components(col("v"))
    assert collect_sorted_tuples(df.select(components)) == [([0, 0, 0],)] * copies
