from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.building import make_timestamp, make_df, records
from trendspark.functions import ratings, text, times, vectors


def assert_column_mapping(spark, column_fn, input_type, expected):
    input_df = make_df(spark, {"x": input_type}, [(value,) for value in expected])
    assert [
        row["y"] for row in records(input_df.select(column_fn(col("x")).alias("y")))
    ] == list(expected.values())


def test_clean_title(spark):
    expected = {
        "Çılgın Köy Düğünü!": "lgn ky dn",
        "İSTANBUL 2025 🎉": "istanbul 2025",
        "Watch https://x.example/a?b=1 NOW": "watch now",
        "awww, cute": "a cute",
        "rock-n-roll\u00a0www": "rocknrollwww",
        None: "",
    }
    assert_column_mapping(spark, text.clean_title, "string", expected)
    expected_turkish = {"ÇILGIN Düğün ışığı": "çilgin düğün ışığı"}
    assert_column_mapping(
        spark,
        lambda title: text.clean_title(title, keep_turkish=True),
        "string",
        expected_turkish,
    )


title_fragment_strategy = st.sampled_from(
    ["http", "WWW", " ", "\x85", "\x1f", "\u2028", "\u200b", "İ"]
) | st.text(max_size=3)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(title_fragment_strategy, max_size=8).map("".join),
        min_size=30,
        max_size=60,
    )
)
def test_clean_title_matches_reference_implementation(spark, titles):
    assert_column_mapping(
        spark,
        text.clean_title,
        "string",
        {title: brute_force.clean_title(title) for title in titles},
    )


def test_parse_instant(spark):
    expected = {
        " 2025-02-01 ": make_timestamp(1),
        "2025-02-01 06:00:00": make_timestamp(1, 6),
        "2025-02-01T06:00:00.0000019Z": make_timestamp(1, 6, 1),
        "2025-02-01T06:00:00-05:30": make_timestamp(1, 11.5),
        "1500-03-01": datetime(1500, 3, 1, tzinfo=UTC),
    }
    invalid_inputs = [
        "2025-02-29",
        "2025-02-01T24:00:00",
        "2025-02-01 06:00",
        "2025",
        "0000-01-01",
        "now",
        "",
        None,
    ]
    assert_column_mapping(
        spark, times.parse_instant, "string", expected | dict.fromkeys(invalid_inputs)
    )


def test_elapsed_days_truncate_and_hours_round_half_to_even(spark):
    start = lit(make_timestamp(1, 23))
    expected_days = {
        make_timestamp(2, 1): 0,
        make_timestamp(2, 23, -1): 0,
        make_timestamp(2, 23): 1,
        make_timestamp(1, 23, -1): None,
    }
    assert_column_mapping(
        spark,
        lambda end: times.whole_days_between(start, end),
        "timestamp",
        expected_days,
    )
    expected_hours = {
        make_timestamp(1, 23, micros): hours
        for micros, hours in {18_000_000: 0, 18_000_001: 0.01, 54_000_000: 0.02}.items()
    }
    assert_column_mapping(
        spark,
        lambda end: times.rounded_hours_between(start, end),
        "timestamp",
        expected_hours,
    )


def test_potential_band_and_percent_text(spark):
    bands = {
        0.4: "low",
        0.41: "medium",
        0.65: "medium",
        0.66: "high",
        float("nan"): None,
        None: None,
    }
    assert_column_mapping(spark, ratings.potential_band, "double", bands)
    percentages = {
        0.075: "7.50%",
        1 / 32: "3.12%",
        3 / 32: "9.38%",
        1.0: "100.00%",
        1e-12: "0.00%",
        None: None,
    }
    assert_column_mapping(spark, ratings.percent_text, "double", percentages)


def test_pooling_ignores_padding(spark):
    hidden_states = [[1, 2], [3, 4], [9, 9]]
    df = make_df(
        spark,
        "states array<array<float>>, mask array<int>",
        [(hidden_states, [1, 1, 0]), (hidden_states, [0, 0, 0])],
    )
    pooled_df = df.select(
        [
            vectors.pool_tokens(df.states, df.mask, strategy).alias(strategy)
            for strategy in ("cls", "mean")
        ]
    )
    assert records(pooled_df) == [
        {"cls": [1, 2], "mean": [2, 3]},
        {"cls": [1, 2], "mean": [0, 0]},
    ]
    with pytest.raises(ValueError, match="max"):
        vectors.pool_tokens(df.states, df.mask, "max")


def test_map_vectors_preserves_nulls_and_rejects_width_mismatch(spark):
    df = make_df(spark, "v array<float>", [([1, 2],), (None,), ([3, 4],)])
    summed_df = df.select(
        vectors.map_vectors(
            "v", 2, lambda matrix: matrix.sum(axis=1, keepdims=True)
        ).alias("v")
    )
    assert [row["v"] for row in records(summed_df)] == [[3], None, [7]]
    with pytest.raises(PythonException, match="width 3"):
        df.select(vectors.map_vectors("v", 3, lambda matrix: matrix)).collect()


def test_vector_element_names_are_ordered_numerically():
    assert (
        vectors.infer_vector_width(["v_9", "v_10", "v_x", "v_012", "vv_40", "v"], "v")
        == 11
    )
    assert vectors.split_element_name("pca1") == ("pca1", None)
