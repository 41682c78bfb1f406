from types import SimpleNamespace

import pytest

from tests import brute_force
from tests.building import make_df, read_table_records, collect_sorted_tuples
from trendspark.jobs.features import write_title_features
from trendspark.operators.titles import pooled_titles
from trendspark.sources.tables import open_table


def make_length_encoder(width):
    return SimpleNamespace(
        name="length",
        width=width,
        encode=lambda titles: [[len(title), 1] for title in titles],
    )


def test_new_encoder_overwrites_embeddings_only_on_success(spark, data_dir, output):
    original_rows = collect_sorted_tuples(write_title_features(spark, data_dir, output))
    with pytest.raises(Exception, match="Encoder length gave shape"):
        write_title_features(spark, data_dir, output, make_length_encoder(width=3))
    assert collect_sorted_tuples(open_table(spark, output)) == original_rows

    updated_df = write_title_features(
        spark, data_dir, output, make_length_encoder(width=2)
    )
    titles = {
        row["video_id"]: brute_force.clean_title(row["title"])
        for row in read_table_records(data_dir, "videos")
    }
    expected = [
        (video_id, [len(title), bool(title)]) for video_id, title in titles.items()
    ]
    assert sorted(
        collect_sorted_tuples(updated_df.select("video_id", "title_emb"))
    ) == sorted(expected)


def test_pooling_returns_one_row_per_strategy(spark):
    schema = "video_id string, states array<array<float>>, mask array<int>"
    states_df = make_df(spark, schema, [("a", [[1], [4], [9]], [1, 1, 0])])
    assert collect_sorted_tuples(pooled_titles(states_df)) == [
        ("a", "cls", 2, [1]),
        ("a", "mean", 2, [2.5]),
    ]
    with pytest.raises(ValueError, match="max"):
        pooled_titles(states_df, ["mean", "max"])
