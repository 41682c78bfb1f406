"""Tests for training on externally generated flat CSV datasets and for out-of-time evaluation."""

from dataclasses import replace

import pytest

from tests.building import records
from trendspark.errors import MissingColumnError
from trendspark.jobs import training
from trendspark.jobs.datasets import read_flat_dataset
from trendspark.learning.classifiers import BoostSettings
from trendspark.plans.datasets_sql import TRAINING_ROWS

TWO_TREE_GRID = (BoostSettings(2, 2, 0.5),)


@pytest.fixture
def flat_csv(tmp_path) -> str:
    """Write a CSV with nullable float labels and clusters, one channel statistic and no image embeddings.

    Cluster 10 perfectly predicts the label.
    """
    clusters = ["2.0", "10.0", "3.0", "3.0", ""]
    labels = ["" if n < 3 else float(n % 5 == 1) for n in range(63)]
    lines = [
        f"v{n},{labels[n]},{clusters[n % 5]},{n % 7},{n % 3},{n % 4},x"
        for n in range(63)
    ]
    header = "video_id,did_it_reach_the_top10,thumbnail_cluster,pca1,channel_subscriber_count,title_emb_0,note"
    (tmp_path / "flat.csv").write_text("\n".join([header, *lines]))
    return str(tmp_path / "flat.csv")


@pytest.mark.parametrize("header", ["video_id,pca1", "video_id,did_it_reach_the_top10"])
def test_dataset_requires_label_and_at_least_one_feature(
    spark, tmp_path, output, header
):
    (tmp_path / "flat.csv").write_text(f"{header}\na,1\nb,0")
    with pytest.raises(MissingColumnError):
        training.train_from_flat_dataset(spark, str(tmp_path / "flat.csv"), output)
