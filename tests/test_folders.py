"""Tests for distributing folder listing, reads and writes across tasks."""

from contextlib import contextmanager

import pytest
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, spark_partition_id

from tests.building import make_df, collect_sorted_tuples
from trendspark.operators.thumbnails import filter_image_files
from trendspark.sources import folders
from trendspark.sources.locations import TEMP_SUFFIX, Location


def populate_folder(folder, sizes):
    for path, size in sizes.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(b"x" * size)
    return str(folder)


def sum_per_partition(df, value_col):
    return [
        total
        for _, total in df.groupBy(spark_partition_id()).agg(F.sum(value_col)).collect()
    ]


def test_lists_all_files_in_flat_folder_spanning_multiple_batches(spark, tmp_path):
    sizes = {f"{'_-v'[n % 3]}{n}.jpg": n % 5 for n in range(12_000)}
    folder = populate_folder(
        tmp_path, sizes | {"b.old.jpg": 1, ".jpg": 2, "c.JPG": 3, "d.jpg.tmp": 4}
    )
    listing_df = filter_image_files(folders.list_files(spark, folder)).select(
        "file_name", "video_id", "byte_count"
    )
    expected = [(name, name[:-4], size) for name, size in sizes.items()] + [
        ("b.old.jpg", "b", 1),
        (".jpg", "", 2),
    ]
    assert sorted(collect_sorted_tuples(listing_df)) == sorted(expected)


def test_lists_files_recursively(spark, tmp_path):
    sizes = {"top": 1, "_a/x": 2, "_a/b c/.y": 0, "_a/b c/é/%20/z": 3, "d/x": 4}
    (tmp_path / "empty").mkdir()
    (tmp_path / "dangling").symlink_to(tmp_path / "absent")
    listing_df = folders.list_files(spark, populate_folder(tmp_path, sizes))
    assert sorted(collect_sorted_tuples(listing_df)) == sorted(
        (path, path.rpartition("/")[2], size) for path, size in sizes.items()
    )


def test_skewed_subfolder_is_distributed_across_partitions(spark, tmp_path):
    folder = populate_folder(
        tmp_path, {f"2025/02/{n}.jpg": 10 for n in range(400)} | {"2024/12/old.jpg": 10}
    )
    files_per_partition = sum_per_partition(folders.read_files(spark, folder), lit(1))
    assert sum(files_per_partition) == 401 and max(files_per_partition) < 150


def test_partition_count_scales_with_input_size(spark, tmp_path):
    folder = populate_folder(tmp_path, {f"{n}.jpg": 1000 for n in range(800)})
    partition_sizes = sum_per_partition(
        folders.read_files(spark, folder, bytes_per_task=50_000), length("content")
    )
    assert (
        sum(partition_sizes) == 800_000
        and len(partition_sizes) == 16
        and max(partition_sizes) < 80_000
    )


def test_each_write_task_uses_its_own_temp_folder(spark, tmp_path, monkeypatch):
    @contextmanager
    def temporary_without_cleanup(location):
        location.make_folder()
        yield

    monkeypatch.setattr(Location, "temporary", temporary_without_cleanup)
    files_df = spark.range(30, numPartitions=3).selectExpr(
        "id || '.jpg' AS file_name", "X'01' AS content"
    )
    assert (
        folders.write_files(files_df, str(tmp_path), subfolders=0)
        == len(list(tmp_path.glob("*.jpg")))
        == 30
    )
    assert [entry.is_dir() for entry in tmp_path.glob(f".*{TEMP_SUFFIX}/*")] == [
        True
    ] * 3
    assert folders.list_files(spark, str(tmp_path)).count() == 30


def test_failed_write_preserves_existing_file_and_removes_temp_files(spark, tmp_path):
    folder = populate_folder(tmp_path, {"a.jpg": 3})
    with pytest.raises(PythonException):
        folders.write_files(
            make_df(spark, "thumbnail_files", [("a.jpg", None)]), folder, subfolders=0
        )
    assert [(entry.name, entry.read_bytes()) for entry in tmp_path.iterdir()] == [
        ("a.jpg", b"xxx")
    ]


def test_listing_is_a_snapshot(spark, tmp_path):
    listing_df = folders.list_files(spark, populate_folder(tmp_path, {"a.jpg": 1}))
    populate_folder(tmp_path, {"b.jpg": 1})
    assert collect_sorted_tuples(listing_df.select("file_name")) == [("a.jpg",)]


@pytest.mark.parametrize(
    ("sizes", "lengths"),
    [([4] * 5, [3, 2]), ([50, 1, 1], [1, 2]), ([0, 0], [2]), ([], [])],
)
def test_content_batch_is_yielded_when_byte_limit_is_reached(
    tmp_path, monkeypatch, sizes, lengths
):
    monkeypatch.setattr(folders, "_BYTES_PER_BATCH", 10)
    file_names = [f"{n}.jpg" for n in range(len(sizes))]
    root = populate_folder(tmp_path, dict(zip(file_names, sizes)))
    assert [
        len(batch)
        for batch in folders._read_content_batches(
            fs.LocalFileSystem(), root, file_names
        )
    ] == lengths


def test_remote_folder_listing_includes_file_sizes(tmp_path):
    remote_fs = fs.SubTreeFileSystem(
        populate_folder(tmp_path, {"bucket/a.jpg": 3, "bucket/b/c.jpg": 1}),
        fs.LocalFileSystem(),
    )
    assert sorted(folders._iter_folder_entries(remote_fs, "bucket")) == [
        ("a.jpg", 3),
        ("b", None),
    ]
