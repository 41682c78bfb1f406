"""Tests for copying files in byte ranges."""

import random

import pytest
from pyspark import TaskContext

from tests.building import make_df
from trendspark.errors import InputModifiedError
from trendspark.sources import fetching


def make_fetch_requests_df(spark, folder, file_names):
    path_pairs = [
        (str(folder / name), str(folder / "copies" / name)) for name in file_names
    ]
    return make_df(spark, "source string, target string", path_pairs)


def test_parallel_copy_succeeds_when_each_task_fails_once(spark, tmp_path, monkeypatch):
    sizes = {"large": 10_500, "exact": 1000, "small": 1, "empty": 0}
    contents = {
        name: random.Random(size).randbytes(size) for name, size in sizes.items()
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    def fail_on_first_attempt(batches):
        task_context = TaskContext.get()
        for byte_range in (row for batch in batches for row in batch.to_pylist()):
            if not task_context.attemptNumber():
                fetching._copy_range(
                    **byte_range
                    | {"end": (byte_range["start"] + byte_range["end"]) // 2}
                )
                raise InterruptedError
            fetching._copy_range(**byte_range)
            if byte_range["source"].endswith("large"):
                (tmp_path / f"task-{task_context.partitionId()}").touch()
        return iter(())

    monkeypatch.setattr(fetching, "_copy_ranges", fail_on_first_attempt)
    assert fetching.fetch_files(
        make_fetch_requests_df(spark, tmp_path, [*sizes, "absent"]), 1000
    ) == sum(sizes.values())
    assert {
        file.name: file.read_bytes() for file in (tmp_path / "copies").iterdir()
    } == contents
    assert len(list(tmp_path.glob("task-*"))) > 5


def test_file_created_during_copy_raises_input_modified_error(
    spark, tmp_path, monkeypatch
):
    def create_wal_file(batches):
        (tmp_path / "a.db-wal").write_bytes(b"%d" % len(list(batches)))
        return iter(())

    (tmp_path / "a.db").write_bytes(b"first")
    monkeypatch.setattr(fetching, "_copy_ranges", create_wal_file)
    with pytest.raises(InputModifiedError, match="a.db-wal"):
        fetching.fetch_files(
            make_fetch_requests_df(spark, tmp_path, ["a.db", "a.db-wal"])
        )
