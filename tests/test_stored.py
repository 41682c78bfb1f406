from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.building import make_df, collect_sorted_tuples
from trendspark.errors import ConcurrentWriteError, MissingInputError, TrendsparkError
from trendspark.session import checkpoint_folder
from trendspark.sources import stored
from trendspark.sources.stored import StoredTable, VersionedFolder
from trendspark.sources.tables import open_table


def make_key_value_df(spark, *rows):
    return make_df(spark, "k string, v int", rows).coalesce(1)


def test_failed_write_preserves_previous_version_and_unrelated_files(spark, output):
    Path(output).mkdir()
    Path(output, "notes.txt").write_text("mine")
    table = StoredTable(spark, output)
    table.replace(make_key_value_df(spark, ("a", 1)))
    snapshot = table.read()
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(1).select(raise_error("stopped").cast("int").alias("v"))
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]

    table.replace(make_key_value_df(spark, ("b", 2)))
    assert (
        collect_sorted_tuples(snapshot),
        collect_sorted_tuples(open_table(spark, output)),
    ) == ([("a", 1)], [("b", 2)])
    assert Path(output, "notes.txt").read_text() == "mine"
    folder = VersionedFolder(spark, output)
    assert folder.unused_folders() and not set(folder.unused_folders()) & set(
        folder.live_folders()
    )


def test_uncommitted_write_is_not_visible_to_readers(spark, output):
    VersionedFolder(spark, output).write_part(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(MissingInputError):
        open_table(spark, output)


def test_upsert_replaces_all_rows_per_key_and_applies_deletes(spark, output):
    table = StoredTable(spark, output, key="k")
    table.upsert(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.upsert(
        make_key_value_df(spark, ("a", 5), ("d", 6)),
        deleted=make_key_value_df(spark, ("a", 0), ("b", 0)),
    )
    assert collect_sorted_tuples(open_table(spark, output)) == [
        ("a", 5),
        ("c", 4),
        ("d", 6),
    ]
    assert collect_sorted_tuples(table.read(since=1)) == [("a", 5), ("d", 6)]
    table.upsert(make_key_value_df(spark))
    assert table.latest().version == 2
    with pytest.raises(ValueError, match="key"):
        StoredTable(spark, output).upsert(make_key_value_df(spark))


@pytest.mark.parametrize("base_rows", [3, 20_000], ids=["whole_table", "newer_parts"])
def test_compaction_preserves_rows_and_deletes(spark, output, monkeypatch, base_rows):
    monkeypatch.setattr(stored, "MAX_PARTS", 2)
    table = StoredTable(spark, output, key="k")
    expected = {str(i): 0 for i in range(base_rows)}
    table.replace(make_key_value_df(spark, *expected.items()))
    (base_part,) = table.latest().parts
    for version, (upserted_key, deleted_key) in enumerate(
        [("0", "1"), ("new", "0"), ("1", "2")], start=2
    ):
        table.upsert(
            make_key_value_df(spark, (upserted_key, version)),
            deleted=make_key_value_df(spark, (deleted_key, 0)),
        )
        expected[upserted_key] = version
        del expected[deleted_key]
    assert dict(collect_sorted_tuples(table.read())) == expected
    assert len(table.latest().parts) <= 2
    assert (base_part in table.latest().parts) == (base_rows > 3)


def test_publish_rejects_duplicate_version(spark, output):
    folder = VersionedFolder(spark, output)
    for version in range(1, 12):
        folder.publish(stored.Commit(version))
        assert folder.latest().version == version
    with pytest.raises(ConcurrentWriteError):
        folder.publish(stored.Commit(11))


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(TrendsparkError, match="spark.checkpoint.dir"):
        checkpoint_folder(cluster_session)
