"""Tests for reading real-world collector SQLite files: loosely typed, still open, or without rowids."""

import shutil
import sqlite3
from contextlib import closing
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_agg, spark_partition_id

from tests.building import collect_sorted_tuples
from trendspark.errors import MissingColumnError
from trendspark.sources import sqlite
from trendspark.sources.sqlite import read_sqlite

LOG_TABLE = "channel_statistics_log"
CREATE_LOG_TABLE_SQL = f"CREATE TABLE {LOG_TABLE} (channel_id, view_count, subscriber_count, video_count, timestamp)"


def insert_view_counts(connection, view_counts):
    connection.executemany(
        f"INSERT INTO {LOG_TABLE} (channel_id, view_count) VALUES ('c', ?)",
        [(count,) for count in view_counts],
    )


def create_statistics_log_db(path, view_counts):
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(CREATE_LOG_TABLE_SQL)
        insert_view_counts(connection, view_counts)
    return {LOG_TABLE: [str(path)]}


def collect_view_counts(tables):
    return [
        row.view_count
        for row in sorted(tables[LOG_TABLE].select("seq", "view_count").collect())
    ]


def test_casts_integers_from_mixed_storage_types(spark, tmp_path):
    files = create_statistics_log_db(
        tmp_path / "log.db", [7, "9007199254740993", " -12 ", 3.0, "4.0", "1e3", None]
    )
    assert collect_view_counts(read_sqlite(spark, files)) == [
        7,
        9007199254740993,
        -12,
        3,
        4,
        1000,
        None,
    ]


def test_casts_numbers_in_text_columns_to_strings(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "chart.db")) as connection, connection:
        columns = "video_id, title, channel_id, category_id INTEGER, published_at, thumbnail_maxres"
        connection.execute(f"CREATE TABLE videos ({columns})")
        rows = [("a", 1984, "24"), ("b", "é".encode(), None)]
        connection.executemany(
            "INSERT INTO videos (video_id, title, category_id) VALUES (?, ?, ?)", rows
        )
    videos_df = read_sqlite(spark, {"videos": [str(tmp_path / "chart.db")]})["videos"]
    assert collect_sorted_tuples(
        videos_df.select("video_id", "title", "category_id")
    ) == [("a", "1984", "24"), ("b", "é", None)]


def test_invalid_value_raises_or_becomes_null_in_lenient_mode(spark, tmp_path):
    with pytest.raises(
        Exception, match=rf"view_count of {LOG_TABLE} in \S+fraction.db holds 2.5"
    ):
        collect_view_counts(
            read_sqlite(
                spark,
                create_statistics_log_db(tmp_path / "fraction.db", [1, 2.5]),
                in_place=False,
            )
        )
    invalid_values = [
        2.5,
        "hidden",
        "",
        "nan",
        "1_000",
        "1e999999999",
        str(2**63),
        float("inf"),
        b"\xff",
    ]
    files = create_statistics_log_db(tmp_path / "log.db", [1, *invalid_values])
    assert collect_view_counts(read_sqlite(spark, files, lenient=True)) == [1] + [
        None
    ] * len(invalid_values)


def test_invalid_utf8_becomes_null_in_lenient_mode(spark, tmp_path):
    files = create_statistics_log_db(tmp_path / "log.db", [1, 2])
    with closing(sqlite3.connect(tmp_path / "log.db")) as connection, connection:
        # Synthetic case: an ID truncated in the middle of a multibyte character.
        connection.execute(
            f"UPDATE {LOG_TABLE} SET channel_id = CAST(x'61c3' AS TEXT) WHERE rowid = 2"
        )
    assert collect_sorted_tuples(
        read_sqlite(spark, files, lenient=True)[LOG_TABLE].select("seq", "channel_id")
    ) == [(1, "c"), (2, None)]


@pytest.mark.parametrize("in_place", [True, False])
def test_reads_uncheckpointed_wal_rows(spark, tmp_path, in_place):
    files = create_statistics_log_db(tmp_path / "log.db", [1])
    with closing(sqlite3.connect(tmp_path / "log.db")) as connection:
        connection.execute("PRAGMA journal_mode = WAL")
        with connection:
            insert_view_counts(connection, [2, 3])
        original_contents = [
            (tmp_path / name).read_bytes() for name in ("log.db", "log.db-wal")
        ]
        assert collect_view_counts(read_sqlite(spark, files, in_place=in_place)) == [
            1,
            2,
            3,
        ]
        assert [
            (tmp_path / name).read_bytes() for name in ("log.db", "log.db-wal")
        ] == original_contents


def test_interrupted_transaction_is_rolled_back_in_fetched_copy(spark, tmp_path):
    create_statistics_log_db(tmp_path / "live.db", range(5000))
    with closing(sqlite3.connect(tmp_path / "live.db")) as connection:
        connection.execute("PRAGMA cache_size = 1")
        connection.execute(f"UPDATE {LOG_TABLE} SET view_count = view_count + 1")
        for suffix in ("", "-journal"):
            shutil.copy(tmp_path / f"live.db{suffix}", tmp_path / f"crashed.db{suffix}")
    assert collect_view_counts(
        read_sqlite(spark, {LOG_TABLE: [str(tmp_path / "crashed.db")]}, in_place=False)
    ) == list(range(5000))


def test_parquet_conversion_rejects_database_with_pending_wal(tmp_path):
    db_path = str(tmp_path / "log.db")
    staging_dir = str(tmp_path / "staging")
    create_statistics_log_db(db_path, [1])
    with closing(sqlite3.connect(db_path)) as connection:
        connection.execute("PRAGMA journal_mode = WAL")
        with connection:
            insert_view_counts(connection, [2])
        with pytest.raises(Exception, match="log.db-wal"):
            sqlite._convert_to_parquet(db_path, [LOG_TABLE], staging_dir, lenient=False)
    assert not Path(f"{db_path}-wal").exists()
    (partition,) = sqlite._convert_to_parquet(
        db_path, [LOG_TABLE], staging_dir, lenient=False
    )
    assert pa.Table.from_batches(list(sqlite._read_range(partition)))[
        "view_count"
    ].to_pylist() == [1, 2]


def test_table_without_rowid_is_partitioned_by_primary_key(spark, tmp_path):
    channel_ids = sorted(
        [*(f"channel-{n}" for n in range(95)), "it's", "nul\0a", "nul\0b", "", "😀"]
    )
    with closing(sqlite3.connect(tmp_path / "channels.db")) as connection, connection:
        connection.execute(
            "CREATE TABLE channels (title, channel_id PRIMARY KEY, published_at, country) WITHOUT ROWID"
        )
        connection.executemany(
            "INSERT INTO channels (channel_id) VALUES (?)",
            [(channel_id,) for channel_id in channel_ids],
        )
        connection.execute(
            CREATE_LOG_TABLE_SQL.replace(
                ")", ", PRIMARY KEY (channel_id, timestamp)) WITHOUT ROWID"
            )
        )
    files = [str(tmp_path / "channels.db")]
    for rows_per_task in (30, 49):
        channels_df = read_sqlite(spark, {"channels": files}, rows_per_task)["channels"]
        partitions = (
            channels_df.groupBy(spark_partition_id())
            .agg(array_agg("channel_id"))
            .collect()
        )
        assert (
            sorted(channel_id for _, ids in partitions for channel_id in ids)
            == channel_ids
            and len(partitions) > 1
        )
    with pytest.raises(MissingColumnError, match="rowid"):
        read_sqlite(spark, {LOG_TABLE: files})
