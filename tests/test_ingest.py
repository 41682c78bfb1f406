import io
import sqlite3
import tracemalloc
from contextlib import closing
from pathlib import Path
from urllib.error import HTTPError, URLError

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql.functions import expr, spark_partition_id

from tests.awkward import EDGE_CASE_ROWS
from tests.building import make_df, collect_sorted_tuples
from tests.comparing import assert_same_rows
from trendspark.errors import MissingColumnError, MissingInputError
from trendspark.jobs import ingest
from trendspark.jobs.ingest import (
    download_thumbnails,
    ingest_databases,
    get_saved_thumbnails,
    store_importance_scores,
)
from trendspark.operators.profiling import column_profile
from trendspark.schemas import CHANNEL_TABLES, CHART_TABLES, TABLES
from trendspark.sources import downloads, fetching, folders, sqlite
from trendspark.sources.locations import replacing_in_task
from trendspark.sources.sqlite import read_sqlite
from trendspark.sources.stored import VersionedFolder
from trendspark.sources.tables import read_table


def create_collector_db(path, tables, row_slice=slice(None)):
    """Write the edge-case rows to SQLite in the collector's format: ``seq`` as rowid and timestamps as text."""
    with closing(sqlite3.connect(path)) as connection, connection:
        for table in tables:
            columns = [
                {"seq": "rowid", "logged_at": "timestamp"}.get(name, name)
                for name in TABLES[table]
            ]
            rows = [
                [str(v) if hasattr(v, "tzinfo") else v for v in row]
                for row in EDGE_CASE_ROWS[table][row_slice]
            ]
            connection.execute(
                f"CREATE TABLE {table} ({', '.join(name for name in columns if name != 'rowid')})"
            )
            placeholders = ", ".join("?" * len(columns))
            connection.executemany(
                f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({placeholders})",
                rows,
            )
    return str(path)


def test_ingest_is_idempotent_and_preserves_values(spark, tmp_path, output):
    chart_files = [
        create_collector_db(
            tmp_path / f"chart #{n}?.db", CHART_TABLES, slice(n, None, 2)
        )
        for n in (0, 1)
    ]
    channel_files = [create_collector_db(tmp_path / "channels.db", CHANNEL_TABLES)] * 2
    for _ in range(2):
        ingest_databases(spark, chart_files, channel_files, output)
    for table in (*CHART_TABLES, *CHANNEL_TABLES):
        assert_same_rows(
            read_table(spark, output, table),
            make_df(spark, table, EDGE_CASE_ROWS[table]),
        )


def test_single_database_is_read_by_multiple_tasks(spark, tmp_path):
    files_by_table = {
        "video_stats": [create_collector_db(tmp_path / "chart.db", CHART_TABLES)]
    }
    df = read_sqlite(spark, files_by_table, rows_per_task=33)["video_stats"]
    rows_per_partition = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(rows_per_partition) >= 3 and max(rows_per_partition) <= 33
    assert_same_rows(df, make_df(spark, "video_stats", EDGE_CASE_ROWS["video_stats"]))


def test_staged_database_is_copied_once_and_read_by_multiple_tasks(spark, tmp_path):
    source_db = create_collector_db(tmp_path / "chart.db", CHART_TABLES)
    staging_dir = tmp_path / "staging"
    tables = read_sqlite(
        spark,
        dict.fromkeys(CHART_TABLES, [source_db]),
        33,
        str(staging_dir),
        in_place=False,
    )
    Path(source_db).write_bytes(b"")
    assert len(list(staging_dir.glob("*/*"))) == 1
    assert tables["video_stats"].select(spark_partition_id()).distinct().count() >= 3
    for table, df in tables.items():
        assert_same_rows(df, make_df(spark, table, EDGE_CASE_ROWS[table]))


def test_fetch_peak_memory_is_well_below_file_size(tmp_path):
    source_db = create_collector_db(tmp_path / "chart.db", CHART_TABLES)
    with closing(sqlite3.connect(source_db)) as connection:
        connection.execute("CREATE TABLE ballast AS SELECT zeroblob(100000000)")
    tracemalloc.start()
    fetching._copy_range(
        source_db, str(tmp_path / "copy"), 0, Path(source_db).stat().st_size
    )
    splits = sqlite._plan_file(source_db, CHART_TABLES, 1000, str(tmp_path / "copy"))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [split["table"] for split in splits] == list(
        CHART_TABLES
    ) and peak_bytes < 20_000_000


def test_unmounted_database_is_loaded_once_within_size_limit(tmp_path, monkeypatch):
    source_db = create_collector_db(tmp_path / "chart.db", CHART_TABLES)
    staging_dir = str(tmp_path / "staging")

    def read_splits(splits):
        return [
            pa.Table.from_batches(list(sqlite._read_range(split))) for split in splits
        ]

    expected = read_splits(sqlite._plan_file(source_db, CHART_TABLES, 1000, None))
    monkeypatch.setattr(sqlite, "is_mounted", lambda uri: False)
    splits = sqlite._plan_file(source_db, CHART_TABLES, 1000, staging_dir)
    monkeypatch.setattr(sqlite, "MAX_LOADED_BYTES", 100)
    assert (
        "give a staging folder"
        in sqlite._plan_file(source_db, CHART_TABLES, 1000, staging_dir)[0][
            "missing_input"
        ]
    )
    Path(source_db).write_bytes(b"")
    assert read_splits(splits) == expected


def test_folder_input_is_searched_recursively_for_databases(spark, tmp_path):
    (nested_dir := tmp_path / "charts" / "older").mkdir(parents=True)
    with pytest.raises(
        MissingInputError, match="No database file was given for videos"
    ):
        read_sqlite(spark, {"videos": [str(nested_dir.parent)]})
    explicit_db = create_collector_db(
        nested_dir.parent / "_today.db", CHART_TABLES, slice(0, None, 2)
    )
    create_collector_db(
        nested_dir / "yesterday.sqlite", CHART_TABLES, slice(1, None, 2)
    )
    (nested_dir / "notes.txt").write_text("no database")
    for table, df in read_sqlite(
        spark, dict.fromkeys(CHART_TABLES, [str(nested_dir.parent), explicit_db])
    ).items():
        assert_same_rows(df, make_df(spark, table, EDGE_CASE_ROWS[table]))


def test_ingest_writes_nothing_when_file_table_or_column_is_missing(
    spark, tmp_path, output
):
    chart_db = create_collector_db(tmp_path / "chart.db", CHART_TABLES)
    channels_db = create_collector_db(tmp_path / "channels.db", CHANNEL_TABLES)
    with pytest.raises(MissingInputError, match="absent.db"):
        ingest_databases(
            spark, [chart_db, str(tmp_path / "absent.db")], [channels_db], output
        )
    with pytest.raises(MissingInputError, match="no table channel"):
        ingest_databases(spark, [chart_db], [chart_db], output)
    with closing(sqlite3.connect(channels_db)) as connection:
        connection.execute("ALTER TABLE channels RENAME COLUMN country TO region")
    with pytest.raises(MissingColumnError, match="country"):
        ingest_databases(spark, [chart_db], [channels_db], output)
    assert not Path(output).exists() and not (tmp_path / "absent.db").exists()


def test_column_profile(spark):
    schema = "word string, n int"
    rows = [("é😀", 1), ("", 1), (None, None), ("É😀", 2)]
    tables = {"full": make_df(spark, schema, rows), "none": make_df(spark, schema, [])}
    assert collect_sorted_tuples(column_profile(tables)) == [
        ("full", "n", 4, 1, 2, None),
        ("full", "word", 4, 1, 3, 4),
        ("none", "n", 0, 0, 0, None),
        ("none", "word", 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("subfolders", [0, 3])
def test_hidden_and_empty_files_round_trip(spark, output, subfolders):
    files_df = make_df(
        spark,
        "thumbnail_files",
        [*EDGE_CASE_ROWS["thumbnail_files"], ("plain.gz", b"not compressed")],
    )
    assert folders.write_files(files_df, output, subfolders) == files_df.count()
    assert_same_rows(folders.read_files(spark, output), files_df)
    sizes_df = folders.list_files(spark, output).select("file_name", "byte_count")
    assert dict(collect_sorted_tuples(sizes_df)) == {
        name: len(content) for name, content in collect_sorted_tuples(files_df)
    }


def test_interrupted_write_preserves_existing_file(spark, tmp_path):
    (tmp_path / "a.jpg").write_bytes(b"earlier")
    with pytest.raises(InterruptedError), replacing_in_task(
        fs.LocalFileSystem(), str(tmp_path / "a.jpg")
    ) as stream:
        stream.write(b"ne")
        raise InterruptedError
    assert collect_sorted_tuples(folders.read_files(spark, str(tmp_path))) == [
        ("a.jpg", b"earlier")
    ]


def test_write_files_rejects_path_traversal(spark, output):
    with pytest.raises(Exception, match="not a plain file name"):
        folders.write_files(
            make_df(spark, "thumbnail_files", [("../outside.jpg", b"")]), output
        )


def test_missing_folder_reads_as_empty_and_logs_warning(spark, output, job_log):
    assert folders.read_files(spark, output).isEmpty()
    assert "does not exist" in job_log.text


def read_folder_contents(folder):
    return sorted((file.name, file.read_bytes()) for file in Path(folder).iterdir())


def test_restarted_download_skips_saved_thumbnails(spark, tmp_path, output):
    request_log = tmp_path / "requested.txt"
    recovery_marker = tmp_path / "host_is_back"

    def fake_get(url, timeout):
        with request_log.open("a") as log_file:
            log_file.write(f"{url}\n")
        if url == "slow":
            raise URLError(TimeoutError())
        if url == "down" and not recovery_marker.exists():
            raise ConnectionError
        return (404, b"gone") if url == "gone" else (200, url.encode())

    urls = {
        "a": "shared",
        "b": "shared",
        "c": "slow",
        "d": "down",
        "e": "gone",
        "f": " ",
    }
    videos_df = make_df(spark, "video_id string, thumbnail_maxres string", urls.items())
    fetcher = downloads.HttpFetcher(fake_get)
    first_run_df = download_thumbnails(videos_df, fetcher, output, waves=2)
    assert collect_sorted_tuples(
        first_run_df.select("video_id", "outcome", "status_code")
    ) == [
        ("a", "saved", 200),
        ("b", "saved", 200),
        ("c", "timeout", None),
        ("d", "no_connection", None),
        ("e", "http_error", 404),
        ("f", "skipped", None),
    ]
    recovery_marker.touch()
    second_run_df = download_thumbnails(
        videos_df, fetcher, output, folder=str(tmp_path / "files")
    )
    assert read_folder_contents(tmp_path / "files") == collect_sorted_tuples(
        get_saved_thumbnails(second_run_df)
    )
    assert second_run_df.count() == len(urls)
    assert collect_sorted_tuples(get_saved_thumbnails(second_run_df)) == [
        ("a.jpg", b"shared"),
        ("b.jpg", b"shared"),
        ("d.jpg", b"down"),
    ]
    assert sorted(request_log.read_text().split()) == [
        "down",
        "down",
        "gone",
        "gone",
        "shared",
        "slow",
        "slow",
    ]


def test_download_interrupted_mid_wave_resumes_without_duplicate_requests(
    spark, tmp_path, output, monkeypatch
):
    request_log = tmp_path / "requested.txt"
    original_publish = VersionedFolder.publish

    def fake_get(url, timeout):
        with request_log.open("a") as log_file:
            log_file.write(f"{url}\n")
        return 200, url.encode()

    def fail_on_second_commit(folder, commit):
        if commit.version == 2:
            raise InterruptedError
        original_publish(folder, commit)

    monkeypatch.setattr(ingest, "VIDEOS_PER_WAVE", 20)
    videos_df = spark.range(50).selectExpr(
        "string(id) AS video_id", "string(id) AS thumbnail_maxres"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "publish", fail_on_second_commit)
        download_thumbnails(videos_df, downloads.HttpFetcher(fake_get), output)
    assert 20 < len(request_log.read_text().split()) < 50
    saved_df = get_saved_thumbnails(
        download_thumbnails(videos_df, downloads.HttpFetcher(fake_get), output)
    )
    assert sorted(map(int, request_log.read_text().split())) == list(range(50))
    assert dict(collect_sorted_tuples(saved_df)) == {
        f"{n}.jpg": b"%d" % n for n in range(50)
    }


def test_lost_task_repeats_at_most_one_batch_of_requests(spark, tmp_path, output):
    request_log = tmp_path / "requested.txt"
    recovery_marker = tmp_path / "mended"

    def fake_get(url, timeout):
        if url == "137" and not recovery_marker.exists():
            raise SystemExit("the executor is lost")
        with request_log.open("a") as log_file:
            log_file.write(f"{url}\n")
        return 200, url.encode()

    videos_df = spark.range(100, 150).selectExpr(
        "string(id) AS video_id", "string(id) AS thumbnail_maxres"
    )
    fetcher = downloads.HttpFetcher(
        fake_get, tasks=1, connections_per_task=1, urls_per_batch=5
    )
    with pytest.raises(Exception, match="the executor is lost"):
        download_thumbnails(videos_df, fetcher, output)
    recovery_marker.touch()
    assert (
        get_saved_thumbnails(download_thumbnails(videos_df, fetcher, output)).count()
        == 50
    )
    urls = request_log.read_text().split()
    assert {int(url) for url in urls if urls.count(url) > 1} <= set(range(135, 140))


def test_restart_reuses_completed_task_results_with_custom_fetcher(spark, output):
    def make_fetcher(content_expr):
        def fetch(urls_df):
            responses_df = urls_df.repartition(8, "url").selectExpr(
                "url", "200 AS status_code", "false AS timed_out"
            )
            return responses_df.withColumn("content", expr(content_expr))

        return fetch

    videos_df = spark.range(200).selectExpr(
        "string(id) AS video_id", "string(id) AS thumbnail_maxres"
    )
    with pytest.raises(Exception, match="lost"):
        download_thumbnails(
            videos_df,
            make_fetcher("if(spark_partition_id() = 7, raise_error('lost'), X'01')"),
            output,
        )
    saved_df = get_saved_thumbnails(
        download_thumbnails(videos_df, make_fetcher("X'02'"), output)
    )
    assert saved_df.count() == 200 and collect_sorted_tuples(
        saved_df.select("content").distinct()
    ) == [(b"\1",), (b"\2",)]


def test_refresh_upserts_files_and_preserves_others(spark, tmp_path, output):
    (folder := tmp_path / "pictures").mkdir()
    for name in ("_a.jpg", "b.jpg", "c.jpg", "._other"):
        (folder / name).write_bytes(b"old")
    urls = {
        "_a": "new",
        "b": "old",
        "c": "gone",
        "d": "new",
        "../e": "new",
        "f" * 300: "new",
    }
    videos_df = make_df(spark, "video_id string, thumbnail_maxres string", urls.items())
    responses_df = make_df(
        spark, "thumbnail_responses", [("new", 200, 1, None), ("old", 200, 1, b"old")]
    )
    files_df = ingest.refresh_thumbnail_folder(
        videos_df, str(folder), downloads.create_replay_fetcher(responses_df), output
    )
    changed_df = files_df.filter("action != 'unchanged'").select("file_name", "action")
    assert (files_df.count(), collect_sorted_tuples(changed_df)) == (
        5,
        [("_a.jpg", "replaced"), ("d.jpg", "added")],
    )
    assert [content for _, content in read_folder_contents(folder)] == [
        b"old",
        b"",
        b"old",
        b"old",
        b"",
    ]


def test_refresh_returns_one_row_per_file_for_null_duplicate_and_empty_input(
    spark, tmp_path, output
):
    folder = tmp_path / "absent"
    response_bodies = [("full", b"new"), ("full", b"new"), ("empty", None)]
    responses_df = make_df(
        spark,
        "thumbnail_responses",
        [(url, 200, 1, body) for url, body in response_bodies],
    )

    def run_refresh(video_rows):
        videos_df = make_df(
            spark, "video_id string, thumbnail_maxres string", video_rows
        )
        files_df = ingest.refresh_thumbnail_folder(
            videos_df,
            str(folder),
            downloads.create_replay_fetcher(responses_df),
            output,
        )
        return collect_sorted_tuples(
            files_df.select("file_name", "byte_count", "action")
        )

    video_rows = [
        ("a", "full"),
        ("a", "full"),
        ("a", None),
        (None, "full"),
        ("", "empty"),
        ("b", " "),
    ]
    assert run_refresh([]) == []
    assert run_refresh(video_rows) == [(".jpg", 0, "added"), ("a.jpg", 3, "added")]
    assert run_refresh(video_rows) == [
        (".jpg", 0, "unchanged"),
        ("a.jpg", 3, "unchanged"),
    ]
    assert sorted(entry.name for entry in folder.iterdir()) == [".jpg", "a.jpg"]


def test_http_get_returns_error_status_and_rejects_non_http_schemes(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if url.endswith("private"):
            raise HTTPError(url, 403, "Forbidden", None, None)
        return FakeResponse(b"body")

    monkeypatch.setattr(downloads.urllib.request, "urlopen", fake_urlopen)
    assert downloads.http_get("https://img.example/public", 1) == (200, b"body")
    assert downloads.http_get("https://img.example/private", 1) == (403, None)
    with pytest.raises(ValueError):
        downloads.http_get("file:///picture.jpg", 1)


def test_importance_scores_load_from_folder_and_are_replaced_per_report(
    spark, tmp_path, output, job_log
):
    (folder := tmp_path / "reports").mkdir()
    for name in ("_a.txt", "b.txt", "c.txt"):
        (folder / name).write_text("title\n---\nx: 0.5\ny: 0.0\nz: oops\nx: 0.25\n")
    store_importance_scores(folders.read_text_files(spark, str(folder)), output)
    assert (
        "3 report lines have a score that is no number, such as _a.txt line 5: 'oops'"
        in job_log.text
    )

    updated_reports_df = make_df(
        spark, "importance_reports", [("b.txt", "\n\nz: 1"), ("c.txt", "")]
    )
    expected = [("_a.txt", "x", 0.25, 6), ("_a.txt", "y", 0, 4), ("b.txt", "z", 1, 3)]
    assert (
        collect_sorted_tuples(store_importance_scores(updated_reports_df, output))
        == expected
    )
