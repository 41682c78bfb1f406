import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_dt_interval,
    spark_partition_id,
    when,
)

from tests import brute_force
from tests.building import make_timestamp, make_df, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_sql_query
from tests.test_skew import large_tables
from trendspark.jobs.incremental import ChangeLog, TrainingTable
from trendspark.operators.history import position_changes
from trendspark.operators.versions import compare_versions
from trendspark.plans.datasets_sql import TRAINING_ROWS
from trendspark.session import checkpoint_folder
from trendspark.sources import indexed, stored
from trendspark.sources.indexed import IndexedTable
from trendspark.sources.stored import VersionedFolder
from trendspark.sources.tables import read_tables


def list_commit_files(output):
    return sorted(Path(output).rglob("_commits/*.json"))


def inject_failure_before_publish(patch, table_name):
    original_publish = VersionedFolder.publish

    def publish_or_fail(folder, commit):
        if folder.root.uri.endswith(table_name):
            raise InterruptedError
        original_publish(folder, commit)

    patch.setattr(VersionedFolder, "publish", publish_or_fail)


def make_random_batches(seed, count):
    """Generate random sample batches whose time ranges overlap to simulate late-arriving data.

    Ranks and timestamps have low cardinality to produce long runs and ties.
    """
    rng, batch_size = random.Random(seed), 150
    rows = [
        (
            seq,
            f"v{rng.randrange(40)}",
            rng.choice([1, 1, 2]),
            make_timestamp(1, 12 * (seq // batch_size + rng.randrange(6))),
        )
        for seq in range(count * batch_size)
    ]
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def test_late_samples_insert_update_and_delete_changes(spark, output):
    change_log = ChangeLog(spark, output)
    rank_by_day = {1: 9, 2: 5, 4: 3, 6: 7}
    change_log.merge(
        make_df(
            spark,
            "video_stats",
            [
                (day, "a", rank, make_timestamp(day))
                for day, rank in rank_by_day.items()
            ],
        )
    )
    before_df = change_log.read()
    late_df = make_df(spark, "video_stats", [(7, "a", 3, make_timestamp(3))])
    change_log.merge(late_df)
    actions = collect_sorted_tuples(
        compare_versions(before_df, change_log.read(), "seq").select(
            "seq", "previous_timestamp", "action"
        )
    )
    assert actions == [
        (2, make_timestamp(1), "unchanged"),
        (4, make_timestamp(2), "deleted"),
        (6, make_timestamp(3), "updated"),
        (7, make_timestamp(2), "inserted"),
    ]

    commits_before = list_commit_files(output)
    change_log.merge(late_df)
    assert list_commit_files(output) == commits_before


def test_merge_history_reads_scale_with_late_video_count(spark, output):
    # 500 videos with 600 hourly samples each, and one with ten times as many.
    samples_df = spark.range(510 * 603).selectExpr(
        "id AS seq",
        "concat('v', least(id % 510, 500)) AS video_id",
        "pmod(hash(id), 3) AS current_position",
        "timestamp_seconds(1738368000 + id div 510 * 3600 + id % 510) AS updated_at",
    )
    hour = expr("seq div 510")
    video_index = expr("seq % 510")
    is_late = (hour == 601) & (video_index % 50 == 0) | (hour == 602) & (
        video_index == 7
    )
    samples_df = samples_df.withColumn(
        "updated_at",
        col("updated_at") - make_dt_interval(when(is_late, 10).otherwise(0)),
    )
    change_log = ChangeLog(spark, output, group_rows=512)
    change_log.merge(samples_df.filter(hour < 600))
    history_bytes = sum(
        file.stat().st_size for file in Path(output).glob("[sc]*/data-*/*.parquet")
    )
    checkpoint_dir = Path(checkpoint_folder(spark).removeprefix("file:"))
    temp_tables_before = set(checkpoint_dir.glob("tables-*"))

    in_order_stats, multi_late_stats, single_late_stats = (
        change_log.merge(samples_df.filter(hour == batch_hour))
        for batch_hour in (600, 601, 602)
    )
    assert in_order_stats == (0, 0) and (
        multi_late_stats.late_videos,
        single_late_stats.late_videos,
    ) == (11, 1)
    assert (
        0
        < single_late_stats.history_bytes
        < multi_late_stats.history_bytes
        < 0.15 * history_bytes
    )
    assert set(checkpoint_dir.glob("tables-*")) == temp_tables_before
    assert_same_rows(change_log.read(), position_changes(samples_df))


def test_timestamp_ties_with_latest_sample_are_broken_by_seq(spark, output):
    batches = [
        [],
        [(5, "a", 1, make_timestamp(1)), (6, "b", 1, make_timestamp(1))],
        [(7, "a", 2, make_timestamp(1)), (4, "b", 2, make_timestamp(1))],
    ]
    batches += [
        [
            (8, "a", 2, make_timestamp(1)),
            (9, "a", 1, make_timestamp(1)),
            (10, "b", 2, make_timestamp(2)),
            (11, "c", 1, make_timestamp(0)),
        ]
    ]
    change_log = ChangeLog(spark, output)
    assert [
        change_log.merge(make_df(spark, "video_stats", rows)).late_videos
        for rows in batches
    ] == [0, 0, 1, 0]
    assert_same_rows(
        change_log.read(), brute_force.compute_rank_changes(sum(batches, []))
    )


def test_new_samples_are_scanned_once_for_summary_and_twice_for_range_partitioning(
    spark, output
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    change_log, (first_batch, second_batch) = ChangeLog(
        spark, output
    ), make_random_batches(3, 2)
    change_log.merge(make_df(spark, "video_stats", first_batch))
    batch_df = make_df(spark, "video_stats", second_batch)
    assert change_log.merge(
        batch_df.mapInArrow(count_rows, batch_df.schema)
    ).late_videos
    assert rows_read.value == 3 * len(second_batch)
    assert_same_rows(
        change_log.read(), brute_force.compute_rank_changes(first_batch + second_batch)
    )


def test_incomplete_rows_and_duplicate_seqs_do_not_affect_later_merges(spark, output):
    initial_rows = [
        (1, "a", 1, make_timestamp(1)),
        (1, "a", 1, make_timestamp(1)),
        (2, "a", 2, make_timestamp(3)),
        (3, "a", 2, make_timestamp(4)),
    ]
    late_rows = [(4, "a", 3, make_timestamp(2))]
    final_rows = [
        (8, "a", 4, make_timestamp(5)),
        (9, "b", 5, make_timestamp(5)),
        (10, "b", 6, make_timestamp(6)),
    ]
    duplicate_seq_rows = [
        (2, "a", 7, make_timestamp(9)),
        (3, "b", 8, make_timestamp(1)),
    ]
    incomplete_rows = [
        (5, None, 1, make_timestamp(2)),
        (6, "a", None, make_timestamp(2)),
        (7, "a", 1, None),
    ]
    change_log = ChangeLog(spark, output)
    batches = [
        initial_rows,
        late_rows + duplicate_seq_rows,
        incomplete_rows,
        final_rows,
    ]
    assert [
        change_log.merge(make_df(spark, "video_stats", rows)).late_videos
        for rows in batches
    ] == [0, 1, 0, 0]
    assert_same_rows(
        change_log.read(),
        brute_force.compute_rank_changes(initial_rows + late_rows + final_rows),
    )


def test_incremental_read_skips_older_files(spark, output):
    table = stored.StoredTable(spark, output)
    table.append(spark.range(2))
    older_files = set(table.read().inputFiles())
    table.append(spark.range(2, 3))
    assert (
        collect_sorted_tuples(table.read(since=1)) == [(2,)]
        and table.read(since=2).isEmpty()
    )
    assert older_files.isdisjoint(table.read(since=1).inputFiles())


def test_index_stays_consistent_after_upserts_deletes_and_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_PARTS", 2)
    table = IndexedTable(
        spark, output, "updated_at", ("video_id", "updated_at", "seq"), group_rows=3
    )
    samples_df = make_df(
        spark,
        "video_stats",
        [(seq, f"v{seq % 4}", 1, make_timestamp(seq)) for seq in range(24)],
    )
    lookup_df = make_df(
        spark,
        "video_id string, restart timestamp",
        [
            ("v1", make_timestamp(5)),
            ("v2", make_timestamp(20)),
            ("other", make_timestamp(5)),
        ],
    )
    table.replace(samples_df)
    for step in (1, 2):
        updates_df = samples_df.filter(f"seq % 3 = {step}").withColumn(
            "current_position", lit(1 + step)
        )
        table.upsert(updates_df, deleted=samples_df.filter(f"seq = {5 + 4 * step}"))
        fetched_df = table.fetch(
            lookup_df,
            int(make_timestamp(5).timestamp()) * 10**6,
            spark.sparkContext.accumulator(0),
        )
        assert_same_rows(
            fetched_df,
            table.read().join(lookup_df, "video_id").filter("updated_at >= restart"),
        )


@pytest.mark.parametrize(("seed", "table"), [(1, "changes"), (2, "last_runs")])
def test_interrupted_merge_keeps_log_consistent_and_next_merge_recovers(
    spark, output, monkeypatch, seed, table
):
    change_log, (first_batch, second_batch, third_batch, fourth_batch) = ChangeLog(
        spark, output
    ), make_random_batches(seed, 4)
    change_log.merge(make_df(spark, "video_stats", first_batch))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_publish(patch, table)
        change_log.merge(make_df(spark, "video_stats", second_batch))
    assert_same_rows(
        change_log.read(),
        brute_force.compute_rank_changes(
            first_batch if table == "changes" else first_batch + second_batch
        ),
    )
    change_log.merge(make_df(spark, "video_stats", third_batch))
    change_log.merge(make_df(spark, "video_stats", second_batch + fourth_batch))
    assert_same_rows(
        change_log.read(),
        brute_force.compute_rank_changes(
            first_batch + second_batch + third_batch + fourth_batch
        ),
    )


def test_retry_of_interrupted_refresh_matches_full_rebuild(
    spark, data_dir, output, monkeypatch
):
    video_stats_df, channel_stats_df = read_tables(
        spark, data_dir, "video_stats", "channel_statistics_log"
    )
    initial_dfs = video_stats_df.filter(
        col("updated_at") < make_timestamp(1)
    ), channel_stats_df.filter(col("logged_at") < make_timestamp(1))
    incremental_dfs = video_stats_df.filter(
        col("updated_at") >= make_timestamp(1)
    ), channel_stats_df.filter(col("logged_at") >= make_timestamp(1))
    table = TrainingTable(spark, output)
    table.refresh(*initial_dfs, data_dir)
    initial_snapshot = table.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_publish(patch, "rows")
        table.refresh(*incremental_dfs, data_dir)
    assert_same_rows(table.read(), initial_snapshot)

    table.refresh(*incremental_dfs, data_dir)
    assert_same_rows(table.read(), run_sql_query(data_dir, TRAINING_ROWS))
    commits_before = list_commit_files(output)
    table.refresh(*initial_dfs, data_dir)
    assert list_commit_files(output) == commits_before


def test_scan_of_small_row_groups_has_low_read_amplification(spark, output):
    def get_bytes_read() -> int:
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    table = IndexedTable(spark, output, "updated_at", group_rows=20)
    table.replace(
        spark.range(80_000).selectExpr(
            "'a' AS video_id", "timestamp_seconds(id) AS updated_at"
        )
    )
    bytes_before = get_bytes_read()
    assert (
        table.read().filter("video_id = 'a'").agg(F.count("updated_at")).first()[0]
        == 80_000
    )
    assert get_bytes_read() - bytes_before < 3 * sum(table.latest().parts.values())


def test_hot_key_history_is_fetched_by_multiple_tasks(spark, output, monkeypatch):
    monkeypatch.setattr(indexed, "FILE_ROWS", 50)
    table = IndexedTable(spark, output, "updated_at", group_rows=20)
    table.replace(
        spark.range(500).selectExpr(
            "'hot' AS video_id", "timestamp_seconds(id) AS updated_at"
        )
    )
    lookup_df = spark.sql("SELECT 'hot' AS video_id, timestamp_seconds(100) AS restart")
    with large_tables(spark):
        fetched_df = table.fetch(
            stored.overwrite_table(lookup_df, f"{output}-wanted"),
            0,
            spark.sparkContext.accumulator(0),
        )
        rows_per_partition = [
            row_count
            for _, row_count in fetched_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(rows_per_partition) == 400 and max(rows_per_partition) <= 200
