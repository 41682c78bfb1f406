"""Jobs that ingest source databases, thumbnails and feature importance reports into stored tables."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, pmod, struct, when, xxhash64

from trendspark.operators.importances import importance_scores, report_lines
from trendspark.schemas import CHANNEL_TABLES, CHART_TABLES, require_columns
from trendspark.session import (
    checkpoint_columns,
    checkpoint_folder,
    run_concurrently,
    temporary_tables,
)
from trendspark.sources.downloads import Fetcher, fetch_thumbnails, journalled
from trendspark.sources.folders import (
    is_valid_file_name,
    list_files,
    read_files,
    write_files,
)
from trendspark.sources.locations import Location
from trendspark.sources.sqlite import read_sqlite
from trendspark.sources.stored import StoredTable, overwrite_table
from trendspark.sources.tables import table_path

log = logging.getLogger(__name__)

VIDEOS_PER_WAVE = 250_000


def ingest_databases(
    spark: SparkSession,
    chart_files: Sequence[str],
    channel_files: Sequence[str],
    data_dir: str,
    staging: str | None = None,
    lenient: bool = False,
) -> dict[str, DataFrame]:
    """Load the four source tables from SQLite files or directories into ``data_dir`` and return the stored tables.

    Each table is fully overwritten, so rerunning after a failure neither loses nor duplicates rows. Remote files are
    staged in a temporary subdirectory of ``staging``, which defaults to the checkpoint directory. A value that does not
    match its column type fails the job, or is stored as null if ``lenient``.
    """
    files_by_table = dict.fromkeys(CHART_TABLES, chart_files) | dict.fromkeys(
        CHANNEL_TABLES, channel_files
    )
    staging_dir = (
        Location(spark, staging or checkpoint_folder(spark))
        / f"databases-{uuid.uuid4().hex}"
    )
    with staging_dir.temporary():
        sources = read_sqlite(
            spark, files_by_table, staging=staging_dir.uri, lenient=lenient
        )
        tables = run_concurrently(
            spark,
            lambda name: overwrite_table(sources[name], table_path(data_dir, name)),
            sources,
        )
    return dict(zip(sources, tables))


def download_thumbnails(
    videos: DataFrame,
    fetcher: Fetcher,
    output: str,
    waves: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Download each video's thumbnail, upsert its file name and content or failure reason, and return the table.

    A rerun skips thumbnails that are already saved. URLs are fetched in ``waves`` batches, each committed separately;
    the default batch size is about :data:`VIDEOS_PER_WAVE`. Responses are checkpointed under ``output`` as they arrive,
    so a restart repeats only requests whose responses were not persisted. If ``folder`` is given, all saved thumbnails,
    including those from previous runs, are also exported as files directly in that directory.
    """
    spark = videos.sparkSession
    require_columns(videos.columns, ["video_id", "thumbnail_maxres"], "videos")
    table = StoredTable(spark, output, key="video_id")
    pending = videos.select("video_id", "thumbnail_maxres")
    if table.exists():
        pending = pending.join(
            table.read().filter(col("outcome") == "saved"), "video_id", "anti"
        )
    waves = waves or max(1, math.ceil(pending.count() / VIDEOS_PER_WAVE))
    with temporary_tables(spark) as materialize:
        pending = pending.withColumn(
            "wave", pmod(xxhash64("thumbnail_maxres"), lit(waves))
        )
        pending = (
            materialize(pending.sortWithinPartitions("wave")) if waves > 1 else pending
        )
        for remaining_batches in reversed(range(waves)):
            with journalled(fetcher, Location(spark, f"{output}/_answers")) as fetch:
                fetched = fetch_thumbnails(
                    pending.filter(col("wave") == remaining_batches), fetch
                )
                table.upsert(fetched, notes={"waves_left": remaining_batches})
    downloads = table.read()
    if folder:
        to_export = downloads.join(
            list_files(spark, folder), ["file_name", "byte_count"], "anti"
        )
        write_files(
            get_saved_thumbnails(to_export).filter(is_valid_file_name("file_name")),
            folder,
            subfolders=0,
        )
    _log_download_outcomes(downloads)
    return downloads


def refresh_thumbnail_folder(
    videos: DataFrame, folder: str, fetcher: Fetcher, output: str
) -> DataFrame:
    """Re-download all thumbnails to a flat directory as ``<video_id>.jpg``, keeping existing files on failure.

    Writes each video's download outcome to ``output/downloads``. Writes to ``output/files``, and returns, the size and
    MD5 of every file read back from the directory, with its ``action``: added, replaced or unchanged.
    """
    spark = videos.sparkSession

    def compute_checksums() -> DataFrame:
        metadata_exprs = (
            "bigint(length(content)) AS byte_count",
            "md5(content) AS content_md5",
        )
        return read_files(spark, folder).selectExpr("file_name", *metadata_exprs)

    with temporary_tables(spark) as materialize:
        previous = materialize(
            compute_checksums().selectExpr("file_name", "content_md5 AS earlier_md5")
        )
        fetched = materialize(fetch_thumbnails(videos, fetcher))
        write_files(
            get_saved_thumbnails(fetched).filter(is_valid_file_name("file_name")),
            folder,
            subfolders=0,
        )
        _log_download_outcomes(
            overwrite_table(fetched.drop("content"), f"{output}/downloads")
        )
        action = when(isnull("earlier_md5"), "added").when(
            expr("earlier_md5 != content_md5"), "replaced"
        )
        diff = (
            compute_checksums()
            .join(previous, "file_name", "left")
            .withColumn("action", action.otherwise("unchanged"))
        )
        return overwrite_table(diff.drop("earlier_md5"), f"{output}/files")


def _log_download_outcomes(downloads: DataFrame) -> None:
    log.info(
        "Thumbnail downloads: %s",
        dict(sorted(downloads.groupBy("outcome").count().collect())),
    )


def get_saved_thumbnails(downloads: DataFrame) -> DataFrame:
    """Return the successful downloads from :func:`download_thumbnails`, using the ``thumbnail_files`` schema."""
    return downloads.filter(col("outcome") == "saved").select("file_name", "content")


def store_importance_scores(reports: DataFrame, output: str) -> DataFrame:
    """Parse reports from a table or :func:`~trendspark.sources.folders.read_text_files` and upsert their scores.

    Only the scores of the given reports are replaced. Files are sorted by report, so a filter on ``file_name``
    skips most of the other reports' data.
    """
    table = StoredTable(reports.sparkSession, output, key="file_name")
    lines = checkpoint_columns(report_lines(reports))
    scores = importance_scores(lines).sortWithinPartitions("file_name")
    table.upsert(scores, deleted=reports if table.exists() else None)
    malformed = lines.filter(isnull("score"))
    count, example = malformed.agg(
        F.count("*"), F.min(struct("file_name", "line_number", "score_text"))
    ).first()
    if count:
        log.warning(
            "%d report lines have a score that is no number, such as %s line %d: %r",
            count,
            *example,
        )
    return table.read()
