"""Fetch thumbnails over HTTP or replay them from a table of recorded responses."""

from __future__ import annotations

import hashlib
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from http import HTTPStatus
from itertools import islice
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    when,
)
from pyspark.sql.types import StructType

from trendspark.functions import text
from trendspark.operators.thumbnails import thumbnail_name
from trendspark.schemas import TABLES, require_columns
from trendspark.session import ship_package
from trendspark.sources.locations import Location, replacing_in_task, task_filesystem

TIMEOUT_SECONDS = 10

# Takes distinct ``url`` rows and returns ``url``, ``status_code``, ``timed_out`` and ``content``, at most one row
# per URL. A missing row or null status means the URL was unreachable.
Fetcher = Callable[[DataFrame], DataFrame]

# The v2 committer moves output files into place on task commit, without waiting for job commit.
_COMMIT_PER_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
_RESPONSE_SCHEMA = "url string, status_code int, timed_out boolean, content binary"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "status_code": pa.int32(),
        "timed_out": pa.bool_(),
        "content": pa.binary(),
    }
)


@dataclass(frozen=True)
class ReplayFetcher:
    """Fetcher that replays recorded responses, so repeated calls send no requests."""

    answers: DataFrame

    def __call__(self, urls_df: DataFrame) -> DataFrame:
        return self.answers


def create_replay_fetcher(
    responses_df: DataFrame, timeout: float = TIMEOUT_SECONDS
) -> Fetcher:
    """Create a fetcher that replays a ``thumbnail_responses`` table for offline runs."""
    require_columns(
        responses_df.columns, TABLES["thumbnail_responses"], "thumbnail_responses"
    )
    timed_out = isnotnull("status_code") & (col("elapsed_ms") > timeout * 1000)
    return ReplayFetcher(
        responses_df.select(
            "url", "status_code", timed_out.alias("timed_out"), "content"
        )
    )


@contextmanager
def journalled(fetcher: Fetcher, journal: Location) -> Iterator[Fetcher]:
    """Yield a single-use fetcher that persists its responses in ``journal`` until the block exits successfully.

    Each task commits its own responses; an :class:`HttpFetcher` commits after every batch of requests. Committed
    responses survive a failure, so later calls with the same journal skip images that were already downloaded.
    """
    if isinstance(fetcher, ReplayFetcher):
        yield fetcher
        return
    previous_dirs = (journal / f"{name}/answers" for name in journal.names())
    previous_uris = [location.uri for location in previous_dirs if location.exists()]
    attempt_dir = journal / uuid.uuid4().hex
    responses_dir = attempt_dir / "answers"

    def fetch(urls_df: DataFrame) -> DataFrame:
        reader = urls_df.sparkSession.read.schema(_RESPONSE_SCHEMA)
        downloaded_df = reader.parquet(*previous_uris).filter(
            col("status_code") == HTTPStatus.OK.value
        )
        downloaded_df = downloaded_df.filter("timed_out IS NOT TRUE")
        pending_df = (
            urls_df.join(downloaded_df, "url", "anti") if previous_uris else urls_df
        )
        responses_dir.make_folder()
        if isinstance(fetcher, HttpFetcher):
            fetcher.fetch_into(pending_df, responses_dir.uri)
        else:
            responses_df = (
                fetcher(pending_df).join(downloaded_df, "url", "anti")
                if previous_uris
                else fetcher(urls_df)
            )
            writer = responses_df.to(
                StructType.fromDDL(_RESPONSE_SCHEMA)
            ).write.options(**_COMMIT_PER_TASK)
            writer.parquet(responses_dir.uri, mode="append")
        return reader.parquet(responses_dir.uri).union(
            downloaded_df.dropDuplicates(["url"])
        )

    with attempt_dir.temporary(keep_on_error=True):
        yield fetch


def http_get(url: str, timeout: float) -> tuple[int, bytes | None]:
    """Send a GET request without retries and return the status code and body."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"{url!r} is not an HTTP address")
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, None


@dataclass(frozen=True)
class HttpFetcher:
    """Fetcher that runs on the executors, with at most ``tasks * connections_per_task`` concurrent requests."""

    get: Callable[[str, float], tuple[int, bytes | None]] = http_get
    tasks: int | None = None
    connections_per_task: int = 8
    timeout: float = TIMEOUT_SECONDS
    urls_per_batch: int = 256

    def __call__(self, urls_df: DataFrame) -> DataFrame:
        """Fetch the URLs lazily. Every evaluation resends the requests, so jobs wrap this in :func:`journalled`."""

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(self._answers, self._url_batches(batches))

        return self._dealt(urls_df).mapInArrow(fetch, _RESPONSE_SCHEMA)

    def fetch_into(self, urls_df: DataFrame, output_dir: str) -> None:
        """Commit each batch of responses as a Parquet file in ``output_dir``, named by a hash of its URLs.

        A retried task builds the same batches and skips those already committed, so it refetches at most one batch.
        """

        def fetch_and_commit(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = task_filesystem(output_dir)
            for batch in self._url_batches(batches):
                path = (
                    f"{root}/{hashlib.sha256(repr(batch).encode()).hexdigest()}.parquet"
                )
                if not filesystem.get_file_info(path).is_file:
                    responses = pa.Table.from_batches([self._answers(batch)])
                    with replacing_in_task(filesystem, path) as target:
                        pq.write_table(responses, target, write_statistics=False)
            return iter(())

        self._dealt(urls_df).mapInArrow(fetch_and_commit, "url string").write.format(
            "noop"
        ).mode("overwrite").save()

    def _dealt(self, urls_df: DataFrame) -> DataFrame:
        ship_package(urls_df.sparkSession)
        num_partitions = (
            self.tasks or urls_df.sparkSession.sparkContext.defaultParallelism
        )
        return urls_df.repartition(num_partitions, "url").sortWithinPartitions("url")

    def _url_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
        urls = (url for batch in batches for url in batch["url"].to_pylist())
        while batch := list(islice(urls, self.urls_per_batch)):
            yield batch

    def _answers(self, urls: list[str]) -> pa.RecordBatch:
        with ThreadPoolExecutor(self.connections_per_task) as pool:
            return pa.RecordBatch.from_pylist(
                list(pool.map(self._answer, urls)), _RESPONSE_ARROW_SCHEMA
            )

    def _answer(self, url: str) -> dict:
        try:
            status, body = self.get(url, self.timeout)
        except Exception as error:
            # Record any error as this URL's outcome; one failed request must not fail the task.
            return {
                "url": url,
                "timed_out": isinstance(getattr(error, "reason", error), TimeoutError),
            }
        return {"url": url, "status_code": status, "timed_out": False, "content": body}


def fetch_thumbnails(videos_df: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Return each video's download ``outcome``, with ``file_name`` and ``content`` when it is ``saved``.

    The other outcomes are ``skipped`` (no URL), ``no_connection``, ``timeout`` and ``http_error``. URLs are
    deduplicated before fetching, and each response is joined back to every video that uses its URL.
    """
    require_columns(videos_df.columns, ["video_id", "thumbnail_maxres"], "videos")
    url = when(~text.is_blank("thumbnail_maxres"), col("thumbnail_maxres"))
    video_urls_df = videos_df.select("video_id", url.alias("url"))
    outcome = (
        when(col("timed_out"), "timeout")
        .when(col("status_code") == HTTPStatus.OK.value, "saved")
        .when(isnotnull("status_code"), "http_error")
    )
    body = when(outcome == "saved", coalesce("content", lit(b"")))
    responses_df = fetcher(video_urls_df.select("url").dropna().distinct()).select(
        "url",
        outcome.alias("outcome"),
        when(outcome != "timeout", col("status_code")).alias("status_code"),
        length(body).cast("bigint").alias("byte_count"),
        md5(body).alias("content_md5"),
        body.alias("content"),
    )
    joined_df = video_urls_df.filter(isnotnull("url")).join(responses_df, "url", "left")
    return joined_df.unionByName(
        video_urls_df.filter(isnull("url")), allowMissingColumns=True
    ).select(
        "video_id",
        coalesce(
            "outcome", when(isnull("url"), "skipped").otherwise("no_connection")
        ).alias("outcome"),
        "status_code",
        when(col("outcome") == "saved", thumbnail_name("video_id")).alias("file_name"),
        "byte_count",
        "content_md5",
        "content",
    )
