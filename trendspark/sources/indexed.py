"""Indexed history tables that support lookups by video without a full scan."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema

from trendspark.session import ship_package
from trendspark.sources.locations import task_filesystem
from trendspark.sources.stored import DELETED, VERSION, StoredTable

# Rows per row group, the minimum read for one video. With smaller groups, footer overhead would outweigh the savings.
GROUP_ROWS = 2048
# Cap the file size: a lookup uses one task per file, and every task that scans a split reads the entire footer.
FILE_ROWS = 2**20
STORED_BYTES_PER_FETCH_TASK = 64 * 2**20
_INDEX_PATH = "_index/entries"
_INDEX_SCHEMA = "video_id string, file string, row_group int, last_micros bigint"


class IndexedTable(StoredTable):
    """A table of plain Parquet files, sorted by ``video_id`` and ``time`` in small row groups.

    Each write stores an index alongside its data files, with one row per video and row group. The index is written
    before the commit, so it is always consistent with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str,
        key: Sequence[str] = (),
        group_rows: int = GROUP_ROWS,
    ):
        super().__init__(spark, path, key)
        self._time, self._group_rows = time, group_rows

    def fetch(
        self, wanted: DataFrame, earliest_micros: int, bytes_read: Accumulator
    ) -> DataFrame:
        """Return the current rows of each video in the materialized ``wanted`` at or after its ``restart`` time.

        The result includes ``restart``. Only matching row groups are read, and their size is added to ``bytes_read``.
        ``earliest_micros`` prunes the index scan and must not be later than any restart time.
        """
        commit = self.latest()
        index_paths = (
            f"{self._folder.path_of(part)}/{_INDEX_PATH}" for part in commit.parts
        )
        index_df = self._spark.read.schema(_INDEX_SCHEMA).parquet(*index_paths)
        recent_df = index_df.where(col("last_micros") >= earliest_micros)
        matched_df = recent_df.join(wanted, "video_id").where(
            col("last_micros") >= unix_micros("restart")
        )
        # Attach restart times to each file: joining them to the fetched rows would skew a hot video into one task.
        requests_df = matched_df.groupBy("file").agg(
            sort_array(collect_set("row_group")).alias("row_groups"),
            collect_set(struct("video_id", "restart")).alias("restarts"),
        )
        df = self._scan(commit, commit.parts)
        schema = df.select(
            "video_id", *df.drop("video_id").columns, col(self._time).alias("restart")
        ).schema
        root_uri = self._folder.root.uri
        arrow_schema = to_arrow_schema(schema)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file, row_groups, restarts in (
                request for batch in batches for request in zip(*batch.columns)
            ):
                video_ids, restart_times = restarts.values.flatten()
                for data_batch in _read_row_groups(
                    f"{root_uri}/{file.as_py()}", row_groups.as_py(), bytes_read
                ):
                    restart_col = restart_times.take(
                        pc.index_in(data_batch["video_id"], video_ids)
                    )
                    matched_batch = data_batch.append_column(
                        "restart", restart_col
                    ).filter(restart_col.is_valid())
                    yield matched_batch.select(arrow_schema.names).cast(arrow_schema)

        ship_package(self._spark)
        parallelism = self._spark.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism,
            math.ceil(sum(commit.parts.values()) / STORED_BYTES_PER_FETCH_TASK),
        )
        fetched_df = (
            requests_df.repartition(num_partitions)
            .mapInArrow(read_partition, schema)
            .where(col(self._time) >= col("restart"))
        )
        if commit.key:
            latest_record = max_by(
                struct("*"), 2 * col(VERSION) - col(DELETED).cast("int")
            )
            fetched_df = (
                fetched_df.groupBy(commit.key)
                .agg(latest_record.alias("newest"))
                .select("newest.*")
            )
        return fetched_df.where(~col(DELETED)).drop(VERSION, DELETED)

    def _reader(self) -> DataFrameReader:
        # Each row group is a single page, so page indexes prune nothing. In a filtered scan they add several
        # reads at the end of the file per row group, each larger than the row group itself.
        return super()._reader().option("parquet.filter.columnindex.enabled", False)

    def _write_part(self, rows: DataFrame) -> dict[str, int]:
        # Unlike hash partitioning, range partitioning spreads a hot video across tasks and keeps its rows contiguous.
        sorted_df = rows.repartitionByRange(
            "video_id", self._time
        ).sortWithinPartitions("video_id", self._time)
        write_options = {
            "parquet.block.row.count.limit": self._group_rows,
            "maxRecordsPerFile": FILE_ROWS,
        }
        part = self._folder.write_part(sorted_df, **write_options)
        (part_name,) = part
        by_row_group = (
            self._spark.read.schema(rows.schema)
            .parquet(self._folder.path_of(part_name))
            .groupBy(
                "video_id",
                concat(lit(f"{part_name}/"), "_metadata.file_name").alias("file"),
                expr(f"int(_metadata.row_index div {self._group_rows})").alias(
                    "row_group"
                ),
            )
        )
        index_df = by_row_group.agg(F.max(unix_micros(self._time)).alias("last_micros"))
        index_df.sortWithinPartitions("last_micros").write.parquet(
            f"{self._folder.path_of(part_name)}/{_INDEX_PATH}"
        )
        return part


def _read_row_groups(
    uri: str, row_groups: list[int], bytes_read: Accumulator
) -> Iterator[pa.RecordBatch]:
    filesystem, path = task_filesystem(uri)
    with pq.ParquetFile(
        path, filesystem=filesystem, coerce_int96_timestamp_unit="us", pre_buffer=False
    ) as reader:
        group_metadata = map(reader.metadata.row_group, row_groups)
        sizes = (
            group.column(i).total_compressed_size
            for group in group_metadata
            for i in range(group.num_columns)
        )
        bytes_read.add(reader.metadata.serialized_size + sum(sizes))
        yield from reader.iter_batches(row_groups=row_groups, use_threads=False)
