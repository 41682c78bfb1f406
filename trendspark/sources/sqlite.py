"""Parallel SQLite reader that runs one task per file and row id range.

SQLite requires a seekable file. Files on a mounted file system are read in place. Any other file is fetched once for
all its tables: parallel tasks copy it and its journals to a staging folder mounted on all executors, where it is read
like any mounted file. Only if there is no such folder does a single task load it into memory and convert it to Parquet.
"""

from __future__ import annotations

import heapq
import sqlite3
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from functools import reduce
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    sha2,
    when,
)

from trendspark.errors import MissingColumnError, MissingInputError
from trendspark.functions.literals import create_literal_df
from trendspark.functions.times import parse_instant
from trendspark.schemas import TABLES, Schema, to_ddl, require_columns
from trendspark.session import checkpoint_columns, scratch_path, ship_package
from trendspark.sources.fetching import fetch_files
from trendspark.sources.folders import list_files
from trendspark.sources.locations import (
    Location,
    is_mounted,
    open_in_task,
    replacing_in_task,
    task_filesystem,
)
from trendspark.sources.loose_values import coerce_column

# Maximum size of a file that a task loads into memory. Peak memory use is briefly twice this.
MAX_LOADED_BYTES = 2**29
ROWS_PER_TASK = 500_000
_ROWS_PER_BATCH = 20_000
_MIN_ROW_BYTES = 16
# Sidecar files: the write-ahead log holds recent commits, and the rollback journal undoes an incomplete one.
_JOURNAL_SUFFIXES = ("-wal", "-journal")
# The header's two format bytes, and their values in a database that has no write-ahead log.
_FORMAT_BYTES = slice(18, 20)
_WITHOUT_LOG = b"\x01\x01"
# Sentinel used in place of the query for a table that has been converted to Parquet.
_PARQUET_QUERY_MARKER = "parquet"
_DATABASE_SUFFIX_PATTERN = r"\.(db|sqlite3?)\z"
# Fallback source column names, used when the declared name is absent.
_SOURCE_COLUMN_NAMES = {"seq": "rowid", "logged_at": "timestamp"}
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
_RANGE_SCHEMA = "source string, uri string, table string, query string, missing_input string, missing_column string"
_RANGE_ARROW_SCHEMA = pa.schema(
    [(field.split()[0], pa.string()) for field in _RANGE_SCHEMA.split(",")]
)


def read_sqlite(
    spark: SparkSession,
    files_by_table: Mapping[str, Sequence[str]],
    rows_per_task: int = ROWS_PER_TASK,
    staging: str | None = None,
    in_place: bool = True,
    lenient: bool = False,
) -> dict[str, DataFrame]:
    """Read each table with its declared schema, unioned across the given files.

    Folders are listed on the executors and expand to all ``.db``, ``.sqlite`` and ``.sqlite3`` files under them. Files
    are deduplicated and validated up front: a missing file, table or column raises before any row is returned.
    ``seq`` is the row id unless the table has such a column. Timestamps are parsed from ISO strings, and malformed
    ones become null.

    Numbers stored as text, and vice versa, are coerced. A value that cannot be cast to its column type fails the read
    with an error that reports it, or becomes null if ``lenient``.

    Remote files are staged in a new folder under ``staging``, by default under ``spark.checkpoint.dir``. Disable
    ``in_place`` to stage mounted files too, either because seeks are slow on that storage or because a file's writer
    crashed. Crash recovery then runs on the staged copy.
    """
    staging_uri = Location(
        spark,
        (
            f"{staging}/{uuid.uuid4().hex}"
            if staging
            else scratch_path(spark, "databases")
        ),
    ).uri

    def plan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, tables, staged_uri in (
            source.values() for batch in batches for source in batch.to_pylist()
        ):
            range_specs = _plan_file(
                uri, sorted(tables), rows_per_task, staged_uri, lenient
            )
            yield pa.RecordBatch.from_pylist(range_specs, _RANGE_ARROW_SCHEMA)

    ship_package(spark)
    files_df = _resolve_database_files(spark, files_by_table).repartition(
        spark.sparkContext.defaultParallelism, "uri"
    )
    needs_staging = ~(lit(in_place) & col("uri").startswith("file:"))
    sources_df = files_df.groupBy("uri").agg(collect_set("table").alias("tables"))
    sources_df = sources_df.withColumn(
        "copy", when(needs_staging, concat(lit(f"{staging_uri}/"), sha2("uri", 256)))
    )
    if is_mounted(staging_uri) and not files_df.filter(needs_staging).isEmpty():
        to_stage_df = sources_df.filter(needs_staging).withColumn(
            "suffix", explode(lit(["", *_JOURNAL_SUFFIXES]))
        )
        fetch_files(
            to_stage_df.selectExpr(
                "uri || suffix AS source", "copy || suffix AS target"
            )
        )
    ranges_df = checkpoint_columns(sources_df.mapInArrow(plan_ranges, _RANGE_SCHEMA))
    summary_df = ranges_df.groupBy("table").agg(
        count("query"), F.min("missing_input"), F.min("missing_column")
    )
    dfs = {}
    for table, range_count, missing_input, missing_column in summary_df.collect():
        if missing_input or missing_column:
            raise (
                MissingInputError(missing_input)
                if missing_input
                else MissingColumnError(missing_column)
            )
        dfs[table] = _read_ranges(
            ranges_df.filter(col("table") == table).repartition(range_count),
            table,
            lenient,
        )
    if missing_tables := [table for table in files_by_table if table not in dfs]:
        raise MissingInputError(
            f"No database file was given for {', '.join(missing_tables)}"
        )
    return {table: dfs[table] for table in files_by_table}


def _resolve_database_files(
    spark: SparkSession, files_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``(uri, table)`` rows for the given files and for the databases under the given folders."""
    tables_by_path: dict[str, list[str]] = {}
    for table, paths in files_by_table.items():
        for path in paths:
            tables_by_path.setdefault(path, []).append(table)
    explicit_files, listing_dfs = [], []
    for path, tables in tables_by_path.items():
        location = Location(spark, path)
        if location.is_folder():
            files_df = list_files(spark, path).filter(
                col("file_name").rlike(_DATABASE_SUFFIX_PATTERN)
            )
            uri = concat(lit(f"{location.uri}/"), "relative_path")
            listing_dfs.append(files_df.select(uri, explode(lit(tables))))
        else:
            explicit_files += [
                {"uri": location.uri, "table": table} for table in tables
            ]
    return reduce(
        DataFrame.union,
        listing_dfs,
        create_literal_df(spark, explicit_files, "uri string, table string"),
    )


def _connect(uri: str, mode: str = "ro") -> sqlite3.Connection:
    return sqlite3.connect(
        f"{Path(task_filesystem(uri)[1]).as_uri()}?mode={mode}", uri=True
    )


def _plan_file(
    uri: str,
    tables: Sequence[str],
    rows_per_task: int,
    staged_uri: str | None,
    lenient: bool = False,
) -> list[dict]:
    """Return range queries that cover each table exactly once, or an error record describing what is missing."""
    try:
        if staged_uri and not is_mounted(staged_uri):
            return _convert_to_parquet(uri, tables, staged_uri, lenient)
        if staged_uri:
            _recover_from_journals(staged_uri)
        with closing(_connect(staged_uri or uri)) as database:
            queries = {
                table: _build_select_query(database, uri, table) for table in tables
            }
            return [
                {
                    "source": uri,
                    "uri": staged_uri or uri,
                    "table": table,
                    "query": f"{query} WHERE {predicate}",
                }
                for table, query in queries.items()
                for predicate in _range_predicates(database, table, rows_per_task)
            ]
    except MissingColumnError as error:
        return [{"missing_column": str(error)}]
    except MissingInputError as error:
        return [{"missing_input": str(error)}]
    except (FileNotFoundError, sqlite3.DatabaseError) as error:
        return [{"missing_input": f"{uri} is not a readable database: {error}"}]


def _recover_from_journals(staged_uri: str) -> None:
    """Apply the staged journals so that the copy is self-contained and safe for executors to read concurrently."""
    with closing(_connect(staged_uri, "rw")) as database:
        database.execute("PRAGMA journal_mode = DELETE").fetchall()


def _load_database(uri: str, database: sqlite3.Connection) -> None:
    filesystem, path = task_filesystem(uri)
    for journal in filesystem.get_file_info(
        [path + suffix for suffix in _JOURNAL_SUFFIXES]
    ):
        if journal.size:
            raise MissingInputError(
                f"{uri} needs {journal.base_name}; give a staging folder that all executors mount"
            )
    with open_in_task(uri) as source:
        if source.size() > MAX_LOADED_BYTES:
            raise MissingInputError(
                f"{uri} is too large to load; give a staging folder that all executors mount"
            )
        if content := bytearray(source.read()):
            content[_FORMAT_BYTES] = _WITHOUT_LOG
            database.deserialize(content)


def _convert_to_parquet(
    uri: str, tables: Sequence[str], folder: str, lenient: bool
) -> list[dict]:
    filesystem, path = task_filesystem(folder)
    filesystem.create_dir(path)
    with closing(sqlite3.connect(":memory:")) as database:
        _load_database(uri, database)
        specs = {
            table: {
                "source": uri,
                "table": table,
                "query": _build_select_query(database, uri, table),
            }
            for table in tables
        }
        for table, spec in specs.items():
            with replacing_in_task(
                filesystem, f"{path}/{table}"
            ) as file, pq.ParquetWriter(file, _arrow_schema(table)) as writer:
                for batch in _query_batches(database, spec, lenient):
                    writer.write_batch(batch)
    return [
        spec | {"uri": f"{folder}/{table}", "query": _PARQUET_QUERY_MARKER}
        for table, spec in specs.items()
    ]


def _has_row_ids(database: sqlite3.Connection, table: str) -> bool:
    """Return whether ``table`` has row ids. Views and ``WITHOUT ROWID`` tables do not."""
    cursor = database.execute(
        "SELECT 1 FROM sqlite_master WHERE type = 'table' AND lower(name) = ?", [table]
    )
    return (
        bool(cursor.fetchall())
        and not database.execute(f"PRAGMA index_info({table})").fetchall()
    )


def _build_select_query(database: sqlite3.Connection, uri: str, table: str) -> str:
    source_columns = {
        name for _, name, *_ in database.execute(f"PRAGMA table_info({table})")
    }
    if not source_columns:
        raise MissingInputError(f"{uri} has no table {table}")
    columns = [
        name if name in source_columns else _SOURCE_COLUMN_NAMES.get(name, name)
        for name in TABLES[table]
    ]
    implicit_columns = {"rowid"} if _has_row_ids(database, table) else set()
    require_columns(
        source_columns | implicit_columns, columns, f"Table {table} of {uri}"
    )
    return f"SELECT {', '.join(columns)} FROM {table}"


def _range_predicates(
    database: sqlite3.Connection, table: str, rows_per_task: int
) -> list[str]:
    """Return predicates that partition the table, so that each row matches exactly one."""
    build_predicates = (
        _row_id_predicates if _has_row_ids(database, table) else _primary_key_predicates
    )
    return build_predicates(database, table, rows_per_task)


def _primary_key_predicates(
    database: sqlite3.Connection, table: str, rows_per_task: int
) -> list[str]:
    """Split at evenly spaced primary key values, found in one scan. Views have no primary key and are not split."""
    key_row = database.execute(
        "SELECT name FROM pragma_table_info(?) WHERE pk = 1", [table]
    ).fetchone()
    if key_row is None:
        return ["TRUE"]
    key = '"' + key_row[0].replace('"', '""') + '"'
    numbered_sql = f"SELECT {key} AS cut, row_number() OVER (ORDER BY {key}) AS number FROM {table}"
    bounds_sql = f"SELECT quote(cut) FROM ({numbered_sql}) WHERE number % {rows_per_task} = 0 ORDER BY number"
    lower_bounds = [
        "TRUE",
        *dict.fromkeys(
            f"{key} >= {bound}" for (bound,) in database.execute(bounds_sql)
        ),
        "FALSE",
    ]
    return [f"{low} AND NOT {high}" for low, high in pairwise(lower_bounds)]


def _row_id_predicates(
    database: sqlite3.Connection, table: str, rows_per_task: int
) -> list[str]:
    """Bisect the widest row id range until each fits one task. This needs a few index lookups per range and no scan.

    Each half is trimmed to its actual min and max ids, which skips gaps of any size. Ranges of sparse ids stay
    wide, so the number of ranges is also capped at what a file of this size could fill.
    """

    def trim_range(low: int, high: int) -> tuple[int, int, int]:
        clause = f"FROM {table} WHERE rowid BETWEEN {low} AND {high}"
        low, high = database.execute(
            f"SELECT (SELECT min(rowid) {clause}), (SELECT max(rowid) {clause})"
        ).fetchone()
        return (0, 0, 0) if low is None else (low - high, low, high)

    (db_bytes,) = database.execute(
        "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
    ).fetchone()
    range_heap = [trim_range(-(2**63), 2**63 - 1)]
    while (
        -range_heap[0][0] >= rows_per_task
        and len(range_heap) * rows_per_task * _MIN_ROW_BYTES < db_bytes
    ):
        _, low, high = heapq.heappop(range_heap)
        heapq.heappush(range_heap, trim_range(low, (low + high) // 2))
        heapq.heappush(range_heap, trim_range((low + high) // 2 + 1, high))
    return [f"rowid BETWEEN {low} AND {high}" for _, low, high in range_heap]


def _storage_schema(table: str) -> Schema:
    return {
        name: "string" if dtype == "timestamp" else dtype
        for name, dtype in TABLES[table].items()
    }


def _arrow_schema(table: str) -> pa.Schema:
    return pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in _storage_schema(table).items()}
    )


def _query_batches(
    database: sqlite3.Connection, spec: Mapping[str, str], lenient: bool
) -> Iterator[pa.RecordBatch]:
    schema = _arrow_schema(spec["table"])
    label = f"{spec['table']} in {spec['source']}"
    database.text_factory = bytes
    cursor = database.execute(spec["query"])
    while rows := cursor.fetchmany(_ROWS_PER_BATCH):
        columns = zip(schema, zip(*rows))
        arrays = [
            coerce_column(values, field.type, f"{field.name} of {label}", lenient)
            for field, values in columns
        ]
        yield pa.record_batch(arrays, schema=schema)


def _read_range(
    spec: Mapping[str, str], lenient: bool = False
) -> Iterator[pa.RecordBatch]:
    if spec["query"] == _PARQUET_QUERY_MARKER:
        with open_in_task(spec["uri"]) as file:
            yield from pq.ParquetFile(file).iter_batches(_ROWS_PER_BATCH)
    else:
        with closing(_connect(spec["uri"])) as database:
            yield from _query_batches(database, spec, lenient)


def _read_ranges(ranges: DataFrame, table: str, lenient: bool) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            rows
            for batch in batches
            for spec in batch.to_pylist()
            for rows in _read_range(spec, lenient)
        )

    timestamp_columns = {
        name: parse_instant(name)
        for name, dtype in TABLES[table].items()
        if dtype == "timestamp"
    }
    return ranges.mapInArrow(
        read_partition, to_ddl(_storage_schema(table))
    ).withColumns(timestamp_columns)
