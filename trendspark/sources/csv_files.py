"""CSV I/O for data exchange: UTF-8, a header in every file, doubled quotes and no backslash escapes."""

from __future__ import annotations

import logging
import math
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    assert_true,
    coalesce,
    col,
    count,
    from_csv,
    lit,
    make_valid_utf8,
    when,
)

from trendspark.errors import MissingInputError
from trendspark.functions.times import parse_instant
from trendspark.functions.vectors import (
    element_name,
    split_element_name,
    infer_vector_width,
)
from trendspark.schemas import Schema, to_ddl, require_columns
from trendspark.session import checkpoint, ship_package
from trendspark.sources.csv_ranges import (
    read_header,
    iter_record_blocks,
    plan_record_spans,
)
from trendspark.sources.exports import export_files
from trendspark.sources.locations import Location

log = logging.getLogger(__name__)

# Most readers cannot split a file with quoted line breaks, so keep output files small enough for one task.
ROWS_PER_FILE = 2_000_000
# The default split size is the input size divided by the number of cores, clamped to these bounds.
MIN_RANGE_BYTES = 4 * 2**20
MAX_RANGE_BYTES = 64 * 2**20

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": ROWS_PER_FILE,
}
# Without a custom nullValue, Spark reads both quoted and unquoted empty fields as null.
# An explicit lineSep stops Spark from normalizing line breaks inside quoted fields.
_READ_BACK_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": uuid.uuid4().hex,
    "lineSep": "\n",
}
_NUMBER_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
}
_VECTOR_TYPE = re.compile(r"array<(?P<element>\w+)>")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def write_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` as CSV files directly under ``path``. A vector ``v`` expands to columns ``v_0``, ``v_1``, etc."""
    export_files(_expand_vector_columns(df), path, "csv", **_DIALECT, **_WRITE_OPTIONS)
    log.info("Wrote CSV files to %s", path)


def write_csv_if_not_empty(df: DataFrame, path: str) -> DataFrame | None:
    """Export ``df`` in a single pass and return the data read back from ``path``.

    Vector columns are not supported. If ``df`` is empty, return None and leave ``path`` unchanged.
    """

    def read_back(folder: str) -> DataFrame:
        reader = df.sparkSession.read.schema(df.schema).options(
            **_DIALECT, **_READ_BACK_OPTIONS
        )
        return reader.csv(_escape_glob(folder))

    if not export_files(
        df,
        path,
        "csv",
        lambda uri: not read_back(uri).isEmpty(),
        **_DIALECT,
        **_WRITE_OPTIONS,
    ):
        return None
    log.info("Wrote CSV files to %s", path)
    return read_back(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    optional: Collection[str] = (),
    range_bytes: int | None = None,
) -> DataFrame:
    """Read a CSV file or directory, matching columns to ``schema`` by name.

    Extra columns are ignored, and column order may differ between files. Array columns are assembled from their
    numbered columns, with the width inferred from the headers. An ``optional`` column missing from every file is
    omitted. Files larger than ``range_bytes`` are split across tasks, even if their fields contain line breaks. Each
    row is parsed once, using its own file's header. A malformed row fails the read.
    """
    files_df = checkpoint(_read_file_headers(spark, path, set(schema)))
    stats = (
        files_df.groupBy("names")
        .agg(F.min("path"), count("*"), F.sum("length"), F.max("length"))
        .collect()
    )
    if not stats:
        raise MissingInputError(f"Input {path} holds no CSV file")
    headers, sample_paths, file_counts, sizes, max_sizes = zip(*sorted(stats))
    fields = _fields_by_column(schema, optional, set().union(*headers))
    for header, sample_path in zip(headers, sample_paths):
        require_columns(
            header,
            (field for names in fields.values() for field in names),
            f"The header of {sample_path}",
        )

    cores = spark.sparkContext.defaultParallelism
    range_bytes = range_bytes or min(
        MAX_RANGE_BYTES, max(MIN_RANGE_BYTES, math.ceil(sum(sizes) / cores))
    )
    num_ranges = math.ceil(sum(sizes) / range_bytes)
    num_partitions = max(
        min(cores, max(sum(file_counts), num_ranges)),
        math.ceil(sum(sizes) / MAX_RANGE_BYTES),
    )
    spans_df = files_df.selectExpr("path", "first_row AS start", "bigint(NULL) AS stop")
    if max(max_sizes) > range_bytes:
        spans_df = checkpoint(plan_record_spans(files_df, range_bytes, num_partitions))
    parsed_as = {name: _parsed_type(schema[name]) for name in fields}
    parsed_df = spans_df.repartition(num_partitions).mapInArrow(
        partial(_parse_spans, fields, parsed_as), to_ddl(parsed_as)
    )
    return parsed_df.select(
        [
            _cast_parsed_column(col(f"`{name}`"), schema[name]).alias(name)
            for name in fields
        ]
    )


def _expand_vector_columns(df: DataFrame) -> DataFrame:
    validated_df, select_exprs = df, []
    for name, dtype in df.dtypes:
        if not _VECTOR_TYPE.fullmatch(dtype):
            select_exprs.append(f"`{name}`")
            continue
        (width,) = df.select(array_size(name)).dropna().first() or (1,)
        same_width = coalesce(array_size(name), lit(width)) == width
        validated_df = validated_df.filter(
            assert_true(same_width, f"The vectors in {name} differ in width").isNull()
        )
        select_exprs += [
            f"get(`{name}`, {index}) AS `{element_name(name, index)}`"
            for index in range(width)
        ]
    return validated_df.selectExpr(*select_exprs)


def _escape_glob(path: str) -> str:
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def _read_file_headers(spark: SparkSession, path: str, columns: set[str]) -> DataFrame:
    """List each file at ``path`` with its first data row's offset and the header ``names`` matching ``columns``."""
    if not Location(spark, path).exists():
        raise MissingInputError(f"Input {path} does not exist")

    def filter_header(header: list[str]) -> list[str]:
        return sorted(
            name
            for name in header
            if name in columns or split_element_name(name)[0] in columns
        )

    def add_header_info(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers, data_offsets = zip(*map(read_header, batch["path"].to_pylist()))
            names = pa.array(map(filter_header, headers), pa.list_(pa.string()))
            yield batch.append_column("names", names).append_column(
                "first_row", pa.array(data_offsets, pa.int64())
            )

    ship_package(spark)
    files_df = (
        spark.read.format("binaryFile")
        .load(_escape_glob(path))
        .select("path", "length")
    )
    output_schema = "path string, length long, names array<string>, first_row long"
    return files_df.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
        add_header_info, output_schema
    )


def _fields_by_column(
    schema: Schema, optional: Collection[str], header_names: set[str]
) -> dict[str, list[str]]:
    """Map each schema column to the CSV fields it is read from."""
    fields = {}
    for name, dtype in schema.items():
        width = max(1, infer_vector_width(header_names, name))
        field_names = (
            [element_name(name, index) for index in range(width)]
            if _VECTOR_TYPE.fullmatch(dtype)
            else [name]
        )
        if name not in optional or field_names[0] in header_names:
            fields[name] = field_names
    return fields


def _parsed_type(dtype: str) -> str:
    """Return the parser's output type: numbers are converted in Arrow, other types stay strings for Spark to cast."""
    if vector_match := _VECTOR_TYPE.fullmatch(dtype):
        return f"array<{_parsed_type(vector_match['element'])}>"
    return dtype if dtype in _NUMBER_TYPES else "string"


def _cast_parsed_column(column: Column, dtype: str) -> Column:
    if dtype == "string":
        return make_valid_utf8(column)
    if _parsed_type(dtype) != "string":
        return column.cast(dtype)
    non_empty = when(column != "", column)
    spark_parsed = from_csv(
        non_empty, f"value {dtype}", {"mode": "FAILFAST", "timeZone": "UTC"}
    )["value"]
    return (
        coalesce(parse_instant(column), spark_parsed)
        if dtype == "timestamp"
        else spark_parsed
    )


def _parse_spans(
    fields: Mapping[str, list[str]],
    parsed_as: Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    selected_fields = [field for names in fields.values() for field in names]
    parse_options = csv.ParseOptions(newlines_in_values=True)
    convert_options = csv.ConvertOptions(
        include_columns=selected_fields,
        column_types=dict.fromkeys(selected_fields, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
        check_utf8=False,
    )
    for span in (span for batch in batches for span in batch.to_pylist()):
        header, _ = read_header(span["path"])
        for block in iter_record_blocks(span["path"], span["start"], span["stop"]):
            read_options = csv.ReadOptions(
                column_names=header, block_size=len(block) + 2, use_threads=False
            )
            try:
                # Prepend a newline so Arrow does not mistake the start of the first field for a byte-order mark.
                table = csv.read_csv(
                    pa.py_buffer(b"\n" + block),
                    read_options,
                    parse_options,
                    convert_options,
                )
                columns = {
                    name: _convert_fields(table.select(names), parsed_as[name])
                    for name, names in fields.items()
                }
            except pa.ArrowInvalid as error:
                raise ValueError(
                    f"A row cannot be read in {span['path']}: {error}"
                ) from error
            yield pa.record_batch(columns)


def _convert_fields(fields: pa.Table, dtype: str) -> pa.Array:
    vector_match = _VECTOR_TYPE.fullmatch(dtype)
    values = pa.concat_arrays([column.combine_chunks() for column in fields.columns])
    if number_type := _NUMBER_TYPES.get(
        vector_match["element"] if vector_match else dtype
    ):
        values = pc.ascii_trim_whitespace(values)
        values = pc.if_else(
            pc.equal(values, ""), None, pc.ascii_ltrim(values, "+")
        ).cast(number_type)
    if not vector_match:
        return values
    num_rows, width = fields.shape
    row_major_values = values.take(
        np.arange(num_rows * width).reshape(width, num_rows).T.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, row_major_values
    )
