import csv
import gzip
import io
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.awkward import TITLES
from tests.building import make_timestamp, make_df, collect_sorted_tuples
from tests.comparing import assert_same_rows
from trendspark.errors import MissingColumnError, MissingInputError
from trendspark.sources.csv_files import read_csv, write_csv
from trendspark.sources.csv_ranges import QuoteIndex, iter_record_blocks


def test_special_characters_round_trip(spark, tmp_path):
    special_strings = [
        "".join(chars)
        for length in range(4)
        for chars in product('a ",\\\r\n\0#', repeat=length)
    ]
    schema = {"first": "string", "n": "int", "time": "timestamp", "last": "string"}
    df = make_df(
        spark,
        schema,
        [
            (text, n, make_timestamp(1, 0, n), text)
            for n, text in enumerate([*special_strings, *TITLES])
        ],
    )
    write_csv(df, str(tmp_path / "with space"))
    assert_same_rows(read_csv(spark, str(tmp_path / "with space"), schema), df)


def csv_rows(content):
    return [row for row in csv.reader(io.StringIO(content.decode(), newline="")) if row]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.text('a,"\r\n', max_size=30).map(str.encode))
def test_record_boundaries_match_sequential_parser(content):
    records = [
        content[start:end]
        for start, end in pairwise(
            [0, *QuoteIndex.of(content).record_ends(), len(content)]
        )
    ]
    assert [csv_rows(record) for record in records if record.strip(b"\r\n")] == [
        [row] for row in csv_rows(content)
    ]
    assert (
        QuoteIndex.of(b'"\n' + content).record_ends() - 2
    ).tolist() == QuoteIndex.of(content).record_ends(True).tolist()


@pytest.mark.parametrize("range_bytes", [7, 1000])
def test_reads_multiline_csv_across_partitions(spark, tmp_path, range_bytes):
    special_strings = [
        "".join(chars)
        for length in range(5)
        for chars in product('a",\r\n', repeat=length)
    ]
    titles = [*special_strings, *TITLES, 'looks,1\n"like",2\nrows,3\n' * 200]
    lines = [
        '"{}",{}\r\n'.format(title.replace('"', '""'), n)
        for n, title in enumerate(titles)
        if title is not None
    ]
    lines.insert(300, '5" nail,-1\n\ufeffmark,-2\n')
    (tmp_path / "one.csv").write_bytes(
        "".join(['\ufeff"ti\ntle",n\r\n', *lines]).encode()
    )
    df = read_csv(
        spark, str(tmp_path), {"ti\ntle": "string", "n": "int"}, range_bytes=range_bytes
    )
    expected = [(title, n) for n, title in enumerate(titles) if title is not None]
    assert collect_sorted_tuples(df) == sorted(
        [*expected, ('5" nail', -1), ("\ufeffmark", -2)], key=repr
    )
    assert df.select(spark_partition_id()).distinct().count() == 4
    blocks = list(iter_record_blocks(str(tmp_path / "one.csv"), 3, None, range_bytes))
    assert len(blocks) > 5 and sum(map(csv_rows, blocks), []) == csv_rows(
        (tmp_path / "one.csv").read_bytes()[3:]
    )


def test_reads_gzip_files_and_alternate_value_formats(spark, tmp_path):
    content = (
        b'id,n,big,time\na\xff, +7 ,9007199254740993.0,2025-02-01 06:00\n"b","","",""\n'
    )
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(content))
    schema = {"id": "string", "n": "int", "big": "decimal(19,0)", "time": "timestamp"}
    df = read_csv(spark, str(tmp_path), schema, range_bytes=5)
    assert collect_sorted_tuples(df) == [
        ("a\ufffd", 7, 2**53 + 1, make_timestamp(1, 6)),
        ("b", None, None, None),
    ]


@pytest.mark.parametrize("row", ["x,soon", "x", "x,,", '"x,2025-02-01\ny,'])
def test_invalid_timestamp_or_field_count_raises(spark, tmp_path, row):
    (tmp_path / "a.csv").write_text(f"id,time\n{row}\n")
    with pytest.raises(Exception, match="cannot be read|MALFORMED"):
        read_csv(spark, str(tmp_path), {"id": "string", "time": "timestamp"}).collect()


def test_reads_files_with_mixed_column_order_line_endings_and_bom(spark, tmp_path):
    (tmp_path / "a [1].csv").write_bytes(
        '\ufeff"id",time,note\r\n007,2025-02-01 06:00:00,"x\r\ny"\r\n'.encode()
    )
    (tmp_path / "b.csv").write_bytes(
        b'note,extra,time,id\n"",1,2025-02-01T09:00:00.000001+03:00,8\n,2,,9'
    )
    (tmp_path / "c.csv").write_bytes(b"id,time,note")
    df = read_csv(
        spark, str(tmp_path), {"id": "string", "time": "timestamp", "note": "string"}
    )
    assert collect_sorted_tuples(df) == [
        ("007", make_timestamp(1, 6), "x\r\ny"),
        ("8", make_timestamp(1, 6, 1), ""),
        ("9", None, None),
    ]


def test_malformed_row_raises_with_mixed_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,n\nx,1\n")
    (tmp_path / "b.csv").write_text("n,id\nmany,y\n")
    with pytest.raises(Exception, match="cannot be read in .*b.csv"):
        read_csv(spark, str(tmp_path), {"id": "string", "n": "int"}).collect()


def test_vectors_are_assembled_in_numeric_suffix_order(spark, tmp_path):
    suffixes = sorted(range(12), key=str)
    header = ",".join(f"v_{suffix}" for suffix in suffixes)
    (tmp_path / "wide.csv").write_text(
        f"{header},v_x,video_id\n{','.join(map(str, suffixes))},no,a\n"
    )
    schema = {"video_id": "string", "v": "array<float>"}
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "wide.csv"), schema)
    ) == [("a", list(range(12)))]


@pytest.mark.parametrize(
    ("header", "missing"),
    [("v_0,v_1", "video_id"), ("video_id,other", "v_0"), ("video_id,v_0", "v_1")],
)
def test_missing_column_in_any_file_raises(spark, tmp_path, header, missing):
    (tmp_path / "good.csv").write_text("video_id,v_0,v_1\na,1,2\n")
    (tmp_path / "bad.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(MissingColumnError, match=f"bad.csv.*{missing}"):
        read_csv(spark, str(tmp_path), {"video_id": "string", "v": "array<float>"})


def test_missing_input_raises(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(MissingInputError):
            read_csv(spark, str(path), {"id": "string"})


def test_write_rejects_mismatched_vector_dimensions(spark, output):
    with pytest.raises(Exception, match="differ in width"):
        write_csv(make_df(spark, "v array<float>", [([1],), ([1, 2],)]), output)
