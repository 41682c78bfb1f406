import random
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import to_sorted_tuples, with_conflicting_columns
from trendspark.llm import queries, sharding
from trendspark.llm.sharding import assign_shards, write_shards


def shard_by_global_sort(
    sorted_rows: list[tuple], sizes: list[int], n_shards: int
) -> list[tuple]:
    total_size = sum(sizes)
    offset = 0
    slots = Counter()
    assignments = []
    for row, size in zip(sorted_rows, sizes):
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        assignments.append((*row, shard, slots[shard]))
        slots[shard] += 1
        offset += size
    return to_sorted_tuples(assignments)


@pytest.mark.parametrize(
    ("shards", "rows_per_range"), [(7, 10**6), (1, 100), (6000, 10**6)]
)
def test_assign_shards_matches_global_sort(spark, monkeypatch, shards, rows_per_range):
    monkeypatch.setattr(sharding, "SPLITTERS_PER_BORDER", 2)
    rng = random.Random(10)
    rows = [
        (key, int(rng.paretovariate(1.2) * 50))
        for key in rng.sample(range(-(10**12), 10**12), 3000)
    ]
    rows += [(256, 90)] * 1500 + [
        (None, 5),
        (-(2**63), None),
        (2**63 - 1, 0),
        (0, 200_000),
    ]
    records_df = with_conflicting_columns(
        spark.createDataFrame(rows, "id long, bytes int")
    )
    assigned_df = assign_shards(
        records_df, shards, col("bytes"), [col("id")], rows_per_range
    )
    assert assigned_df.columns == records_df.columns
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    expected = shard_by_global_sort(
        sorted_rows, [size or 1 for _, size in sorted_rows], shards
    )
    assert (
        to_sorted_tuples(assigned_df.select("id", "bytes", "shard", "slot")) == expected
    )


def test_small_shard_is_written_as_one_sorted_file(spark, output):
    write_shards(
        assign_shards(spark.range(90).repartition(3), 3, lit(1), [-col("id")]), output
    )
    files = sorted(Path(output).glob("shard=*/*.parquet"))
    assert [pq.read_table(file)["id"].to_pylist() for file in files] == [
        [*range(n, n - 30, -1)] for n in (89, 59, 29)
    ]


def test_shard_written_by_multiple_tasks_preserves_order(spark, output):
    write_shards(
        assign_shards(spark.range(900).repartition(3), 1, lit(1), [-col("id")]),
        output,
        tasks=6,
    )
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist()
        for file in sorted(Path(output).glob("shard=0/*.parquet"))
    ]
    assert sum(ids_per_file, []) == [*range(899, -1, -1)]
    assert len(ids_per_file) == 6 and max(map(len, ids_per_file)) < 300


def test_shard_assignment_query_balances_shards_by_byte_size(spark, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    sorted_rows = sorted(
        (
            zlib.crc32(doc["text"].encode()),
            doc["doc_id"],
            len(doc["text"].encode()) + 16,
        )
        for doc in docs
    )
    result_df = queries.shard_assignment(spark, medium_dir).select(
        "text_crc32", "doc_id", "size", "shard", "slot"
    )
    assert to_sorted_tuples(result_df) == shard_by_global_sort(
        sorted_rows, [row[2] for row in sorted_rows], 40
    )
