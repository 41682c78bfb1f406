import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.comparing import assert_same_rows, run_sql_query
from tests.llm.corpora import documents, make_edge_case_rows, to_sorted_tuples
from trendspark.llm import queries, queries_sql
from trendspark.llm.tokens import count_tokens

TABLES = ("documents", "labels", "benchmark", "embeddings")
SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.license_scan: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
    "base_labels:string,labels:string,score:double",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean,n_items:int,items:string,fewest_edits:int",
    queries.embedding_dedup: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.quality_scores: SCORES_SCHEMA,
    queries.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.packed_sequences: "doc_id:bigint,source:string,cluster:bigint,token_start:bigint,n_tokens:bigint,"
    "bin_id:bigint,bin_offset:bigint",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,rejected:boolean",
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.jaccard_classes: "doc_id:bigint,n_shingles:bigint,component_id:bigint,linked:boolean",
    queries.shard_assignment: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int",
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.phrase_collocations: "lang:string,rank:bigint,phrase:string,a:bigint,l:bigint,r:bigint,n:bigint,"
    "score:bigint",
    queries.benchmark_search: "item_id:bigint,rank:int,doc_id:bigint,score:bigint",
}


def make_data_dir_like(source: str, target, **rows: list[dict]) -> str:
    """Create a data directory with the table schemas of ``source``, containing only the given rows."""
    target.mkdir(exist_ok=True)
    for name in TABLES:
        table = pa.Table.from_pylist(
            rows.get(name, []), pq.read_schema(f"{source}/{name}.parquet")
        )
        pq.write_table(table, target / f"{name}.parquet")
    return str(target)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(
    spark, small_dir, tmp_path, query
):
    result_df = query(spark, make_data_dir_like(small_dir, tmp_path))
    assert (result_df.schema.simpleString(), result_df.collect()) == (
        f"struct<{EXPECTED_SCHEMAS[query]}>",
        [],
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_scan, queries_sql.LICENSE_PHRASES_SQL),
        (queries.substring_dedup, queries_sql.KEPT_WORDS_SQL),
        (queries.phrase_collocations, queries_sql.COLLOCATIONS_SQL),
        (queries.benchmark_search, queries_sql.TOP_DOCUMENTS_SQL),
    ],
    ids=["licenses", "substrings", "collocations", "search"],
)
def test_query_matches_reference_sql(spark, small_dir, tmp_path, query, sql):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    edge_case_texts = [
        None,
        "",
        " \n",
        "cc by nc CC_BY_NC under the mıt license",
        "\tApache license version 2 x ",
    ]
    edge_case_texts += ["Say it\tagain and again and again, say it again! " * 100]
    docs += [{"doc_id": -1 - i, "text": text} for i, text in enumerate(edge_case_texts)]
    benchmark_items = pq.read_table(f"{small_dir}/benchmark.parquet").to_pylist()
    data_dir = make_data_dir_like(
        small_dir, tmp_path, documents=docs, benchmark=benchmark_items
    )
    expected = run_sql_query(data_dir, sql)
    assert expected.num_rows
    assert_same_rows(query(spark, data_dir).select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("query", "folds", "held"),
    [
        (queries.quality_scores, 4, 2),
        (queries.language_predictions, 4, 2),
        (queries.toxicity_scores, 5, 0),
    ],
)
def test_held_out_documents_are_excluded_from_training(
    spark, small_dir, tmp_path, query, folds, held
):
    held_out_rows = {
        name: [
            row
            for row in pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
            if zlib.crc32(str(row["doc_id"]).encode()) % folds == held
        ]
        for name in ("documents", "labels")
    }
    scores_df = (
        query(spark, make_data_dir_like(small_dir, tmp_path, **held_out_rows))
        .select("held_out", "score")
        .distinct()
    )
    assert to_sorted_tuples(scores_df) in ([(True, 0.5)], [(True, 0.0)])


def test_edge_case_texts_are_sharded_and_packed_without_data_loss(
    spark, small_dir, tmp_path
):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    docs += [
        {"doc_id": -1 - i, "text": text}
        for i, (_, text) in enumerate(make_edge_case_rows(random.Random(3)))
    ]
    data_dir = make_data_dir_like(small_dir, tmp_path, documents=docs)
    texts = {doc["doc_id"]: doc["text"] or "" for doc in docs}
    shards = queries.shard_assignment(spark, data_dir).toPandas()
    assert dict(zip(shards.doc_id, shards["size"])) == {
        doc_id: len(text.encode()) + 16 for doc_id, text in texts.items()
    }
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in shards.groupby("shard").slot
    )

    chunks = (
        queries.packed_sequences(spark, data_dir).toPandas().sort_values("bin_offset")
    )
    token_counts_df = count_tokens(queries.read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_tokens + 1"
    )
    assert chunks.groupby("doc_id").n_tokens.sum().to_dict() == dict(
        token_counts_df.collect()
    )
    for _, bin_chunks in chunks.groupby("bin_id"):
        assert (
            bin_chunks.bin_offset.tolist() == [0, *bin_chunks.n_tokens.cumsum()][:-1]
            and bin_chunks.n_tokens.sum() <= 2048
        )
        assert (
            bin_chunks.source.dropna().is_unique
            and bin_chunks.cluster.dropna().is_unique
        )
