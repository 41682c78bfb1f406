import base64
import os
import random
from collections import defaultdict
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)
from trendspark.errors import MissingInputError
from trendspark.llm.packing import assign_best_fit_bins, pack_best_fit, pack_documents
from trendspark.llm.tokens import DEFAULT_VOCABULARY, SPLIT_PATTERN, TokenCounter


@pytest.fixture(scope="module")
def rank_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes()


@pytest.fixture(scope="module")
def counter(rank_file) -> TokenCounter:
    return TokenCounter(rank_file)


@pytest.fixture(scope="module")
def encode(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@given(st.lists(st.text("ab's1.,é😀   \n ", max_size=40), max_size=5))
@settings(deadline=None, max_examples=300)
def test_token_counts_match_full_text_encoding(counter, encode, texts):
    assert counter.count([text.encode() for text in texts]).tolist() == [
        len(encode(text)) for text in texts
    ]


@given(
    st.lists(
        st.tuples(
            st.integers(1, 20),
            st.sampled_from([0, 1, 2, 4]),
            st.sampled_from([0, 1, 2]),
        ),
        min_size=1,
    )
)
@settings(deadline=None)
def test_assigns_each_chunk_to_best_fitting_compatible_bin(chunks):
    bins = defaultdict(list)
    for (size, source, cluster), assignment in zip(
        chunks, assign_best_fit_bins(*map(list, zip(*chunks)), capacity=20)
    ):
        loads = {
            bin_id: sum(chunk[0] for chunk in bin_chunks)
            for bin_id, bin_chunks in bins.items()
            if not any(
                source & other_source or cluster & other_cluster
                for _, other_source, other_cluster in bin_chunks
            )
        }
        candidate_bins = [
            (bin_id, load) for bin_id, load in loads.items() if load + size <= 20
        ]
        assert assignment == max(
            candidate_bins, key=lambda entry: entry[1], default=(len(bins), 0)
        )
        bins[assignment[0]].append((size, source, cluster))


def test_packing_fills_bins_without_conflicts_or_token_loss(spark):
    rng = random.Random(6)
    rows = [
        (n, rng.randint(1, 260), rng.choice(["hot"] * 5 + list("abcdefghijkl")), n // 3)
        for n in range(1500)
    ]
    rows += [(None, 30, None, None)] * 200 + [
        (2000, None, "a", 1),
        (2001, -4, None, 2),
        (2002, 200, "a", None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            rows, "doc_id long, n_tokens int, source string, cluster long"
        )
    )
    packed = pack_best_fit(docs_df, capacity=100, pieces_per_group=1000).collect()
    assert to_sorted_tuples(packed) == to_sorted_tuples(
        pack_best_fit(docs_df.repartition(7), capacity=100, pieces_per_group=1000)
    )

    lengths = [(row[0], max(row[1] or 0, 0)) for row in rows]
    expected_chunks = [
        (doc_id, start, min(100, total - start))
        for doc_id, total in lengths
        for start in range(0, max(total, 1), 100)
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.token_start, row.n_tokens) for row in packed
    ) == to_sorted_tuples(expected_chunks)
    bins = defaultdict(list)
    for row in sorted(packed, key=lambda row: (row.bin_offset, row.n_tokens)):
        bin_chunks = bins[row.bin_id]
        assert (
            row.bin_offset
            == sum(other.n_tokens for other in bin_chunks)
            <= 100 - row.n_tokens
        )
        assert all(
            row[column] is None or row[column] != other[column]
            for other in bin_chunks
            for column in ("source", "cluster")
        )
        bin_chunks.append(row)
    assert sum(total for _, total in lengths) / (100 * len(bins)) > 0.97


def test_edge_case_documents_are_packed_with_eos_token(spark, encode):
    rows = make_edge_case_rows(random.Random(1))
    expected = defaultdict(int)
    for doc_id, text in rows:
        expected[doc_id] += len(encode(text or "")) + 1
    assert (
        dict(
            pack_documents(documents(spark, rows))
            .groupBy("doc_id")
            .sum("n_tokens")
            .collect()
        )
        == expected
    )
    with pytest.raises(MissingInputError):
        pack_documents(documents(spark, []), vocabulary_file="absent.tiktoken")
