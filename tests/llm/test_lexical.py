import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    alphanumeric,
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from trendspark.llm import lexical
from trendspark.llm.lexical import SearchSettings, rank_documents


def items(spark, rows, id_type="long"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"item_id {id_type}, text string")
    )


def brute_force_lexical_search(docs, query_rows, settings=SearchSettings()):
    doc_term_freqs = [
        (doc_id, Counter(terms))
        for doc_id, text in docs
        if (terms := alphanumeric(text))
    ]
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    query_term_freqs = defaultdict(Counter)
    result = []
    length_percent = settings.length_percent
    for item_id, text in set(query_rows):
        query_term_freqs[item_id].update(alphanumeric(text))

    def compute_bm25(term, tf):
        length_norm = (
            100
            - length_percent
            + length_percent * tf.total() * len(doc_term_freqs) // total_terms
        )
        idf = math.floor(
            1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (
            10**9
            * tf[term]
            // (1000 * tf[term] + settings.saturation_tenths * length_norm)
        )

    for item_id, terms in query_term_freqs.items():
        scores = [
            (
                -sum(
                    terms[term] * compute_bm25(term, tf) for term in terms if term in tf
                ),
                doc_id,
            )
            for doc_id, tf in doc_term_freqs
        ]
        top_hits = sorted(
            entry for entry in scores if entry[0] and entry[1] is not None
        )[: settings.top]
        result += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_hits, 1)
        ]
    return to_sorted_tuples(result)


@pytest.mark.parametrize(
    "settings",
    [SearchSettings(), SearchSettings(3, 20, 100, 2, 7, 5)],
    ids=["usual", "tiny"],
)
def test_ranking_matches_brute_force(spark, settings):
    rng = random.Random(8)
    duplicate_text = generate_text(rng, 20)
    docs = [(n, generate_text(rng, rng.randrange(200))) for n in range(150)] + [
        (900 - n, duplicate_text) for n in range(120)
    ]
    docs += make_edge_case_rows(rng)
    query_rows = [(n, generate_text(rng, 12)) for n in range(12)] + [
        (20, duplicate_text.upper())
    ] * 2
    query_rows += [
        (21, None),
        (22, ""),
        (23, "unknown_words"),
        (None, "CÖdé,cödé-Àb 😀"),
        (0, duplicate_text),
        (24, "x" * 50_000),
    ]
    result_df = rank_documents(
        documents(spark, docs), items(spark, query_rows), settings
    )
    assert to_sorted_tuples(result_df) == brute_force_lexical_search(
        docs, query_rows, settings
    )


def test_scores_beyond_double_precision_are_exact(spark, small_batches):
    docs = [(0, "rare " * 7 + "odd " * 5), *((n, "common") for n in range(1, 2000))]
    query_rows = [
        ("long", "rare " * 1_999_999 + "odd " * 777_777),
        ("weightless", "common"),
    ]
    expected = brute_force_lexical_search(docs, query_rows)
    assert [row[:3] for row in expected] == [("long", 1, 0)] and expected[0][3] > 2**53
    assert (
        to_sorted_tuples(
            rank_documents(documents(spark, docs), items(spark, query_rows, "string"))
        )
        == expected
    )


def test_tile_scores_are_exact_for_large_weights():
    rng = np.random.default_rng(9)
    texts = [generate_text(random.Random(n), 900).encode() for n in range(4)]
    tile = lexical._DocumentTile.of(
        np.arange(4), texts, lexical._CorpusStats(4, 3600), SearchSettings()
    )
    terms = np.arange(len(tile.postings.terms))
    weights = rng.integers(2**33, size=(3, len(terms)))
    assert (
        tile.scores(weights, terms, 512)
        == weights @ tile._impacts(terms).astype(np.int64)
    ).all()


@pytest.mark.parametrize(
    ("docs", "asked"),
    [([(1, "word")], []), ([], [(1, "word")]), ([(1, "?")], [(1, "word")])],
)
def test_returns_no_rows_without_queries_or_document_terms(spark, docs, asked):
    assert rank_documents(documents(spark, docs), items(spark, asked)).collect() == []


@pytest.mark.parametrize(("room", "most_reported"), [(40, 400), (39, 8 * 5 * 60)])
def test_top_score_tracker_emits_top_k_with_bounded_extra_candidates(
    room, most_reported
):
    scores = np.random.default_rng(3).integers(1000, size=(8, 3000))
    tracker = lexical._TopScoreTracker(5, room)
    # The smallest IDs are processed last, so they must win ties against the current top-k.
    tile_masks = [
        tracker.contenders(0, tile) for tile in reversed(np.split(scores, 60, axis=1))
    ]
    candidate_mask = np.hstack(tile_masks[::-1])
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert (
        np.take_along_axis(candidate_mask, top_indices, axis=1).all()
        and candidate_mask.sum() <= most_reported
    )
