import random
import re
from collections import Counter
from dataclasses import replace
from functools import partial

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from trendspark.llm import collocations, counting
from trendspark.llm.collocations import CollocationSettings, mine_collocations
from trendspark.llm.counting import BloomFilter
from trendspark.llm.prefix_free import count_frequent_phrases, build_chunk_dictionary
from trendspark.session import checkpoint_columns

SMALL_SETTINGS = CollocationSettings(min_count=3, top=10_000, chunk_words=3)


def count_all_ngrams(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercase_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                ngrams = zip(*(words[offset:] for offset in range(size)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def brute_force_collocations(rows, settings):
    counts = count_all_ngrams(rows, settings.max_words)
    result = []
    for lang in {lang for lang, _ in counts}:
        freq = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = [
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= settings.min_count
        ]
        subphrase_pairs = (
            (p, p[i:j])
            for p in candidates
            for j in range(len(p) + 1)
            for i in range(j)
            if j - i < len(p)
        )
        subsumed = {
            subphrase
            for phrase, subphrase in subphrase_pairs
            if 100 * freq[phrase] >= settings.contained_percent * freq[subphrase]
        }
        scored = []
        for p in set(candidates) - subsumed:
            score, k = min(
                (1000 * freq[p] * total_words // (freq[p[:k]] * freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (" ".join(p), freq[p], freq[p[:k]], freq[p[k:]], total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[: settings.top], 1)
        ]
    return to_sorted_tuples(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["a", "A", "bb", "É", "é", "😀", "￮", "c\x00", "a-b"]
    separators = [" "] * 25 + [*".,;:!?\n\x0b\x0c\r\t", " . "]
    random_texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(90))
        )
        for _ in range(60)
    ]
    passage = generate_text(rng, 40)
    texts = [
        *random_texts,
        *random_texts[:5] * 3,
        "la " * 300,
        ".?!",
        *(f"{generate_text(rng, n)} {passage}" for n in range(20)),
    ]
    return [
        (doc_id, text, rng.choice(["aa", "", "und", None]))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SMALL_SETTINGS,
        replace(SMALL_SETTINGS, chunk_words=1, max_words=3, contained_percent=40),
        replace(SMALL_SETTINGS, max_words=2, top=7),
    ],
)
def test_collocations_match_brute_force(spark, small_batches, rows, settings):
    assert to_sorted_tuples(
        mine_collocations(documents(spark, rows), settings)
    ) == brute_force_collocations(rows, settings)


def test_handles_edge_case_rows_without_lang_column(spark):
    rows = [(*row, None) for row in make_edge_case_rows(random.Random(6))]
    settings = CollocationSettings(min_count=2)
    result_df = mine_collocations(documents(spark, rows).drop("lang"), settings)
    assert to_sorted_tuples(result_df) == brute_force_collocations(rows, settings)


@pytest.mark.parametrize(
    "texts",
    [[None, "", "?!"], ["one"], ["no pair of these words is frequent", "a. " * 200]],
)
def test_returns_no_rows_without_frequent_phrases(spark, texts):
    assert mine_collocations(documents(spark, list(enumerate(texts)))).collect() == []


def test_partial_sums_preserve_totals_when_flushed_early(monkeypatch):
    monkeypatch.setattr(counting, "HELD_ROWS", 20)
    rng, totals = random.Random(8), Counter()
    batches = [[b"%d" % rng.randrange(60) for _ in range(15)] for _ in range(40)]
    partial_sums = list(
        counting.partial_sum_by_key(
            pa.table({"key": keys, "count": [1] * len(keys)}) for keys in batches
        )
    )
    for sums in partial_sums:
        totals.update(dict(zip(sums["key"].to_pylist(), sums["count"].to_pylist())))
    assert len(partial_sums) > 1 and totals == Counter(sum(batches, []))


def test_saturated_bloom_filters_do_not_affect_counts(spark, rows, monkeypatch):
    monkeypatch.setattr(BloomFilter, "of", partial(BloomFilter.of, max_words=1))
    result_df = count_frequent_phrases(
        checkpoint_columns(build_chunk_dictionary(documents(spark, rows), 4, 8)), 5, 4
    )
    expected = [
        (lang, " ".join(phrase), count)
        for (lang, phrase), count in count_all_ngrams(rows, 5).items()
        if count >= 4
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_chunk_dictionary_deduplicates_shared_passage_at_any_offset(spark):
    rng = random.Random(7)
    passage = generate_text(rng, 2000)
    rows = [
        (n, f"{generate_text(rng, n % 7)} {passage} {generate_text(rng, 3)}", "aa")
        for n in range(100)
    ]
    dictionary = build_chunk_dictionary(documents(spark, rows), 4, 16).collect()
    assert sum(row.owned * row.frequency for row in dictionary) == sum(
        len(text.split()) for _, text, _ in rows
    )
    assert sum(len(row.chunk) for row in dictionary) < 5 * len(passage)


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**14 - 1
    left_count = 10**14
    right_count = 10**15
    total_words = 10**16
    counts_df = spark.createDataFrame(
        [("aa", "x", left_count), ("aa", "y", right_count)],
        "lang string, phrase string, count long",
    )
    candidate_df = spark.sql(
        f"SELECT 'aa' AS lang, 'x y' AS phrase, {phrase_count} AS a, array('x', 'y') AS words"
    )
    totals_df = spark.sql(f"SELECT 'aa' AS lang, {total_words + 100} AS n")
    (actual,) = collocations._find_weakest_splits(
        candidate_df, counts_df, totals_df
    ).collect()
    assert (
        actual.score
        == 1000 * phrase_count * (total_words + 100) // (left_count * right_count)
        == 9999
    )
