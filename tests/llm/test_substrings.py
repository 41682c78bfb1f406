import random

import pytest

from tests.llm.corpora import (
    blank_separated,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from trendspark.llm import substrings
from trendspark.llm.balancing import SkewSettings
from trendspark.llm.substrings import remove_repeated_passages


def brute_force_substring_matches(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [(doc_id, blank_separated(text)) for doc_id, text in rows]
    first_doc_by_ngram, result = {}, []
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(0 if doc_id is None else len(words) - window + 1)
        duplicate_starts = [
            pos
            for pos in starts
            if first_doc_by_ngram[tuple(words[pos : pos + window])] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
            )
        )
    return to_sorted_tuples(result)


@pytest.mark.parametrize(
    ("window", "balancing"),
    [(13, SkewSettings()), (13, SkewSettings(1, 3)), (2, SkewSettings())],
)
def test_passage_removal_matches_brute_force(spark, small_batches, window, balancing):
    rng = random.Random(5)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 9)
    texts = [
        f"{generate_text(rng, rng.randint(0, 20))}\n{apply_random_edits(rng, passage, rng.randint(0, 3))}"
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(rng, 15)} {line} {rng.choice(['a b c d', 'a b c e'])} {generate_text(rng, 5)}"
        for _ in range(60)
    ]
    texts += [" ".join(passage.split()[:word_count]) for word_count in (12, 13, 14)]
    texts += [
        passage.upper(),
        passage.replace(" ", "\t "),
        "la " * 500,
        "la " * 13,
        " ".join([generate_text(rng, 20)] * 3),
    ]
    rows = [*zip(rng.sample(range(5000), len(texts)), texts), *make_edge_case_rows(rng)]
    rows.append((9006, rows[-1][1][-3000:]))

    deduplicated_rows = remove_repeated_passages(
        documents(spark, rows), window, balancing
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, blank_separated(row.text))
        for row in deduplicated_rows
    )
    assert to_sorted_tuples(actual) == brute_force_substring_matches(rows, window)
    assert all(
        sum(span.end - span.start for span in row.removed) == row.n_removed
        for row in deduplicated_rows
    )
    assert all(
        (row.doc_id, row.text) in rows for row in deduplicated_rows if not row.n_removed
    )
    assert all(row.key == row.spans == "mine" for row in deduplicated_rows)


def test_large_bucket_count_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "bucket_count", lambda *_: 50_000_000)
    rng = random.Random(6)
    passage = generate_text(rng, 90)
    rows = [
        (doc_id, apply_random_edits(rng, passage, rng.randint(0, 4)))
        for doc_id in range(30)
    ] + [(30, None), (31, "short")]
    deduplicated_rows = remove_repeated_passages(documents(spark, rows)).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, blank_separated(row.text))
        for row in deduplicated_rows
    )
    assert to_sorted_tuples(actual) == brute_force_substring_matches(rows, 13)


def test_preserves_whitespace_around_removed_span(spark):
    deduplicated_df = remove_repeated_passages(
        documents(spark, [(1, "b c d"), (2, " a\n\nb  c d\te  f\n")]), window=3
    )
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text", "removed")) == [
        (1, "b c d", []),
        (2, " a\n\ne  f\n", [(1, 4)]),
    ]
