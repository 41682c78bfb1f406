"""Test that operators that shuffle blocks between tasks ignore the output of failed task attempts."""

import random

import pytest
from pyspark import TaskContext

from tests.llm.corpora import (
    blank_separated,
    documents,
    apply_random_edits,
    generate_text,
    to_sorted_tuples,
)
from tests.llm.test_jaccard import COLUMNS, brute_force_jaccard
from tests.llm.test_substrings import brute_force_substring_matches
from trendspark.llm import tasks
from trendspark.llm.jaccard import jaccard_join
from trendspark.llm.substrings import remove_repeated_passages


@pytest.fixture
def failing_once(spark, monkeypatch):
    """Make each stage's batch function fail on the first attempt of partition 0, after yielding its output."""
    yielding_batches = tasks._yielding_batches
    retries = spark.sparkContext.accumulator(0)

    def inject_failure(batch_fn, schema):
        def run(batches):
            yield from batch_fn(batches)
            task_context = TaskContext.get()
            if task_context.partitionId() == task_context.attemptNumber() == 0:
                raise ConnectionError("made up for the test")
            retries.add(task_context.attemptNumber())

        return yielding_batches(run, schema)

    monkeypatch.setattr(tasks, "_yielding_batches", inject_failure)
    yield
    assert retries.value


@pytest.fixture
def rows() -> list[tuple]:
    rng = random.Random(3)
    originals = [generate_text(rng, 80) for _ in range(8)]
    return [
        (doc_id, apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4)))
        for doc_id in range(60)
    ]


def test_jaccard_join_is_correct_after_task_retries(spark, failing_once, rows):
    assert to_sorted_tuples(
        jaccard_join(documents(spark, rows)).select(*COLUMNS)
    ) == brute_force_jaccard(rows)


def test_remove_repeated_passages_is_correct_after_task_retries(
    spark, failing_once, rows
):
    deduplicated_rows = remove_repeated_passages(documents(spark, rows)).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, blank_separated(row.text))
        for row in deduplicated_rows
    )
    assert to_sorted_tuples(actual) == brute_force_substring_matches(rows, 13)
