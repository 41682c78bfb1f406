"""Collocation mining: find phrases whose words co-occur far more often than expected by chance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
)

from trendspark.llm.prefix_free import count_frequent_phrases, build_chunk_dictionary
from trendspark.llm.ranking import get_top_k_per_group
from trendspark.operators.skew import look_up
from trendspark.session import checkpoint_columns, temporary_tables

SCORE_SCALE = 1000


@dataclass(frozen=True)
class CollocationSettings:
    """Settings for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times; the best ``top`` are kept per
    language. A candidate is dropped if a longer one contains it and accounts for at least ``contained_percent`` of its
    occurrences. ``chunk_words`` is the average chunk length of the prefix-free parse and does not affect the result.
    """

    max_words: int = 5
    min_count: int = 100
    contained_percent: int = 100
    top: int = 2000
    chunk_words: int = 32

    def __post_init__(self) -> None:
        if (
            min(
                self.max_words - 1,
                self.min_count,
                self.contained_percent,
                self.top,
                self.chunk_words,
            )
            < 1
        ):
            raise ValueError(f"Invalid settings: {self}")


def mine_collocations(
    docs: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return ``(lang, rank, phrase, a, l, r, n, score)`` for the top phrases per language in ``docs (text, lang)``.

    Texts are lower-cased (ASCII only) and tokenised on whitespace. Phrases never span a line break or any of
    ``.,;:!?``. ``a`` is the phrase count, including overlapping occurrences, and ``n`` is the language's word count. A
    split into two parts with counts ``l`` and ``r`` scores ``floor(1000 * a * n / (l * r))``, in exact arithmetic. The
    lowest-scoring split is used, with ties going to the earliest. Phrases are ranked by ``score`` descending, then
    ``a`` descending, then byte order.

    A null or missing ``lang`` defaults to ``und``. Null and empty texts have no words, and long texts are not
    truncated. Duplicate rows are counted separately. Other columns are ignored, and empty input gives an empty result.
    """
    with temporary_tables(docs.sparkSession) as materialise:
        dictionary = materialise(
            build_chunk_dictionary(docs, settings.max_words - 1, settings.chunk_words)
        )
        counts = materialise(
            count_frequent_phrases(dictionary, settings.max_words, settings.min_count)
        )
        word_totals = dictionary.groupBy("lang").agg(
            F.sum(col("owned") * col("frequency")).alias("n")
        )
        phrases = counts.filter(col("phrase").contains(" "))
        candidates = phrases.select(
            "lang",
            "phrase",
            col("count").alias("a"),
            split("phrase", " ").alias("words"),
        )
        scored = _find_weakest_splits(
            _drop_subsumed_phrases(candidates, settings),
            counts,
            materialise(word_totals),
        )
        ranked = get_top_k_per_group(
            scored, ["lang"], [desc("score"), desc("a"), "phrase"], settings.top
        )
        rank = col("rank").cast("long")
        return checkpoint_columns(
            ranked.select("lang", rank, "phrase", "a", "l", "r", "n", "score")
        )


def _slice_phrase(start: Column | int, length: Column | int) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _drop_subsumed_phrases(
    candidates: DataFrame, settings: CollocationSettings
) -> DataFrame:
    """Drop candidates for which one longer phrase accounts for at least ``contained_percent`` of the occurrences.

    A phrase is at least as frequent as any phrase containing it, so only one-word extensions need to be checked.
    """
    subphrase = explode(
        array(_slice_phrase(1, size("words") - 1), _slice_phrase(2, size("words") - 1))
    )
    subphrases = candidates.filter(size("words") > 2).select(
        "lang", subphrase.alias("phrase"), "a"
    )
    extension_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    not_subsumed = isnull("longer") | (
        100 * col("longer") < settings.contained_percent * col("a")
    )
    return (
        candidates.join(extension_counts, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _find_weakest_splits(
    candidates: DataFrame, counts: DataFrame, word_totals: DataFrame
) -> DataFrame:
    splits = look_up(candidates, word_totals, "lang").withColumn(
        "k", explode(sequence(lit(1), size("words") - 1))
    )
    for side, part in (
        ("l", _slice_phrase(1, col("k"))),
        ("r", _slice_phrase(col("k") + 1, size("words"))),
    ):
        splits = look_up(
            splits.withColumn("part", part),
            counts.toDF("lang", "part", side),
            ["lang", "part"],
        )
    a, left_count, right_count, n = (col(name).cast("decimal(19)") for name in "alrn")
    scored = splits.withColumn(
        "score", call_function("div", SCORE_SCALE * a * n, left_count * right_count)
    )
    min_splits = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(struct("score", "k", "l", "r")).alias("cut")
    )
    return min_splits.select("lang", "phrase", "a", "n", "cut.*")
