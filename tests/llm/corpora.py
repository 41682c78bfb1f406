"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ru", "ne", "ta", "so", "vi"],
    "bb": ["sch", "ung", "ber", "eit", "ach", "pfo", "zu", "gä"],
    "cc": ["ño", "dé", "qui", "ux", "oy", "jé", "wh", "ça"],
}
# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key spans size twin node root rank draw count range record position group cluster document rest described place "
    "n_words n_removed n_tokens n_links component_id licenses leaks quality toxicity lang_pred shard slot"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to ``text``."""
    words = text.split()
    for index in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[index : index + 1] = rng.choice(
            [[generate_text(rng, 1)], [], [generate_text(rng, 1), words[index]]]
        )
    return " ".join(words)


def make_edge_case_rows(rng: random.Random) -> list[tuple]:
    """Build rows covering nulls, blanks, duplicate rows and IDs, extreme IDs, a huge word and a very long text."""
    duplicate_text = generate_text(rng, 30)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, duplicate_text),
        (9003, duplicate_text),
        (9003, generate_text(rng, 30)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), "Ünï cödé \x00 😀 ÀB"),
        (2**63 - 1, "ünï cödé \x00 😀 Àb"),
        (9004, "x" * 50_000),
        (9005, generate_text(rng, 200_000)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with those the operators use."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        }
    )


def blank_separated(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def classes(ids: list[int | None], is_linked) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum ID in its connected component, by comparing all pairs."""
    neighbours = [
        [other for other in range(len(ids)) if other != node and is_linked(node, other)]
        for node in range(len(ids))
    ]
    result = []
    for node in range(len(ids)):
        visited, stack = {node}, [node]
        while stack:
            unvisited = set(neighbours[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        result.append(
            (
                len(neighbours[node]),
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
        )
    return result
