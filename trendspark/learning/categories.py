"""Imputation and one-hot encoding of categorical columns using a vocabulary fitted on the training data.

A :class:`VocabularyTable` is distributed across the executors and supports any cardinality. A :class:`Vocabulary` is
the small in-memory form that is serialized with a model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from trendspark.errors import NotTrainableError
from trendspark.functions.literals import nested_literal
from trendspark.operators.skew import Slices, look_up
from trendspark.operators.statistics import category_counts, most_frequent_category
from trendspark.session import checkpoint_columns

# Each vocabulary entry stored in a model widens its dense feature vectors, which reach 2 MB each at this limit.
MAX_MODEL_ENTRIES = 250_000


@dataclass(frozen=True)
class VocabularyTable:
    """Per-column vocabularies in a checkpointed ``entries`` DataFrame: ``feature``, ``category`` and ``number``.

    ``number`` is the zero-based category index in code point order. Index 0 has no indicator, so it and unseen values
    encode as all zeros. Only each column's cardinality and default are collected to the driver.
    """

    entries: DataFrame
    sizes: Mapping[str, int]
    defaults: Mapping[str, str | None]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], slice_rows: int | None = None
    ) -> VocabularyTable:
        """Index each column's categories in parallel. The default is the mode, with ties going to the first value."""
        counts_df = checkpoint_columns(category_counts(train_df, columns).dropna())
        stats = {
            row[0]: row
            for row in counts_df.groupBy("feature")
            .agg(F.count("*"), most_frequent_category())
            .collect()
        }
        _, sizes, defaults = zip(
            *(stats.get(name, (name, 0, None)) for name in columns)
        )
        slices = Slices.plan(counts_df, "feature", ["category"], slice_rows)
        indexed_df = slices.running_totals(slices.tag(counts_df), {"place": lit(1)})
        entries_df = checkpoint_columns(
            indexed_df.selectExpr("feature", "category", "int(place - 1) AS number")
        )
        return cls(entries_df, dict(zip(columns, sizes)), dict(zip(columns, defaults)))

    @property
    def width(self) -> int:
        """The total number of one-hot indicators across all columns."""
        return sum(self._widths.values())

    @property
    def input_names(self) -> DataFrame:
        """The vector index (``slot``) and ``feature`` name of every indicator."""
        vector_index = (
            nested_literal(self._offsets, "map<string,int>")[col("feature")]
            + col("number")
            - 1
        )
        name = _indicator_name(col("feature"), col("category"))
        return self.entries.filter("number > 0").select(
            vector_index.alias("slot"), name.alias("feature")
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Cast each column to string, impute nulls and add its ``<column>_number`` index (null for unseen values).

        The column expressions returned by the other methods must be evaluated against this output.
        """
        columns = df.columns
        for name, default in self.defaults.items():
            lookup_df = (
                self.entries.filter(col("feature") == name)
                .select("category", "number")
                .toDF(name, f"{name}_number")
            )
            df = look_up(
                df.withColumn(name, coalesce(col(name).cast("string"), lit(default))),
                lookup_df,
                name,
            )
        return df.select(*columns, *map(_category_index_column, self.sizes))

    def known(self, column: str) -> Column:
        return _category_index_column(column).isNotNull()

    def indicators(self, column: str) -> Column:
        """Return a column's one-hot encoding as a dense array of 0s and 1s."""
        index = _category_index_column(column)
        width = self._widths[column]
        zero = lit(0)
        one_hot = concat(
            array_repeat(zero, index - 1),
            array(lit(1)),
            array_repeat(zero, width - index),
        )
        return when(index > 0, one_hot).otherwise(array_repeat(zero, width))

    @property
    def active_names(self) -> Column:
        """The names of the indicators that are set to 1."""
        names = (
            when(
                _category_index_column(name) > 0, _indicator_name(lit(name), col(name))
            )
            for name in self.sizes
        )
        return array_compact(array(*names))

    @property
    def sparse_indicators(self) -> Column:
        """All indicators as a sparse MLlib vector, whose memory use is independent of cardinality."""
        nullable_indices = (
            when(
                _category_index_column(name) > 0,
                offset + _category_index_column(name) - 1,
            )
            for name, offset in self._offsets.items()
        )
        indices = array_compact(array(*nullable_indices))
        ones = array_repeat(lit(1.0), F.size(indices))
        fields = {
            "type": lit(0),
            "size": lit(self.width),
            "indices": indices,
            "values": ones,
        }
        vector = struct(*(field.alias(name) for name, field in fields.items())).alias(
            "vector"
        )
        # Spark SQL cannot cast to a vector, but it can parse one from JSON.
        return from_json(
            to_json(struct(vector)), StructType().add("vector", VectorUDT())
        )["vector"]

    @property
    def _widths(self) -> dict[str, int]:
        return {name: max(size - 1, 0) for name, size in self.sizes.items()}

    @property
    def _offsets(self) -> dict[str, int]:
        return dict(zip(self.sizes, accumulate(self._widths.values(), initial=0)))


def _category_index_column(column: str) -> Column:
    return col(f"{column}_number")


def _indicator_name(column: Column, category: Column) -> Column:
    return concat(lit("cat__"), column, lit("_"), category)


@dataclass(frozen=True)
class Vocabulary:
    """The known values of one categorical column, and the ``default`` used to impute nulls."""

    column: str
    entries: tuple[str, ...]
    default: str | None = None

    @property
    def filled(self) -> Column:
        return coalesce(col(self.column).cast("string"), lit(self.default))

    @property
    def indicators(self) -> Column:
        """The one-hot encoding with the first category dropped, so it and unseen values encode as all zeros."""
        entries = nested_literal(self.entries[1:], "array<string>")
        return transform(
            entries, lambda entry: entry.eqNullSafe(self.filled).cast("int")
        )

    @property
    def input_names(self) -> list[str]:
        return [f"cat__{self.column}_{entry}" for entry in self.entries[1:]]


def fit_vocabularies(
    train_df: DataFrame, columns: Sequence[str], max_entries: int = MAX_MODEL_ENTRIES
) -> list[Vocabulary]:
    """Fit a vocabulary per column, in code point order. The default is the mode, with ties going to the first value.

    Raises :class:`NotTrainableError`, without collecting the full result, if the columns have more than
    ``max_entries`` categories in total. Use a :class:`VocabularyTable` for such high-cardinality columns.
    """
    if not columns:
        return []
    counts_by_column: dict[str, dict[str, int]] = {column: {} for column in columns}
    count_rows = category_counts(train_df, columns).dropna().take(max_entries + 1)
    if len(count_rows) > max_entries:
        raise NotTrainableError(
            f"{', '.join(columns)} hold over {max_entries} values, too many to store in a model"
        )
    for column, category, count in sorted(count_rows):
        counts_by_column[column][category] = count
    return [
        Vocabulary(name, tuple(counts), max(counts, key=counts.get, default=None))
        for name, counts in counts_by_column.items()
    ]
