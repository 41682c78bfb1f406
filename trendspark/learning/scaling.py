"""Median imputation and standardization of numeric features, fitted on the training set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    nanvl,
    raise_error,
    size,
    when,
    zip_with,
)

from trendspark.functions.literals import nested_literal
from trendspark.functions.vectors import (
    element_name,
    select_elements,
    split_element_name,
    infer_vector_width,
)
from trendspark.operators.statistics import exact_medians, feature_moments, is_vector
from trendspark.schemas import require_columns
from trendspark.session import run_together

FEATURES_TYPE = (
    "array<struct<feature string, default_value double, mean double, deviation double>>"
)
NUMERIC_PREFIX = "num__"


@dataclass(frozen=True)
class NumericFeature:
    """Imputation and scaling statistics for one feature.

    Missing values are imputed with ``default_value``, or 0 if it is None. If the standard deviation is 0, all values
    scale to 0.
    """

    feature: str
    default_value: float | None
    mean: float
    deviation: float

    @property
    def scaled_default(self) -> float:
        """The imputed value after standardization."""
        return (
            ((self.default_value or 0.0) - self.mean) / self.deviation
            if self.deviation > 0
            else 0.0
        )


@dataclass(frozen=True)
class Scaling:
    """A model's ordered numeric features and their imputation and scaling statistics."""

    features: tuple[NumericFeature, ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], all_defaults: bool = False
    ) -> Scaling:
        """Compute exact medians, and the mean and population standard deviation after median imputation.

        Medians of vector elements are expensive, so they are computed only if values are missing or
        ``all_defaults`` is set. Set it for models that will score unseen data.
        """
        require_columns(train_df.columns, columns, "The table of training rows")
        row_count = train_df.count()
        median_columns = [
            name for name in columns if all_defaults or not is_vector(train_df, name)
        ]
        moments, defaults = run_together(
            train_df.sparkSession,
            lambda: feature_moments(train_df, columns).collect(),
            lambda: compute_median_defaults(train_df, median_columns),
        )
        incomplete_columns = {
            columns[row.column_number] for row in moments if row.value_count < row_count
        }
        defaults |= compute_median_defaults(
            train_df, sorted(incomplete_columns.difference(median_columns))
        )
        moments.sort(key=lambda row: (row.column_number, row.element))
        return cls(
            tuple(
                _compute_imputed_stats(row, defaults.get(row.feature), row_count)
                for row in moments
            )
        )

    @property
    def names(self) -> list[str]:
        return [entry.feature for entry in self.features]

    @property
    def input_names(self) -> list[str]:
        return [NUMERIC_PREFIX + name for name in self.names]

    def of_columns(self, columns: Sequence[str]) -> Scaling:
        """Return a copy restricted to the given scalar and vector columns."""
        mask = (
            name in columns or split_element_name(name)[0] in columns
            for name in self.names
        )
        return Scaling(tuple(compress(self.features, mask)))

    def scaled(self, df: DataFrame) -> Column:
        """Return the standardized features as one vector. Features absent from ``df`` are imputed."""

        def scale(value: Column, stats: Column) -> Column:
            imputed = coalesce(
                nanvl(value, lit(None).cast("double")), stats["default_value"], lit(0.0)
            )
            return when(
                stats["deviation"] > 0, (imputed - stats["mean"]) / stats["deviation"]
            ).otherwise(0.0)

        return zip_with(
            self._raw(df),
            nested_literal(list(map(asdict, self.features)), FEATURES_TYPE),
            scale,
        )

    def _raw(self, df: DataFrame) -> Column:
        vector_columns = {column for column in df.columns if is_vector(df, column)}
        name_pairs = ((name, split_element_name(name)[0]) for name in self.names)
        arrays, raw_names = [array().cast("array<double>")], []
        for column in dict.fromkeys(
            base if base in vector_columns else name for name, base in name_pairs
        ):
            if column in vector_columns:
                width = infer_vector_width(self.names, column)
                arrays.append(_enforce_vector_width(column, width))
                raw_names += [element_name(column, index) for index in range(width)]
            else:
                arrays.append(
                    array(
                        (col(column) if column in df.columns else lit(None)).cast(
                            "double"
                        )
                    )
                )
                raw_names.append(column)
        raw = concat(*arrays)
        return (
            raw
            if raw_names == self.names
            else select_elements(raw, [raw_names.index(name) for name in self.names])
        )


def compute_median_defaults(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact median of each numeric feature, or None if all its values are missing."""
    medians = exact_medians(train_df, columns).collect() if columns else []
    return {row.feature: row.median for row in medians}


def _enforce_vector_width(column: str, width: int) -> Column:
    return (
        when(isnull(column), array_repeat(lit(None).cast("double"), width))
        .when(size(column) == width, col(column).cast("array<double>"))
        .otherwise(raise_error(f"The model expects {column} vectors of width {width}"))
    )


def _compute_imputed_stats(
    moments: Row, default: float | None, row_count: int
) -> NumericFeature:
    """Compute the pooled mean and standard deviation of the observed and median-imputed values."""
    if moments.min_value == moments.max_value:
        return NumericFeature(moments.feature, default, moments.min_value or 0.0, 0.0)
    observed_fraction = moments.value_count / row_count
    delta = (default or 0.0) - moments.mean
    variance = observed_fraction * (
        moments.variance + (1 - observed_fraction) * delta**2
    )
    return NumericFeature(
        moments.feature,
        default,
        moments.mean + (1 - observed_fraction) * delta,
        math.sqrt(variance),
    )
