"""Preprocessing that assembles raw columns into a classifier's vector of named features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit

from trendspark.functions.vectors import select_elements
from trendspark.learning.categories import Vocabulary, fit_vocabularies
from trendspark.learning.projection import Projection
from trendspark.learning.scaling import NumericFeature, Scaling, compute_median_defaults
from trendspark.operators.statistics import category_modes, split_features_by_type


@dataclass(frozen=True)
class Preprocessor:
    """Concatenates standardized numeric features, one-hot indicators and PCA of the standardized title embedding.

    ``selected`` filters and reorders those features by name.
    """

    scaling: Scaling
    vocabularies: tuple[Vocabulary, ...] = ()
    title_projection: Projection | None = None
    selected: tuple[str, ...] | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        title_components: int = 0,
        all_defaults: bool = False,
    ) -> Preprocessor:
        """Fit on ``train_df`` only. Columns are numeric or categorical by data type; missing columns are skipped."""
        numeric, categorical = split_features_by_type(train_df, columns)
        scaling = Scaling.fit(train_df, numeric, all_defaults)
        title_projection = None
        if title_components and "title_emb" in numeric:
            scaled_title = scaling.of_columns(["title_emb"]).scaled(train_df)
            title_projection = Projection.fit(train_df, scaled_title, title_components)
        return cls(
            scaling, tuple(fit_vocabularies(train_df, categorical)), title_projection
        )

    @classmethod
    def from_dict(cls, data: Mapping) -> Preprocessor:
        """Deserialize a preprocessor from the output of ``dataclasses.asdict``."""
        return cls(
            Scaling(
                tuple(NumericFeature(**entry) for entry in data["scaling"]["features"])
            ),
            tuple(
                Vocabulary(vocab["column"], tuple(vocab["entries"]), vocab["default"])
                for vocab in data["vocabularies"]
            ),
            (
                Projection(**data["title_projection"])
                if data["title_projection"]
                else None
            ),
            None if data["selected"] is None else tuple(data["selected"]),
        )

    @property
    def available_names(self) -> list[str]:
        """The names of all features before feature selection, in vector order."""
        indicator_names = [
            name for vocabulary in self.vocabularies for name in vocabulary.input_names
        ]
        components = range(
            len(self.title_projection.axes) if self.title_projection else 0
        )
        return [
            *self.scaling.input_names,
            *indicator_names,
            *(f"title_emb_pca__pca{index}" for index in components),
        ]

    @property
    def input_names(self) -> list[str]:
        """The name of each element of the ``features`` vector."""
        return self.available_names if self.selected is None else list(self.selected)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Columns missing from ``df`` are treated as null."""
        missing_columns = [
            vocabulary.column
            for vocabulary in self.vocabularies
            if vocabulary.column not in df.columns
        ]
        padded_df = (
            df.withColumns(dict.fromkeys(missing_columns, lit(None)))
            if missing_columns
            else df
        )
        return padded_df.withColumn("features", self._features(df)).drop(
            *missing_columns
        )

    def _features(self, df: DataFrame) -> Column:
        feature_arrays = [self.scaling.scaled(df)]
        feature_arrays += [
            vocabulary.indicators.cast("array<double>")
            for vocabulary in self.vocabularies
        ]
        if self.title_projection:
            scaled_title = self.scaling.of_columns(["title_emb"]).scaled(df)
            feature_arrays.append(self.title_projection.components(scaled_title))
        available_names = self.available_names
        if self.input_names == available_names:
            return concat(*feature_arrays)
        return select_elements(
            concat(*feature_arrays),
            [available_names.index(name) for name in self.input_names],
        )


def impute(df: DataFrame, train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls in scalar columns using ``train_df`` statistics, and count them per row in ``missing_count``.

    Numeric columns are cast to double and use the median, or 0 if there is none. Categorical columns use the mode.
    """
    numeric, categorical = split_features_by_type(df, columns)
    exprs = {
        "missing_count": sum(
            (isnull(name).cast("int") for name in numeric + categorical), lit(0)
        )
    }
    if numeric:
        medians = compute_median_defaults(train_df, numeric)
        exprs |= {
            name: coalesce(col(name).cast("double"), lit(medians.get(name) or 0.0))
            for name in numeric
        }
    if categorical:
        modes = {
            row.feature: row.mode
            for row in category_modes(train_df, categorical).collect()
        }
        exprs |= {
            name: coalesce(col(name).cast("string"), lit(modes.get(name)))
            for name in categorical
        }
    return df.withColumns(exprs)
