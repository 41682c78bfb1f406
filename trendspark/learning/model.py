"""The end-to-end model, from raw columns to a predicted probability."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from trendspark.encoders.base import Encoders
from trendspark.errors import ModelStoreError
from trendspark.functions.ratings import percent_text, potential_band
from trendspark.functions.vectors import infer_vector_width
from trendspark.learning.preparation import Preprocessor
from trendspark.learning.styles import ThumbnailStyles
from trendspark.learning.trees import TreeEnsemble


@dataclass(frozen=True)
class TrendModel:
    """A fitted scoring pipeline. ``encoder_names`` lists the title and image encoders used in training, if known."""

    name: str
    preparation: Preprocessor
    trees: TreeEnsemble
    styles: ThumbnailStyles | None = None
    encoder_names: tuple[str, ...] = ()

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add ``features``, and the style columns if the model uses them. Missing inputs are imputed with defaults."""
        styled_df = (
            self.styles.assign(df) if self.styles and "image_emb" in df.columns else df
        )
        return self.preparation.apply(styled_df)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of reaching the top 10, computed from the raw columns."""
        return self.trees.score(self.prepare(df)).select(*df.columns, "probability")

    def reply(self, encoded_df: DataFrame) -> DataFrame:
        """Return one response per encoded request: its probability, formatted percentage and band, or its error."""
        probability = when(isnull("error"), col("probability"))
        return self.score(encoded_df).select(
            "request_id",
            "title",
            "filename",
            "error",
            probability.alias("probability_of_trending"),
            percent_text(probability).alias("confidence_score"),
            potential_band(probability).alias("band"),
        )

    def require_encoders(self, encoders: Encoders) -> TrendModel:
        """Raise :class:`ModelStoreError` if the encoders' output widths or names differ from those used in training."""
        expected_widths = (
            (
                encoders.title,
                infer_vector_width(self.preparation.scaling.names, "title_emb"),
            ),
            (encoders.image, len(self.styles.projection.mean) if self.styles else 0),
        )
        for encoder, width in expected_widths:
            if width not in (0, encoder.width):
                raise ModelStoreError(
                    f"{self.name} expects {width} numbers, {encoder.name} gives {encoder.width}"
                )
        if self.encoder_names not in ((), (encoders.title.name, encoders.image.name)):
            raise ModelStoreError(
                f"{self.name} was trained with the encoders {' and '.join(self.encoder_names)}"
            )
        return self
