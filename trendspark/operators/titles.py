"""Title cleaning and embedding. Each row is processed independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    inline,
    least,
    lit,
    size,
    struct,
)

from trendspark.encoders.base import MAX_TOKENS, SIMPLE_ENCODERS, TitleEncoder
from trendspark.functions import text
from trendspark.functions.embeddings import embed_title
from trendspark.functions.vectors import POOLING_STRATEGIES, pool_tokens
from trendspark.operators.skew import spread
from trendspark.schemas import require_columns


def select_video_titles(videos: DataFrame) -> DataFrame:
    """Select the ID and title of each video."""
    require_columns(videos.columns, ["video_id", "title"], "videos")
    return videos.select("video_id", "title")


def clean_titles(videos: DataFrame) -> DataFrame:
    """Return two cleaned versions of each title: one ASCII-only and one that preserves Turkish letters."""
    return spread(select_video_titles(videos)).select(
        "video_id",
        text.clean_title("title").alias("clean_title"),
        text.clean_title("title", keep_turkish=True).alias("clean_title_turkish"),
    )


def title_features(
    videos: DataFrame, encoder: TitleEncoder = SIMPLE_ENCODERS.title
) -> DataFrame:
    """Compute each video's cleaned title, word count (capped at the encoder token limit) and title embedding."""
    cleaned = spread(select_video_titles(videos)).select(
        "video_id", text.clean_title("title").alias("clean_title")
    )
    return cleaned.select(
        "*",
        least(size(text.words("clean_title")), lit(MAX_TOKENS)).alias("token_count"),
        embed_title("clean_title", encoder).alias("title_emb"),
    )


def pooled_titles(
    token_states: DataFrame, strategies: Sequence[str] = POOLING_STRATEGIES
) -> DataFrame:
    """Pool padded hidden ``states`` into one embedding per video and strategy, using the 0/1 attention ``mask``."""
    require_columns(
        token_states.columns,
        ["video_id", "states", "mask"],
        "The table of token states",
    )
    pooled_structs = [
        struct(
            lit(strategy).alias("strategy"),
            size(array_remove("mask", 0)).alias("token_count"),
            pool_tokens(col("states"), col("mask"), strategy).alias("embedding"),
        )
        for strategy in strategies
    ]
    return token_states.select("video_id", inline(array(*pooled_structs)))
