"""Trending-video analytics on Spark: from chart samples to rank histories, datasets, models and ratings."""

__version__ = "0.1.0"
