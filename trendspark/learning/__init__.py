"""Data splitting, feature preprocessing, training, tuning and persistence for top-10 prediction models."""
