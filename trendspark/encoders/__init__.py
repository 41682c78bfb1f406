"""Encoders that compute title and thumbnail embeddings inside Spark tasks."""
