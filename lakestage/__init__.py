"""Spark pipelines that convert raw landed files into clean, typed, deduplicated tables."""
