"""Readers and writers for Parquet, CSV, saved models and incrementally updated tables."""
