"""Batch jobs that run operators or models and write the results to a given path."""
