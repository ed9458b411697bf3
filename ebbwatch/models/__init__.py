"""Preprocessing, training, calibration, comparison and scoring for churn models."""
