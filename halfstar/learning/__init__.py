"""Spark ML models trained on top of the bias model."""
