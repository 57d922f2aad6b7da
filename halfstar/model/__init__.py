"""Fitting, persistence, tuning and evaluation of the additive bias model."""
