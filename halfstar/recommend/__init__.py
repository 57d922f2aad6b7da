"""Recommendations and movie and user similarity, computed from the fitted model."""
