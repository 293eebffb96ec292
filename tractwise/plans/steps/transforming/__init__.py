"""Transformation steps that compute opportunity scores from the raw tables."""
