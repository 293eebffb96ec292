"""Datasets for the metro dashboard, computed for all metros at once."""
