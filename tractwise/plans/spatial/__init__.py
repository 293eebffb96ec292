"""Spatial analyses based on the distance between tracts."""
