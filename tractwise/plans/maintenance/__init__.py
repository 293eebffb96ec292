"""Incremental updates and exports of stored tables."""
