"""Data quality checks on landed files, raw tables and the rows that staging silently drops."""
