"""Mortgage-market analytics on Spark: find census tracts with unmet credit demand."""

__version__ = "0.1.0"
