"""Ingestion steps that load landed files into the raw tables."""
