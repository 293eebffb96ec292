"""Reporting steps that prepare opportunity scores for the dashboard."""
