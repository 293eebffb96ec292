"""Disparities in lending outcomes across applicant groups and neighbourhood types."""
