"""Ingestion of the four sources: applications, tract demographics, markets and tract centroids."""
