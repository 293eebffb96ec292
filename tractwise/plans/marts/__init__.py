"""Staging views and the denial and opportunity score marts, built from the raw tables."""
