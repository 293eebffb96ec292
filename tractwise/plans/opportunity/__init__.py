"""Opportunity score variants, reliability checks and demand analyses."""
