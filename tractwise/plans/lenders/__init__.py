"""Lender analytics: competition, peer comparisons and expansion opportunities."""
