"""Operators: cleaning, enrichment, analytics, returns, quality rules and the order feed."""
