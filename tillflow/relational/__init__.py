"""Skew-resistant joins, rankings, running totals and percentiles."""
