"""Data quality checks that detect invalid or missing data before it reaches a shortlist."""
