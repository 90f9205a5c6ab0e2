"""Statistical models for imputing missing data and analysing market structure."""
