"""Equity screening on Spark: from captured web pages to a ranked shortlist of companies."""

__version__ = "0.1.0"
