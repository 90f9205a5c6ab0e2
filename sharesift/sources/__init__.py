"""Readers and writers for input tables, the job store, reports, SQL databases and saved pages."""
