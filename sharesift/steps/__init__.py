"""Individual collector and screen steps, each run standalone against the full tables.

Use them to inspect intermediate data when debugging an unexpected result for a company.
"""
