"""Parse captured web pages into typed rows: index lists, company details, statements and ratings."""
