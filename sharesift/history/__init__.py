"""Historical analysis of stored snapshots, prices, statements, ratings and company identities."""
