"""Stock screens that rank companies on value and quality and blend the result with analyst ratings."""
