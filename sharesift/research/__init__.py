"""Monthly backtests of the screen's picks and their returns."""
