SELECT ticker, * EXCLUDE ticker FROM rating_history
