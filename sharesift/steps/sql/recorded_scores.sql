-- uses: scored_ratings
SELECT rating_id, ticker, recorded_score FROM scored_ratings
