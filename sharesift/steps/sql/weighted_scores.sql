-- uses: scored_ratings
SELECT rating_id, ticker, analyst_score FROM scored_ratings
