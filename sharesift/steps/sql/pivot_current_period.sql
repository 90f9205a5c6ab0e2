-- uses: current_analyst_ratings
SELECT * EXCLUDE fetched_at FROM current_analyst_ratings SEMI JOIN share_universe USING (ticker)
