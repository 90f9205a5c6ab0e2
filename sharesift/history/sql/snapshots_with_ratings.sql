-- uses: scored_ratings
SELECT seq, h.ticker, snapshot_ts, rating_id, fetched_at AS rated_at, consensus, analyst_score
FROM fundamentals_history h
ASOF LEFT JOIN (FROM scored_ratings
                QUALIFY row_number() OVER (PARTITION BY ticker, fetched_at ORDER BY rating_id DESC) = 1) r
    ON h.ticker = r.ticker AND snapshot_ts >= fetched_at
