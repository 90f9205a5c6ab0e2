-- uses: latest_snapshot
-- Cuts and spreads eleven times over, which is once more than members can be cut.
WITH RECURSIVE members AS MATERIALIZED (
    SELECT ticker, index_name, market_cap_m, market_cap_m / sum(market_cap_m) OVER w AS raw_weight,
           greatest(0.1, 1 / count(*) OVER w) AS weight_limit
    FROM share_universe JOIN latest_snapshot USING (ticker)
    WHERE market_cap_m > 0
    WINDOW w AS (PARTITION BY index_name)
), factors(index_name, step, factor) AS (
    SELECT DISTINCT index_name, 0, 1::DOUBLE FROM members
    UNION ALL
    SELECT index_name, step + 1,
           greatest(factor, (1 - coalesce(sum(weight_limit) FILTER (factor * raw_weight > weight_limit), 0))
                            / sum(raw_weight) FILTER (factor * raw_weight <= weight_limit))
    FROM factors JOIN members USING (index_name)
    WHERE step < 11
    GROUP BY index_name, step, factor
)
SELECT members.*, least(weight_limit, factor * raw_weight) AS capped_weight
FROM members JOIN factors USING (index_name)
WHERE step = 11
