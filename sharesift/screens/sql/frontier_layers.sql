-- uses: valued_companies
-- A company's layer is the length of the longest chain of companies that ends at it, each beating the next.
WITH RECURSIVE points AS (
    SELECT ticker, sector, earnings_yield, roce_pct
    FROM valued_companies WHERE sector IS NOT NULL AND earnings_yield + roce_pct IS NOT NULL
), beats AS MATERIALIZED (
    SELECT a.ticker, b.ticker AS loser
    FROM points a JOIN points b USING (sector)
    WHERE a.earnings_yield >= b.earnings_yield AND a.roce_pct >= b.roce_pct
      AND (a.earnings_yield > b.earnings_yield OR a.roce_pct > b.roce_pct)
), chains(ticker, layer) AS (
    SELECT ticker, 1 FROM points
    UNION
    SELECT loser, layer + 1 FROM chains JOIN beats USING (ticker) WHERE layer <= 5
)
SELECT ticker, sector, max(layer) AS layer, earnings_yield, roce_pct
FROM points JOIN chains USING (ticker)
GROUP BY ALL
HAVING max(layer) <= 5
