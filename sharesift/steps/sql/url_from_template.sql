SELECT 'company' AS kind, ticker AS page_key, 'https://market.example/company/' || ticker AS url
FROM share_universe
UNION ALL
SELECT 'ratings', ticker, 'https://research.example/ratings/' || ticker FROM share_universe
