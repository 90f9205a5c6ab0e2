-- uses: latest_snapshot
WITH centred AS (
    SELECT ticker, metric, sector, metric_value,
           median(metric_value) OVER (PARTITION BY sector, metric) AS sector_median
    FROM latest_snapshot UNPIVOT (metric_value FOR metric IN (roce_pct, pe_ratio, price_to_book))
    WHERE sector IS NOT NULL
)
SELECT *, median(abs(metric_value - sector_median)) OVER (PARTITION BY sector, metric) AS sector_mad,
       0.6745 * (metric_value - sector_median) / nullif(sector_mad, 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
