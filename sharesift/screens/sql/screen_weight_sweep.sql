-- uses: ranked_companies
WITH scored AS (
    SELECT value_weight, ticker, value_weight * value_rank + (10 - value_weight) * quality_rank AS score
    FROM (SELECT *, unnest(range(11))::INT AS value_weight FROM ranked_companies WHERE rank_sum IS NOT NULL)
), listed AS (
    SELECT value_weight, ticker, row_number() OVER (PARTITION BY value_weight ORDER BY score, ticker) AS list_pos,
           score, (rank() OVER w + count(*) OVER w) / 2 AS weighted_rank
    FROM scored
    WINDOW w AS (PARTITION BY value_weight ORDER BY score)
    QUALIFY list_pos <= 30
)
SELECT *, (count(*) OVER (PARTITION BY ticker))::INT AS times_listed FROM listed
