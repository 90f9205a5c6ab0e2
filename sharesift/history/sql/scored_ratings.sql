-- Every stored rating with both scores, which are null unless all five texts are counts.
SELECT * EXCLUDE n,
       3 * n[1] + 2 * n[2] + n[3] - n[4] - 4 * n[5] AS analyst_score,
       CASE WHEN analyst_score IS NOT NULL
            THEN repeat(buy_count, 3) || repeat(overweight_count, 2) || hold_count END AS recorded_score
FROM (SELECT *, [try_cast(regexp_extract(text, '^\d{1,9}$') AS BIGINT)
                 FOR text IN [buy_count, overweight_count, hold_count, underweight_count, sell_count]] AS n
      FROM rating_history)
