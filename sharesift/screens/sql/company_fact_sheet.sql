-- uses: valued_companies
WITH split AS (
    SELECT *, [try_cast(replace(regexp_extract(trim(side, ' '), '^[+-]?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?$'),
                                ',', '') AS DOUBLE) FOR side IN string_split(week52_range, '/')] AS sides,
           CASE WHEN len(sides) = 2 AND sides[1] >= sides[2] AND sides[2] > 0 THEN sides END AS valid
    FROM valued_companies
)
SELECT ticker, u.name AS name_x, split.name AS name_y, index_name, snapshot_ts, sector, price_p, fiscal_year,
       turnover, valid[1] AS high_p, valid[2] AS low_p,
       CASE WHEN high_p > low_p AND price_p > 0 THEN (price_p - low_p) / (high_p - low_p) END AS range_position
FROM share_universe u
JOIN split USING (ticker)
