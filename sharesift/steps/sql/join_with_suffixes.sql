-- uses: join_on_ticker
FROM (SELECT * RENAME (name AS name_x) FROM share_universe)
JOIN (SELECT * RENAME (name AS name_y) FROM join_on_ticker) USING (ticker)
