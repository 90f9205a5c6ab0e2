-- uses: standing_rows
FROM standing_rows WHERE price_p > 0
