-- uses: value_quality_screen
SELECT ticker, rank_sum FROM value_quality_screen
