SELECT rating_id, ticker AS "Epic", fetched_at, buy_count AS "Buy", overweight_count AS "Overweight",
       hold_count AS "Hold", underweight_count AS "Underweight", sell_count AS "Sell", consensus AS "Consensus"
FROM rating_history
