WITH RECURSIVE aliases AS (
    SELECT DISTINCT ticker, name FROM fundamentals_history
), links AS (
    SELECT DISTINCT a.ticker, b.ticker AS other FROM aliases a JOIN aliases b USING (name) WHERE name <> ''
), reached(ticker, other) AS (
    SELECT ticker, ticker FROM aliases
    UNION
    SELECT reached.ticker, links.other FROM reached JOIN links ON links.ticker = reached.other
), members AS (
    SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reached GROUP BY ticker
)
FROM members
JOIN (SELECT group_ticker, arg_max(ticker, (snapshot_ts, seq)) AS current_ticker, min(snapshot_ts) AS first_ts
      FROM members JOIN fundamentals_history USING (ticker) GROUP BY ALL) USING (group_ticker)
