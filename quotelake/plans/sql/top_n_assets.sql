-- The 100 largest assets of each run by market cap (ties by id; null and NaN last).
WITH d AS (
  SELECT * FROM quote_snapshots
  QUALIFY row_number() OVER (
    PARTITION BY run_id, id
    ORDER BY timezone('UTC', CAST(last_updated AS TIMESTAMPTZ)) DESC NULLS LAST, market_cap_rank ASC NULLS LAST
  ) = 1
)
SELECT run_id, id, market_cap, position FROM (
  SELECT run_id, id, market_cap,
         CAST(row_number() OVER (PARTITION BY run_id
              ORDER BY CASE WHEN (lower(CAST(market_cap AS VARCHAR)) LIKE '%nan') THEN NULL ELSE market_cap END DESC NULLS LAST, id) AS INTEGER) AS position
  FROM d
) WHERE position <= 100
