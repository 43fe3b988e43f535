-- Rank change of each ranked listing against the asset's latest earlier ranked listing.
WITH d AS (
  SELECT q.run_id, q.id, q.market_cap_rank, r.logical_date AS ld
  FROM quote_snapshots q JOIN run_log r USING (run_id)
  QUALIFY row_number() OVER (
    PARTITION BY q.run_id, q.id
    ORDER BY timezone('UTC', CAST(q.last_updated AS TIMESTAMPTZ)) DESC NULLS LAST, q.market_cap_rank ASC NULLS LAST
  ) = 1
), h AS (
  SELECT *, lag(market_cap_rank) OVER (PARTITION BY id ORDER BY ld, run_id) AS prev_rank
  FROM d WHERE market_cap_rank IS NOT NULL
)
SELECT run_id, id, market_cap_rank, prev_rank, CAST(prev_rank - market_cap_rank AS INTEGER) AS moved FROM h
