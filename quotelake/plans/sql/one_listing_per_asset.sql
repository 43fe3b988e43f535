-- One listing per asset and run: newest quote time, then smallest rank, nulls last.
SELECT *
FROM quote_snapshots
QUALIFY row_number() OVER (
  PARTITION BY run_id, id
  ORDER BY timezone('UTC', CAST(last_updated AS TIMESTAMPTZ)) DESC NULLS LAST, market_cap_rank ASC NULLS LAST
) = 1
