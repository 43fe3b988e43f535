-- Listings quoted earlier than a quote of the same asset seen in an earlier run.
WITH d AS (
  SELECT q.run_id, q.id, timezone('UTC', CAST(q.last_updated AS TIMESTAMPTZ)) AS lu, r.logical_date AS ld
  FROM quote_snapshots q JOIN run_log r USING (run_id)
  QUALIFY row_number() OVER (
    PARTITION BY q.run_id, q.id
    ORDER BY timezone('UTC', CAST(q.last_updated AS TIMESTAMPTZ)) DESC NULLS LAST, q.market_cap_rank ASC NULLS LAST
  ) = 1
), h AS (
  SELECT *, max(lu) OVER (PARTITION BY id ORDER BY ld, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM d
)
SELECT run_id, id, lu AS last_updated, newest_before, epoch_us(newest_before) - epoch_us(lu) AS lag_us
FROM h WHERE lu < newest_before
