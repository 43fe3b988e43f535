-- Price against the asset's newest quote of earlier runs (percentage left to the exact decimal path).
WITH d AS (
  SELECT q.run_id, q.id, timezone('UTC', CAST(q.last_updated AS TIMESTAMPTZ)) AS lu, r.logical_date AS ld,
         CAST(CASE WHEN (lower(CAST(q.current_price AS VARCHAR)) LIKE '%nan') THEN NULL ELSE q.current_price END AS DECIMAL(38,18)) AS price
  FROM quote_snapshots q JOIN run_log r USING (run_id)
  QUALIFY row_number() OVER (
    PARTITION BY q.run_id, q.id
    ORDER BY timezone('UTC', CAST(q.last_updated AS TIMESTAMPTZ)) DESC NULLS LAST, q.market_cap_rank ASC NULLS LAST
  ) = 1
), h AS (
  SELECT *, (arg_max({'p': price}, (lu IS NOT NULL, coalesce(lu, TIMESTAMP '1970-01-01'), ld, run_id))
            OVER (PARTITION BY id ORDER BY ld, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)).p AS baseline_price,
         count(*) OVER (PARTITION BY id ORDER BY ld, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before
  FROM d
)
SELECT run_id, id, price AS current_price_usd, CASE WHEN n_before > 0 THEN baseline_price END AS baseline_price,
       CASE WHEN n_before > 0 THEN price - baseline_price END AS change
FROM h
