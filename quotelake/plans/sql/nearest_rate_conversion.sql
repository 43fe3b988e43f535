-- Brute force: every listing against every distinct rate time, nearest first, earlier on ties.
WITH d AS (
  SELECT q.run_id, q.id, timezone('UTC', CAST(q.last_updated AS TIMESTAMPTZ)) AS lu,
         CAST(CASE WHEN (lower(CAST(q.current_price AS VARCHAR)) LIKE '%nan') THEN NULL ELSE q.current_price END AS DECIMAL(38,18)) AS price
  FROM quote_snapshots q
  QUALIFY row_number() OVER (
    PARTITION BY q.run_id, q.id
    ORDER BY timezone('UTC', CAST(q.last_updated AS TIMESTAMPTZ)) DESC NULLS LAST, q.market_cap_rank ASC NULLS LAST
  ) = 1
), f AS (
  SELECT * FROM fx_responses
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY requested_at DESC) = 1
), ok AS (
  SELECT f.run_id, r.logical_date AS ld,
         TRY_CAST(json_extract_string(f.b, '$.venta') AS DECIMAL(16,2)) AS rate,
         timezone('UTC', TRY_CAST(json_extract_string(f.b, '$.fechaActualizacion') AS TIMESTAMPTZ)) AS t
  FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS b FROM f) f JOIN run_log r USING (run_id)
  WHERE json_type(f.b) = 'OBJECT' AND json_keys(f.b) <> [] AND json_extract_string(f.b, '$.moneda') = 'USD'
), times AS (
  SELECT t, arg_max(rate, (ld, run_id)) AS rate FROM ok WHERE t IS NOT NULL GROUP BY t
), newest AS (SELECT max(t) AS t FROM times)
SELECT run_id, id, lu AS last_updated, rate AS exchange_rate, t AS exchange_rate_date,
       CAST(price * rate AS DECIMAL(38,18)) AS current_price_other_currency
FROM (
  SELECT d.*, times.t, times.rate,
         row_number() OVER (PARTITION BY d.run_id, d.id
           ORDER BY CASE WHEN d.lu IS NULL THEN (times.t <> (SELECT t FROM newest))::INT
                         ELSE abs(epoch_us(d.lu) - epoch_us(times.t)) END, times.t) AS rn
  FROM d CROSS JOIN times
) WHERE rn = 1
