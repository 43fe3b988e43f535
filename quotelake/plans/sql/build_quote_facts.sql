-- Brute force of the quote facts: each staged listing against every rate loaded by a run up to its own.
WITH f AS (
  SELECT * FROM fx_responses
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY requested_at DESC) = 1
), b AS (
  SELECT f.run_id, r.logical_date AS ld,
         TRY_CAST(json_extract_string(f.b, '$.venta') AS DECIMAL(16,2)) AS rate,
         timezone('UTC', TRY_CAST(json_extract_string(f.b, '$.fechaActualizacion') AS TIMESTAMPTZ)) AS t
  FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS b FROM f) f JOIN run_log r USING (run_id)
  WHERE json_type(f.b) = 'OBJECT' AND json_keys(f.b) <> [] AND json_extract_string(f.b, '$.moneda') = 'USD'
), ev AS (SELECT * FROM b WHERE t IS NOT NULL),
d AS (
  SELECT q.run_id, q.id, r.logical_date AS ld, timezone('UTC', CAST(q.last_updated AS TIMESTAMPTZ)) AS lu,
         CAST(CASE WHEN (lower(CAST(q.current_price AS VARCHAR)) LIKE '%nan') THEN NULL ELSE q.current_price END AS DECIMAL(38,18)) AS price
  FROM quote_snapshots q JOIN run_log r USING (run_id)
  WHERE q.run_id IN (SELECT run_id FROM b)
  QUALIFY row_number() OVER (
    PARTITION BY q.run_id, q.id
    ORDER BY timezone('UTC', CAST(q.last_updated AS TIMESTAMPTZ)) DESC NULLS LAST, q.market_cap_rank ASC NULLS LAST
  ) = 1
), avail AS (
  SELECT d.run_id, d.id, ev.t, (arg_max({'r': ev.rate}, (ev.ld, ev.run_id))).r AS rate
  FROM d JOIN ev ON ev.ld < d.ld OR (ev.ld = d.ld AND ev.run_id <= d.run_id)
  GROUP BY d.run_id, d.id, ev.t
), pick AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.run_id, a.id
           ORDER BY CASE WHEN d.lu IS NULL THEN -epoch_us(a.t) ELSE abs(epoch_us(d.lu) - epoch_us(a.t)) END, a.t) AS rn
  FROM avail a JOIN d USING (run_id, id)
), facts AS (
  SELECT d.*, p.rate FROM d JOIN pick p USING (run_id, id) WHERE p.rn = 1
), h AS (
  SELECT *, (arg_max({'p': price}, (lu IS NOT NULL, coalesce(lu, TIMESTAMP '1970-01-01'), ld, run_id))
            OVER (PARTITION BY id ORDER BY ld, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)).p AS base
  FROM facts
)
SELECT run_id, id, price AS current_price_usd, CAST(price * rate AS DOUBLE) AS current_price_other_currency,
       price - base AS price_change_since_last_update
FROM h
