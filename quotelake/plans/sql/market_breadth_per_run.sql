-- Per run, assets that rose, fell, held or lack a 24-hour change.
WITH d AS (
  SELECT * FROM quote_snapshots
  QUALIFY row_number() OVER (
    PARTITION BY run_id, id
    ORDER BY timezone('UTC', CAST(last_updated AS TIMESTAMPTZ)) DESC NULLS LAST, market_cap_rank ASC NULLS LAST
  ) = 1
), c AS (SELECT run_id, CASE WHEN (lower(CAST(price_change_percentage_24h AS VARCHAR)) LIKE '%nan') THEN NULL ELSE price_change_percentage_24h END AS x FROM d)
SELECT run_id,
       count(*) FILTER (WHERE x > 0)::BIGINT AS advancers,
       count(*) FILTER (WHERE x < 0)::BIGINT AS decliners,
       count(*) FILTER (WHERE x = 0)::BIGINT AS unchanged,
       count(*) FILTER (WHERE x IS NULL)::BIGINT AS missing
FROM c GROUP BY run_id
