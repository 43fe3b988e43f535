-- Market cap per run and disjoint rank tier over one listing per asset and run.
WITH d AS (
  SELECT *
  FROM quote_snapshots
  QUALIFY row_number() OVER (
    PARTITION BY run_id, id
    ORDER BY timezone('UTC', CAST(last_updated AS TIMESTAMPTZ)) DESC NULLS LAST, market_cap_rank ASC NULLS LAST
  ) = 1
)
SELECT run_id,
       CASE WHEN market_cap_rank BETWEEN 1 AND 10 THEN 'TOP 10'
            WHEN market_cap_rank BETWEEN 11 AND 20 THEN 'TOP 10-20'
            WHEN market_cap_rank BETWEEN 21 AND 50 THEN 'TOP 20-50'
            WHEN market_cap_rank BETWEEN 51 AND 100 THEN 'TOP 50-100'
            ELSE 'TOP +100' END AS ranking,
       max(timezone('UTC', CAST(last_updated AS TIMESTAMPTZ))) AS rank_date,
       CAST(sum(CASE WHEN (lower(CAST(market_cap AS VARCHAR)) LIKE '%nan') THEN NULL ELSE CAST(trunc(market_cap) AS HUGEINT) END) AS DECIMAL(38,2)) AS total_market_cap
FROM d
GROUP BY ALL
