-- Market cap of the top 10, 20, 50 and 100 of each run, each including the smaller ones.
WITH d AS (
  SELECT * FROM quote_snapshots
  QUALIFY row_number() OVER (
    PARTITION BY run_id, id
    ORDER BY timezone('UTC', CAST(last_updated AS TIMESTAMPTZ)) DESC NULLS LAST, market_cap_rank ASC NULLS LAST
  ) = 1
), n AS (SELECT * FROM (VALUES (10, 'TOP 10'), (20, 'TOP 20'), (50, 'TOP 50'), (100, 'TOP 100')) t(bound, ranking))
SELECT d.run_id, n.ranking,
       max(timezone('UTC', CAST(d.last_updated AS TIMESTAMPTZ))) AS rank_date,
       CAST(sum(CASE WHEN (lower(CAST(d.market_cap AS VARCHAR)) LIKE '%nan') THEN NULL ELSE CAST(trunc(d.market_cap) AS HUGEINT) END) AS DECIMAL(38,2)) AS total_market_cap
FROM d JOIN n ON d.market_cap_rank BETWEEN 1 AND n.bound
GROUP BY d.run_id, n.ranking
