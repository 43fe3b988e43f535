-- Assets listed more than once in a run, and how many distinct variants the copies have.
WITH v AS (
  SELECT run_id, id, count(*) AS c
  FROM quote_snapshots
  GROUP BY id, symbol, name, image, current_price, market_cap, market_cap_rank, fully_diluted_valuation, total_volume, high_24h, low_24h, price_change_24h, price_change_percentage_24h, market_cap_change_24h, market_cap_change_percentage_24h, circulating_supply, total_supply, max_supply, ath, ath_change_percentage, ath_date, atl, atl_change_percentage, atl_date, roi, last_updated, price_change_percentage_1h_in_currency, price_change_percentage_24h_in_currency, price_change_percentage_7d_in_currency, run_id
)
SELECT run_id, id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_variants
FROM v GROUP BY run_id, id HAVING sum(c) > 1
