-- Size columns truncated toward zero; NaN gives null.
SELECT run_id, id,
       CAST(trunc(CASE WHEN (lower(CAST(market_cap AS VARCHAR)) LIKE '%nan') THEN NULL ELSE market_cap END) AS BIGINT) AS market_cap,
       CAST(trunc(CASE WHEN (lower(CAST(fully_diluted_valuation AS VARCHAR)) LIKE '%nan') THEN NULL ELSE fully_diluted_valuation END) AS BIGINT) AS fully_diluted_valuation,
       CAST(trunc(CASE WHEN (lower(CAST(total_volume AS VARCHAR)) LIKE '%nan') THEN NULL ELSE total_volume END) AS BIGINT) AS total_volume,
       CAST(trunc(CASE WHEN (lower(CAST(circulating_supply AS VARCHAR)) LIKE '%nan') THEN NULL ELSE circulating_supply END) AS BIGINT) AS circulating_supply,
       CAST(trunc(CASE WHEN (lower(CAST(total_supply AS VARCHAR)) LIKE '%nan') THEN NULL ELSE total_supply END) AS BIGINT) AS total_supply,
       CAST(trunc(CASE WHEN (lower(CAST(max_supply AS VARCHAR)) LIKE '%nan') THEN NULL ELSE max_supply END) AS BIGINT) AS max_supply
FROM quote_snapshots
