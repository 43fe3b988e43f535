-- Short market-cap label; the suffix is chosen on the absolute value before rounding.
SELECT run_id, id, market_cap,
       CASE WHEN market_cap IS NULL OR (lower(CAST(market_cap AS VARCHAR)) LIKE '%nan') OR isinf(market_cap) THEN '-'
            WHEN abs(market_cap) >= 1e12 THEN printf('%.2f', market_cap / 1e12) || 'T'
            WHEN abs(market_cap) >= 1e9 THEN printf('%.2f', market_cap / 1e9) || 'B'
            WHEN abs(market_cap) >= 1e6 THEN printf('%.2f', market_cap / 1e6) || 'M'
            WHEN abs(market_cap) >= 1e3 THEN printf('%.2f', market_cap / 1e3) || 'K'
            ELSE printf('%.2f', market_cap) END AS market_cap_short_number
FROM quote_snapshots
