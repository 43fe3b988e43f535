-- Listings whose price breaks a rule, with the first broken rule.
SELECT * FROM (
  SELECT run_id, id, current_price,
         CASE WHEN current_price IS NULL OR (lower(CAST(current_price AS VARCHAR)) LIKE '%nan') THEN 'missing_price'
              WHEN current_price <= 0 THEN 'non_positive_price'
              WHEN low_24h IS NOT NULL AND NOT (lower(CAST(low_24h AS VARCHAR)) LIKE '%nan') AND high_24h IS NOT NULL AND NOT (lower(CAST(high_24h AS VARCHAR)) LIKE '%nan')
                   AND low_24h > high_24h THEN 'inverted_band'
              WHEN low_24h IS NOT NULL AND NOT (lower(CAST(low_24h AS VARCHAR)) LIKE '%nan') AND high_24h IS NOT NULL AND NOT (lower(CAST(high_24h AS VARCHAR)) LIKE '%nan')
                   AND (current_price < low_24h OR current_price > high_24h) THEN 'outside_band'
         END AS reason
  FROM quote_snapshots
) WHERE reason IS NOT NULL
