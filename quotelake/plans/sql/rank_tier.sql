-- Disjoint rank tier of every listing.
SELECT run_id, id, market_cap_rank,
       CASE WHEN market_cap_rank BETWEEN 1 AND 10 THEN 'TOP 10'
            WHEN market_cap_rank BETWEEN 11 AND 20 THEN 'TOP 10-20'
            WHEN market_cap_rank BETWEEN 21 AND 50 THEN 'TOP 20-50'
            WHEN market_cap_rank BETWEEN 51 AND 100 THEN 'TOP 50-100'
            ELSE 'TOP +100' END AS ranking
FROM quote_snapshots
