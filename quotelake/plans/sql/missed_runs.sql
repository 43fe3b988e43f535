-- Logged runs with no landed data in either feed.
SELECT run_id, timezone('UTC', logical_date) AS logical_date, state, try_number
FROM run_log
WHERE run_id NOT IN (SELECT run_id FROM quote_snapshots)
  AND run_id NOT IN (SELECT run_id FROM quote_pages)
  AND run_id NOT IN (SELECT run_id FROM fx_responses)
