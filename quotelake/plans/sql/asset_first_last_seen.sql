-- First and last quote time, number of runs, and first and last run of each asset.
SELECT q.id,
       min(timezone('UTC', CAST(q.last_updated AS TIMESTAMPTZ))) AS first_quote,
       max(timezone('UTC', CAST(q.last_updated AS TIMESTAMPTZ))) AS last_quote,
       count(DISTINCT q.run_id)::BIGINT AS n_runs,
       arg_min(q.run_id, (r.logical_date, r.run_id)) AS first_run_id,
       arg_max(q.run_id, (r.logical_date, r.run_id)) AS last_run_id
FROM quote_snapshots q JOIN run_log r USING (run_id)
GROUP BY q.id
