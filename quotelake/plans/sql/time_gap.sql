-- Absolute distance of each quote time from its run's scheduled time, in microseconds.
SELECT q.run_id, q.id,
       abs(epoch_us(CAST(q.last_updated AS TIMESTAMPTZ)) - epoch_us(r.logical_date)) AS gap_us
FROM quote_snapshots q JOIN run_log r USING (run_id)
