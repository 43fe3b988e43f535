-- Feed time strings with their own offsets, as UTC wall-clock times.
SELECT run_id, id,
       timezone('UTC', CAST(last_updated AS TIMESTAMPTZ)) AS last_updated,
       timezone('UTC', CAST(ath_date AS TIMESTAMPTZ)) AS ath_date,
       timezone('UTC', CAST(atl_date AS TIMESTAMPTZ)) AS atl_date
FROM quote_snapshots
