-- Each run's final FX attempt, accepted or rejected with the first failing check.
WITH f AS (
  SELECT * FROM fx_responses
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY requested_at DESC) = 1
), j AS (
  SELECT run_id, http_status, body,
         json_type(CASE WHEN json_valid(body) THEN body END) AS kind
  FROM f
), n AS (
  SELECT *,
         CASE WHEN kind = 'OBJECT' THEN CASE WHEN json_keys(CASE WHEN kind = 'OBJECT' THEN body END) = [] THEN 0 ELSE 1 END
              WHEN kind = 'ARRAY' THEN (SELECT count(*) FROM unnest(CAST(CASE WHEN kind = 'ARRAY' THEN body END AS JSON[])) t(x) WHERE json_type(x) = 'OBJECT' AND CAST(x AS VARCHAR) <> '{}')
              ELSE 0 END AS n_objects,
         CASE WHEN kind = 'ARRAY' THEN json_array_length(CASE WHEN kind = 'ARRAY' THEN body END) ELSE 1 END AS n_elements
  FROM j
), o AS (
  SELECT *,
         CASE WHEN kind = 'OBJECT' THEN json_extract_string(CASE WHEN kind = 'OBJECT' THEN body END, '$.moneda')
              WHEN kind = 'ARRAY' AND n_objects = 1 THEN json_extract_string(CASE WHEN kind = 'ARRAY' THEN body END, '$[0].moneda') END AS moneda
  FROM n
)
SELECT run_id,
       (reason IS NULL) AS accepted, reason, CAST(n_objects AS INTEGER) AS n_objects
FROM (
  SELECT *,
         CASE WHEN http_status <> 200 OR body IS NULL THEN 'http_status'
              WHEN kind IS NULL THEN 'not_json'
              WHEN n_objects <> 1 OR n_elements <> 1 THEN 'row_count'
              WHEN moneda IS DISTINCT FROM 'USD' THEN 'currency' END AS reason
  FROM o
)
