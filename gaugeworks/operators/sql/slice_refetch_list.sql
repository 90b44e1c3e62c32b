WITH s AS (
  SELECT request_id, slice_from, slice_to, http_status, fetched_at, attempt, payload_id,
         count(*) OVER (PARTITION BY request_id, slice_from) AS attempts,
         max(CASE WHEN http_status = 200 THEN 1 ELSE 0 END) OVER (PARTITION BY request_id, slice_from) AS ok,
         row_number() OVER (PARTITION BY request_id, slice_from
                            ORDER BY fetched_at DESC, attempt DESC, payload_id DESC) AS rn
  FROM history_payloads
)
SELECT request_id, slice_from, slice_to, attempts, http_status AS last_status
FROM s WHERE ok = 0 AND rn = 1
