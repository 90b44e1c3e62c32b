WITH s AS (
  SELECT request_id, slice_from, count(*) AS n_att,
         max(CASE WHEN http_status = 200 THEN 1 ELSE 0 END) AS ok,
         sum(CASE WHEN http_status = 200 THEN 1 ELSE 0 END) AS n200,
         max(fetched_at) AS last_at
  FROM history_payloads GROUP BY 1, 2
),
r AS (
  SELECT request_id, count(*) AS n_slices, sum(ok) AS n_ok, sum(n_att) AS n_attempts,
         sum(CASE WHEN n200 >= 2 THEN 1 ELSE 0 END) AS n_refetched, max(last_at) AS last_fetched_at
  FROM s GROUP BY 1
)
SELECT q.request_id, CAST(coalesce(n_slices, 0) AS BIGINT) AS n_slices, CAST(coalesce(n_ok, 0) AS BIGINT) AS n_ok,
       CAST(coalesce(n_slices, 0) - coalesce(n_ok, 0) AS BIGINT) AS n_failed,
       CAST(coalesce(n_attempts, 0) AS BIGINT) AS n_attempts,
       CAST(coalesce(n_refetched, 0) AS BIGINT) AS n_refetched, last_fetched_at
FROM history_requests q LEFT JOIN r ON q.request_id = r.request_id
