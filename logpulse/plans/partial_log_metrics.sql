WITH arrived AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY batch_id DESC, request_id DESC) AS place,
         max(ts) OVER (PARTITION BY site_id) AS anchor
  FROM requests
), recent AS (
  SELECT 'no_time' AS layout, site_id, bytes, status FROM arrived WHERE place <= 60
  UNION ALL SELECT 'no_bytes', site_id, 0, status FROM arrived WHERE ts >= anchor - INTERVAL 60 SECOND
  UNION ALL SELECT 'no_status', site_id, bytes, NULL FROM arrived WHERE ts >= anchor - INTERVAL 60 SECOND
), numbers AS (
  SELECT layout, site_id, count(*) AS recent_requests, sum(bytes) AS bytes,
         count(*) FILTER (WHERE left(CAST(status AS VARCHAR), 1) IN ('4', '5')) AS errors
  FROM recent GROUP BY layout, site_id
)
SELECT layout, site_id, recent_requests, recent_requests / 60.0 AS requests_per_s, bytes / 60.0 AS bytes_per_s,
       errors, 100.0 * errors / recent_requests AS error_pct,
       CASE layout WHEN 'no_time' THEN ['request_src', 'method', 'dest_path', 'status', 'bytes']
                   WHEN 'no_bytes' THEN ['timestamp', 'request_src', 'method', 'dest_path', 'status']
                   ELSE ['timestamp', 'request_src', 'method', 'dest_path', 'bytes'] END AS log_columns
FROM numbers
