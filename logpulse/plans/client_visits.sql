WITH ordered AS (
  SELECT *, lag(ts) OVER client AS before
  FROM requests WHERE ts IS NOT NULL AND request_src IS NOT NULL
  WINDOW client AS (PARTITION BY site_id, request_src ORDER BY ts, batch_id, request_id)
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER (
    PARTITION BY site_id, request_src ORDER BY ts, batch_id, request_id) AS visit
  FROM ordered
)
SELECT site_id, request_src, CAST(visit AS BIGINT) AS visit_no, min(ts) AS started, max(ts) AS ended, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS bytes,
       count(*) FILTER (CAST(status AS VARCHAR) LIKE '4%' OR CAST(status AS VARCHAR) LIKE '5%') AS errors,
       first(dest_path ORDER BY ts, batch_id, request_id) AS entry_path,
       last(dest_path ORDER BY ts, batch_id, request_id) AS exit_path
FROM numbered GROUP BY site_id, request_src, visit
