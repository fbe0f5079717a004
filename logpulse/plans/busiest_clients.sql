WITH r AS (
  SELECT q.*, CAST(DATE '1970-01-01' + CAST(floor((floor(epoch(q.ts)) + s.utc_offset_s) / 86400) AS INTEGER) AS DATE) AS local_date
  FROM requests q JOIN sites s USING (site_id) WHERE q.ts IS NOT NULL),
d AS (SELECT site_id, local_date, count(*) AS total FROM r GROUP BY ALL),
g AS (
  SELECT site_id, local_date, request_src, count(*) AS requests, sum(bytes)::BIGINT AS bytes,
         count(*) FILTER (WHERE left(CAST(status AS VARCHAR), 1) IN ('4', '5')) AS errors
  FROM r WHERE request_src IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY site_id, local_date ORDER BY requests DESC, request_src) AS rank FROM g)
SELECT k.site_id, k.local_date, CAST(rank AS INTEGER) AS rank, request_src, requests, bytes, errors,
       100.0 * requests / d.total AS share_pct
FROM k JOIN d USING (site_id, local_date) WHERE rank <= 10
