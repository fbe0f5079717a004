WITH p AS (
  SELECT r.site_id, s.utc_offset_s, floor(epoch(r.ts))::BIGINT AS sec, count(*) AS n, sum(r.bytes) AS b,
         count(*) FILTER (WHERE left(CAST(r.status AS VARCHAR), 1) IN ('4', '5')) AS e,
         count(*) FILTER (WHERE left(CAST(r.status AS VARCHAR), 1) = '2') AS ok
  FROM requests r JOIN sites s USING (site_id) WHERE r.ts IS NOT NULL GROUP BY ALL)
SELECT site_id, CAST(DATE '1970-01-01' + CAST(floor((sec + utc_offset_s) / 86400) AS INTEGER) AS DATE) AS local_date,
       sum(n)::BIGINT AS requests, sum(b)::BIGINT AS bytes, 100.0 * sum(e) / sum(n) AS error_pct,
       100.0 * sum(ok) / sum(n) AS ok_2xx_pct, max(n) AS peak_rps, sum(n) / 86400.0 AS mean_rps
FROM p GROUP BY site_id, local_date
