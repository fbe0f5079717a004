WITH w AS (SELECT unnest([1, 5, 15, 30, 60]) AS width_min),
b AS (
  SELECT r.site_id, w.width_min,
         floor((floor(epoch(r.ts)) + s.utc_offset_s) / (w.width_min * 60))::BIGINT AS k, count(*) AS n,
         count(*) FILTER (WHERE left(CAST(r.status AS VARCHAR), 1) IN ('4', '5')) AS e
  FROM requests r JOIN sites s USING (site_id) CROSS JOIN w
  WHERE r.ts IS NOT NULL GROUP BY ALL)
SELECT site_id, width_min, sum(n)::BIGINT AS total, max(k) - min(k) + 1 AS buckets,
       sum(n) / (max(k) - min(k) + 1) AS mean_per_bucket, max(n) AS peak,
       100.0 * sum(e) / sum(n) AS error_pct
FROM b GROUP BY site_id, width_min
