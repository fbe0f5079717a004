WITH a AS (SELECT site_id, max(ts) AS anchor FROM requests WHERE ts IS NOT NULL GROUP BY site_id),
r AS (SELECT q.site_id, count(*) AS recent, sum(q.bytes) / 60.0 AS bps,
             count(*) FILTER (WHERE left(CAST(q.status AS VARCHAR), 1) IN ('4', '5')) AS errors
      FROM requests q JOIN a USING (site_id) WHERE q.ts >= a.anchor - INTERVAL 60 SECOND GROUP BY q.site_id),
t AS (SELECT site_id, count(*) AS total FROM requests GROUP BY site_id)
SELECT site_id, format('{:.2f}', recent / 60.0) AS rps_label,
       CASE WHEN bps > 1048576 THEN format('{:.2f}', bps / 1048576) || ' MB/s'
            WHEN bps > 1024 THEN format('{:.2f}', bps / 1024) || ' KB/s'
            ELSE format('{:.2f}', bps) || ' B/s' END AS bandwidth_label,
       format('{:.1f}', 100.0 * errors / recent) || '%' AS error_label,
       CAST(errors AS VARCHAR) || ' errors' AS errors_label,
       format('{:,}', total) AS total_label
FROM r JOIN t USING (site_id)
