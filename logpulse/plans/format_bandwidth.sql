WITH a AS (SELECT site_id, max(ts) AS anchor FROM requests WHERE ts IS NOT NULL GROUP BY site_id),
r AS (SELECT q.site_id, sum(q.bytes) / 60.0 AS bps
      FROM requests q JOIN a USING (site_id) WHERE q.ts >= a.anchor - INTERVAL 60 SECOND GROUP BY q.site_id)
SELECT site_id, bps AS bytes_per_s,
       CASE WHEN bps > 1048576 THEN format('{:.2f}', bps / 1048576) || ' MB/s'
            WHEN bps > 1024 THEN format('{:.2f}', bps / 1024) || ' KB/s'
            ELSE format('{:.2f}', bps) || ' B/s' END AS label
FROM r
