WITH a AS (SELECT site_id, max(ts) AS anchor FROM requests WHERE ts IS NOT NULL GROUP BY site_id)
SELECT r.request_id, r.site_id, r.ts, r.status, r.bytes
FROM requests r JOIN a USING (site_id)
WHERE r.ts >= a.anchor - INTERVAL 60 SECOND
