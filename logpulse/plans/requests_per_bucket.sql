WITH w AS (SELECT unnest([1, 5, 15, 30, 60]) AS width_min),
b AS (
  SELECT r.site_id, w.width_min,
         floor((floor(epoch(r.ts)) + s.utc_offset_s) / (w.width_min * 60))::BIGINT AS k, count(*) AS n
  FROM requests r JOIN sites s USING (site_id) CROSS JOIN w
  WHERE r.ts IS NOT NULL GROUP BY ALL),
sp AS (SELECT site_id, width_min, unnest(range(min(k), max(k) + 1)) AS k FROM b GROUP BY site_id, width_min)
SELECT sp.site_id, sp.width_min, to_timestamp(sp.k * sp.width_min * 60 - s.utc_offset_s) AS bucket_start,
       coalesce(b.n, 0) AS requests
FROM sp JOIN sites s USING (site_id) LEFT JOIN b USING (site_id, width_min, k)
