SELECT r.site_id,
       to_timestamp(floor((floor(epoch(r.ts)) + s.utc_offset_s) / 300) * 300 - s.utc_offset_s) AS bucket_start,
       left(CAST(r.status AS VARCHAR), 1) || 'xx' AS status_class, count(*) AS requests
FROM requests r JOIN sites s USING (site_id)
WHERE r.ts IS NOT NULL AND r.status IS NOT NULL
GROUP BY ALL
