WITH days AS (
    SELECT DISTINCT r.site_id, r.request_src,
        DATE '1970-01-01' + CAST(floor((floor(epoch_us(r.ts) / 1e6) + coalesce(s.utc_offset_s, 0)) / 86400) AS INTEGER) AS day
    FROM requests r LEFT JOIN (SELECT DISTINCT site_id, utc_offset_s FROM sites) s USING (site_id)
    WHERE r.ts IS NOT NULL AND r.request_src IS NOT NULL
), dates AS (
    SELECT site_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS local_date FROM days GROUP BY site_id
), firsts AS (SELECT site_id, request_src, min(day) AS day FROM days GROUP BY ALL)
SELECT site_id, local_date,
    (SELECT count(*) FROM days d WHERE d.site_id = t.site_id AND d.day = t.local_date) AS clients,
    (SELECT count(*) FROM firsts f WHERE f.site_id = t.site_id AND f.day = t.local_date) AS new_clients,
    (SELECT count(DISTINCT request_src) FROM days d WHERE d.site_id = t.site_id AND d.day BETWEEN t.local_date - 6 AND t.local_date) AS clients_7d
FROM dates t
