SELECT site_id,
       count(*) AS rows,
       100.0 * count(*) FILTER (WHERE left(CAST(status AS VARCHAR), 1) = '2') / count(*) AS ok_2xx_pct,
       avg(bytes) AS mean_bytes
FROM requests
GROUP BY site_id
