SELECT site_id, to_timestamp(floor(epoch(ts) / 60) * 60) AS minute, count(*) AS requests,
       least(10 + 2 * (count(*) / 60.0), 100) AS cpu_est
FROM requests WHERE ts IS NOT NULL
GROUP BY site_id, floor(epoch(ts) / 60)
