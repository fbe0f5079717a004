WITH s AS (SELECT site_id, floor(epoch(ts))::BIGINT AS sec, count(*) AS n
           FROM requests WHERE ts IS NOT NULL GROUP BY site_id, sec)
SELECT site_id, max(sec) - min(sec) + 1 AS span_s, arg_max(n, sec) AS last_rps,
       sum(n) / (max(sec) - min(sec) + 1) AS mean_rps, max(n) AS peak_rps
FROM s GROUP BY site_id
