WITH s AS (SELECT site_id, floor(epoch(ts))::BIGINT AS sec, sum(bytes) AS b
           FROM requests WHERE ts IS NOT NULL GROUP BY site_id, sec),
g AS (SELECT site_id, max(sec) - min(sec) + 1 AS span_s, count(*) AS active, arg_max(b, sec) AS last_b,
             sum(b) AS total_b, max(b) AS peak_b FROM s GROUP BY site_id)
SELECT site_id, span_s, last_b / 1024.0 AS last_kbps, total_b / 1024.0 / span_s AS mean_kbps,
       (CASE WHEN span_s > active THEN greatest(peak_b, 0) ELSE peak_b END) / 1024.0 AS peak_kbps,
       total_b / 1048576.0 AS total_mb
FROM g
