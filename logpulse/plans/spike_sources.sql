WITH timed AS (
  SELECT site_id, date_trunc('minute', ts) AS minute, request_src FROM requests WHERE ts IS NOT NULL
), spine AS (
  SELECT site_id, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM timed GROUP BY site_id
), counts AS (
  SELECT s.site_id, s.minute, count(t.minute) AS c
  FROM spine s LEFT JOIN timed t ON t.site_id = s.site_id AND t.minute = s.minute GROUP BY ALL
), scored AS (
  SELECT site_id, minute, c, count(*) OVER h AS n, avg(c) OVER h AS mean, stddev_samp(c) OVER h AS sd
  FROM counts WINDOW h AS (PARTITION BY site_id ORDER BY minute ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
), spikes AS (
  SELECT *, (c - mean) / sd AS z FROM scored WHERE sd > 0 AND (c - mean) / sd > 3
)
SELECT p.site_id, p.minute, t.request_src, p.z, count(*) FILTER (t.minute = p.minute) AS requests,
       100.0::DOUBLE * count(*) FILTER (t.minute = p.minute) / p.c AS share_pct,
       count(*) FILTER (t.minute < p.minute)::DOUBLE / (p.n - 1) AS usual
FROM spikes p JOIN timed t ON t.site_id = p.site_id AND t.minute BETWEEN p.minute - INTERVAL 1 MINUTE * (p.n - 1) AND p.minute
GROUP BY p.site_id, p.minute, t.request_src, p.z, p.c, p.n HAVING count(*) FILTER (t.minute = p.minute) > 0
