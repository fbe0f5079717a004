WITH a AS (SELECT site_id, max(ts) AS anchor FROM requests WHERE ts IS NOT NULL GROUP BY site_id),
r AS (
  SELECT q.site_id, count(*) AS recent, sum(q.bytes) AS b,
         count(*) FILTER (WHERE left(CAST(q.status AS VARCHAR), 1) IN ('4', '5')) AS errors
  FROM requests q JOIN a USING (site_id)
  WHERE q.ts >= a.anchor - INTERVAL 60 SECOND GROUP BY q.site_id),
t AS (SELECT site_id, count(*) AS total,
             count(*) FILTER (WHERE coalesce(left(CAST(status AS VARCHAR), 1) NOT IN ('4', '5'), true)) AS non_error
      FROM requests GROUP BY site_id),
s AS (SELECT site_id, floor(epoch(ts))::BIGINT AS sec, count(*) AS n, sum(bytes) AS sb
      FROM requests WHERE ts IS NOT NULL GROUP BY site_id, sec),
g AS (SELECT site_id, max(sec) - min(sec) + 1 AS span, count(*) AS active, arg_max(n, sec) AS last_n,
             sum(n) AS timed, max(n) AS peak_n, sum(sb) AS tb, max(sb) AS peak_b FROM s GROUP BY site_id)
SELECT r.site_id, recent / 60.0 AS requests_per_s, b / 60.0 AS bytes_per_s,
       100.0 * errors / recent AS error_pct, 100.0 * errors / recent > 5 AS error_alert,
       total, last_n AS last_rps, timed / span AS mean_rps, peak_n AS peak_rps,
       tb / 1024.0 / span AS mean_kbps,
       (CASE WHEN span > active THEN greatest(peak_b, 0) ELSE peak_b END) / 1024.0 AS peak_kbps,
       100.0 * non_error / total AS non_error_pct,
       least(10 + 2 * (recent / 60.0), 100) AS cpu_est,
       least(greatest((512 + total * 0.1 / 1024) / 4096 * 100, 0), 100) AS mem_est
FROM r JOIN t USING (site_id) JOIN g USING (site_id)
