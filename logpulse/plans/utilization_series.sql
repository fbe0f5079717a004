WITH s AS (SELECT site_id, floor(epoch(ts))::BIGINT AS sec, count(*) AS n
           FROM requests WHERE ts IS NOT NULL GROUP BY site_id, sec),
b AS (SELECT site_id, min(sec) AS lo, max(sec) AS hi FROM s GROUP BY site_id),
sp AS (SELECT site_id, lo, unnest(range(lo, hi + 1)) AS sec FROM b)
SELECT sp.site_id, to_timestamp(sp.sec) AS second, sp.sec - sp.lo + 1 AS position, coalesce(s.n, 0) AS requests,
       least(10 + 2 * coalesce(s.n, 0), 100) AS cpu_est,
       least(greatest((512 + 10 * (sp.sec - sp.lo + 1) * 0.1 / 1024) / 4096 * 100, 0), 100) AS mem_est
FROM sp LEFT JOIN s USING (site_id, sec)
