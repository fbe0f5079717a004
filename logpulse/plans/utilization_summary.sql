WITH s AS (SELECT site_id, floor(epoch(ts))::BIGINT AS sec, count(*) AS n
           FROM requests WHERE ts IS NOT NULL GROUP BY site_id, sec),
b AS (SELECT site_id, min(sec) AS lo, max(sec) AS hi FROM s GROUP BY site_id),
sp AS (SELECT site_id, lo, hi, unnest(range(lo, hi + 1)) AS sec FROM b),
d AS (SELECT sp.site_id, sp.sec = sp.hi AS is_last,
             least(10 + 2 * coalesce(s.n, 0), 100) AS cpu,
             least(greatest((512 + 10 * (sp.sec - sp.lo + 1) * 0.1 / 1024) / 4096 * 100, 0), 100) AS mem
      FROM sp LEFT JOIN s USING (site_id, sec)),
g AS (SELECT site_id, max(cpu) FILTER (WHERE is_last) AS current_cpu, avg(cpu) AS avg_cpu,
             max(mem) FILTER (WHERE is_last) AS current_mem, avg(mem) AS avg_mem
      FROM d GROUP BY site_id)
SELECT site_id, current_cpu, avg_cpu,
       CASE WHEN current_cpu < 50 THEN 'Normal' WHEN current_cpu < 80 THEN 'Moderate' ELSE 'High' END AS cpu_band,
       current_mem, avg_mem,
       CASE WHEN current_mem < 50 THEN 'Normal' WHEN current_mem < 80 THEN 'Moderate' ELSE 'High' END AS mem_band
FROM g
