WITH m AS (SELECT site_id, floor(epoch(ts) / 60)::BIGINT AS mi, count(*) AS c, sum(bytes) AS b
           FROM requests WHERE ts IS NOT NULL GROUP BY site_id, mi),
sp AS (SELECT site_id, unnest(range(min(mi), max(mi) + 1)) AS mi FROM m GROUP BY site_id)
SELECT sp.site_id, to_timestamp(sp.mi * 60) AS minute, coalesce(m.c, 0) AS request_count, coalesce(m.b, 0)::BIGINT AS bytes
FROM sp LEFT JOIN m USING (site_id, mi)
