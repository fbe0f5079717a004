WITH s AS (SELECT site_id, floor(epoch(ts))::BIGINT AS sec, sum(bytes) AS b
           FROM requests WHERE ts IS NOT NULL GROUP BY site_id, sec),
sp AS (SELECT site_id, unnest(range(min(sec), max(sec) + 1)) AS sec FROM s GROUP BY site_id)
SELECT sp.site_id, to_timestamp(sp.sec) AS second, coalesce(s.b, 0)::BIGINT AS bytes, coalesce(s.b, 0) / 1024.0 AS kb
FROM sp LEFT JOIN s USING (site_id, sec)
