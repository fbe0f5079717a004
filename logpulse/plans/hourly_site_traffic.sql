WITH b AS (
  SELECT r.site_id, floor((floor(epoch(r.ts)) + s.utc_offset_s) / 3600)::BIGINT AS k, count(*) AS requests,
         sum(r.bytes) AS bytes,
         count(*) FILTER (WHERE left(CAST(r.status AS VARCHAR), 1) = '4') AS client_4xx,
         count(*) FILTER (WHERE left(CAST(r.status AS VARCHAR), 1) = '5') AS server_5xx,
         count(*) FILTER (WHERE left(CAST(r.status AS VARCHAR), 1) = '2') AS ok_2xx
  FROM requests r JOIN sites s USING (site_id) WHERE r.ts IS NOT NULL GROUP BY ALL),
sp AS (SELECT site_id, unnest(range(min(k), max(k) + 1)) AS k FROM b GROUP BY site_id)
SELECT sp.site_id, to_timestamp(sp.k * 3600 - s.utc_offset_s) AS hour_start,
       coalesce(requests, 0) AS requests, coalesce(bytes, 0)::BIGINT AS bytes,
       coalesce(client_4xx, 0) AS client_4xx, coalesce(server_5xx, 0) AS server_5xx, coalesce(ok_2xx, 0) AS ok_2xx
FROM sp JOIN sites s USING (site_id) LEFT JOIN b USING (site_id, k)
