WITH e AS (
  SELECT site_id, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, dest_path, count(*) AS errors,
         count(*) FILTER (WHERE left(CAST(status AS VARCHAR), 1) = '4') AS client_4xx,
         count(*) FILTER (WHERE left(CAST(status AS VARCHAR), 1) = '5') AS server_5xx
  FROM requests
  WHERE ts IS NOT NULL AND left(CAST(status AS VARCHAR), 1) IN ('4', '5')
  GROUP BY site_id, floor(epoch(ts) / 3600), dest_path),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id, hour_start ORDER BY errors DESC, dest_path) AS rank FROM e)
SELECT site_id, hour_start, CAST(rank AS INTEGER) AS rank, dest_path, errors, client_4xx, server_5xx
FROM r WHERE rank <= 10
