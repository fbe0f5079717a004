WITH c AS (
  SELECT site_id, count(*) AS total,
         count(*) FILTER (WHERE left(CAST(status AS VARCHAR), 1) = '4') AS client_4xx,
         count(*) FILTER (WHERE left(CAST(status AS VARCHAR), 1) = '5') AS server_5xx
  FROM requests GROUP BY site_id)
SELECT site_id, total, total - client_4xx - server_5xx AS non_error, client_4xx, server_5xx,
       100.0 * (total - client_4xx - server_5xx) / total AS non_error_pct,
       100.0 * client_4xx / total AS client_4xx_pct,
       100.0 * server_5xx / total AS server_5xx_pct,
       100.0 * (client_4xx + server_5xx) / total AS error_pct
FROM c
