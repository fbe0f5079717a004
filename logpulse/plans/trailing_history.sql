WITH l AS (
  SELECT series_id, ts, arg_max(request_count, (reported_at, point_id)) AS request_count
  FROM metric_points WHERE request_count IS NOT NULL GROUP BY series_id, ts),
k AS (SELECT series_id, floor(epoch(ts) / 60)::BIGINT AS mi, request_count FROM l),
sp AS (SELECT series_id, unnest(range(min(mi), max(mi) + 1)) AS mi FROM k GROUP BY series_id),
d AS (SELECT sp.series_id, sp.mi, coalesce(k.request_count, 0) AS c FROM sp LEFT JOIN k USING (series_id, mi))
SELECT series_id, to_timestamp(mi * 60) AS ts,
       CAST(count(*) OVER w AS INTEGER) AS n,
       list(c) OVER w AS history
FROM d WINDOW w AS (PARTITION BY series_id ORDER BY mi ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
