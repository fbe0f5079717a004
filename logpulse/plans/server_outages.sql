WITH timed AS (
  SELECT site_id, date_trunc('minute', ts) AS minute, request_src,
         coalesce(CAST(status AS VARCHAR) LIKE '5%', false) AS bad
  FROM requests WHERE ts IS NOT NULL
), minutes AS (
  SELECT site_id, minute, count(*) AS n, count(*) FILTER (bad) AS f
  FROM timed GROUP BY ALL HAVING 100 * count(*) FILTER (bad) > 5 * count(*)
), runs AS (
  SELECT *, minute - INTERVAL 1 MINUTE * row_number() OVER (PARTITION BY site_id ORDER BY minute) AS run FROM minutes
), hit AS (
  SELECT site_id, run, count(DISTINCT request_src) AS clients
  FROM runs JOIN timed USING (site_id, minute) WHERE bad GROUP BY ALL
)
SELECT site_id, min(minute) AS started, max(minute) + INTERVAL 1 MINUTE AS ended, CAST(sum(n) AS BIGINT) AS requests,
       CAST(sum(f) AS BIGINT) AS failed, max(100.0::DOUBLE * f / n) AS peak_failed_pct, any_value(clients) AS clients
FROM runs JOIN hit USING (site_id, run) GROUP BY site_id, run
