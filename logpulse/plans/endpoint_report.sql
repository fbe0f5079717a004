WITH r AS (
    SELECT *, regexp_replace(split_part(dest_path, '?', 1), '[^/]*[0-9][^/]*', '*', 'g') AS endpoint,
        coalesce(left(CAST(status AS VARCHAR), 1) IN ('4', '5'), false) AS failed
    FROM requests
), totals AS (SELECT site_id, count(*) AS total FROM requests GROUP BY site_id)
SELECT site_id, endpoint, count(*) AS requests, 100.0 * count(*) / any_value(total) AS share_pct,
    count(DISTINCT dest_path) AS paths, count(DISTINCT request_src) AS clients,
    count(*) FILTER (failed) AS errors, 100.0 * count(*) FILTER (failed) / count(*) AS error_pct,
    CAST(sum(bytes) AS BIGINT) AS bytes
FROM r JOIN totals USING (site_id)
GROUP BY site_id, endpoint
