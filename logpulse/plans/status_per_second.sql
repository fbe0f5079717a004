SELECT site_id, to_timestamp(floor(epoch(ts))) AS second,
       CASE left(CAST(status AS VARCHAR), 1) WHEN '4' THEN '4xx Client Error'
                                           WHEN '5' THEN '5xx Server Error' ELSE 'Success' END AS status_type,
       count(*) AS requests
FROM requests WHERE ts IS NOT NULL
GROUP BY ALL
