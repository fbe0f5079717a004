SELECT request_id, status,
       CASE left(CAST(status AS VARCHAR), 1) WHEN '4' THEN '4xx Client Error'
                                           WHEN '5' THEN '5xx Server Error'
                                           ELSE 'Success' END AS status_type
FROM requests
