SELECT request_id, status,
       CASE WHEN left(CAST(status AS VARCHAR), 1) IN ('2', '3', '4', '5')
            THEN left(CAST(status AS VARCHAR), 1) || 'xx' ELSE 'other' END AS status_class
FROM requests
