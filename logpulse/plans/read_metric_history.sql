WITH o AS (
  SELECT doc_id, series_id, sent_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.history') = 'ARRAY'
              THEN json_extract(body, '$.history[*]') END AS pts
  FROM metric_docs),
p AS (
  SELECT doc_id, series_id, sent_at, i AS position, pts[i] AS p, len(pts) AS n
  FROM o, range(1, len(pts) + 1) t(i) WHERE pts IS NOT NULL),
v AS (
  SELECT doc_id, series_id, sent_at, position, n,
         json_type(p) = 'OBJECT' AND json_type(p, '$.timestamp') = 'VARCHAR' AS ts_ok,
         json_extract_string(p, '$.timestamp') AS timestamp,
         CASE json_type(p, '$.request_count')
              WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(p, '$.request_count') AS BIGINT)
              WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(p, '$.request_count') AS BIGINT)
              WHEN 'DOUBLE' THEN CASE WHEN CAST(json_extract(p, '$.request_count') AS DOUBLE) = floor(CAST(json_extract(p, '$.request_count') AS DOUBLE))
                                      THEN TRY_CAST(CAST(json_extract(p, '$.request_count') AS DOUBLE) AS BIGINT) END
              WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(p, '$.request_count'), '[+-]?[0-9]+')
                                       THEN TRY_CAST(json_extract_string(p, '$.request_count') AS BIGINT) END
         END AS request_count,
         CASE json_type(p, '$.bytes')
              WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(p, '$.bytes') AS BIGINT)
              WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(p, '$.bytes') AS BIGINT)
              WHEN 'DOUBLE' THEN CASE WHEN CAST(json_extract(p, '$.bytes') AS DOUBLE) = floor(CAST(json_extract(p, '$.bytes') AS DOUBLE))
                                      THEN TRY_CAST(CAST(json_extract(p, '$.bytes') AS DOUBLE) AS BIGINT) END
              WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(p, '$.bytes'), '[+-]?[0-9]+')
                                       THEN TRY_CAST(json_extract_string(p, '$.bytes') AS BIGINT) END
         END AS bytes
  FROM p),
ok AS (
  SELECT doc_id FROM v GROUP BY doc_id
  HAVING bool_and(coalesce(ts_ok AND request_count IS NOT NULL AND bytes IS NOT NULL, false)))
SELECT doc_id, series_id, sent_at, CAST(position AS INTEGER) AS position, timestamp, request_count, bytes
FROM v JOIN ok USING (doc_id)
