WITH l AS (
  SELECT line_id, file_path, CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS v
  FROM access_lines),
m AS (
  SELECT line_id, file_path, regexp_matches(v, '^([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) - - \[([^\]]+)\] "(.*)" (\d+) ([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)') AS parsed,
         regexp_extract(v, '^([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) - - \[([^\]]+)\] "(.*)" (\d+) ([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', ['src', 'tm', 'req', 'st', 'sz']) AS g
  FROM l),
t AS (
  SELECT line_id, file_path, parsed,
         regexp_extract(g.req, '(?i)^(GET|POST|PUT|DELETE|HEAD|OPTIONS|PATCH|CONNECT|TRACE)', 1) AS method,
         CASE WHEN regexp_full_match(g.tm, '\d{1,2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{2}:?\d{2}')
              THEN try_strptime(g.tm, '%d/%b/%Y:%H:%M:%S %z') END AS ts
  FROM m)
SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE parsed) AS parsed,
       count(*) FILTER (WHERE NOT parsed) AS skipped,
       count(*) FILTER (WHERE parsed AND method = '') AS no_method,
       count(*) FILTER (WHERE parsed AND ts IS NULL) AS bad_time,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM t GROUP BY file_path
