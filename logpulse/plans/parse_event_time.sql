WITH l AS (SELECT line_id, CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS v FROM access_lines),
m AS (SELECT line_id, regexp_extract(v, '^([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) - - \[([^\]]+)\] "(.*)" (\d+) ([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', 2) AS timestamp
      FROM l WHERE regexp_matches(v, '^([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) - - \[([^\]]+)\] "(.*)" (\d+) ([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)')),
t AS (SELECT line_id, timestamp,
             CASE WHEN regexp_full_match(timestamp, '\d{1,2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{2}:?\d{2}')
                  THEN try_strptime(timestamp, '%d/%b/%Y:%H:%M:%S %z') END AS ts
      FROM m)
SELECT line_id, timestamp, ts,
       CASE WHEN ts IS NOT NULL THEN
         CAST((CASE WHEN regexp_extract(timestamp, '([+-])(\d{2}):?(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(regexp_extract(timestamp, '([+-])(\d{2}):?(\d{2})$', 2) AS INTEGER) * 3600
                 + CAST(regexp_extract(timestamp, '([+-])(\d{2}):?(\d{2})$', 3) AS INTEGER) * 60) AS INTEGER) END AS utc_offset_s
FROM t
