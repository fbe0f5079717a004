WITH l AS (SELECT line_id, CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS v FROM access_lines)
SELECT line_id, regexp_extract(v, '^([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) - - \[([^\]]+)\] "(.*)" (\d+) ([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', 5) AS size_text,
       CASE WHEN regexp_full_match(regexp_extract(v, '^([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) - - \[([^\]]+)\] "(.*)" (\d+) ([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', 5), '[+-]?[0-9]+')
            THEN coalesce(TRY_CAST(regexp_extract(v, '^([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) - - \[([^\]]+)\] "(.*)" (\d+) ([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', 5) AS BIGINT), 0)
            ELSE 0 END AS bytes
FROM l WHERE regexp_matches(v, '^([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) - - \[([^\]]+)\] "(.*)" (\d+) ([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)')
