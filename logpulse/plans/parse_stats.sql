SELECT split_part(file_path, '/', 2) AS dataset, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(regexp_replace(value, '\r$', ''), '^([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) - - \[([^\]]+)\] "(.*)" (\d+) ([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)')) AS parsed,
       count(*) FILTER (WHERE NOT regexp_matches(regexp_replace(value, '\r$', ''), '^([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) - - \[([^\]]+)\] "(.*)" (\d+) ([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)')) AS skipped
FROM access_lines GROUP BY dataset
