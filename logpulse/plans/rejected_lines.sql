SELECT line_id, file_path, line_no, v AS value
FROM (SELECT line_id, file_path, line_no, CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS v FROM access_lines)
WHERE NOT regexp_matches(v, '^([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+) - - \[([^\]]+)\] "(.*)" (\d+) ([^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)')
