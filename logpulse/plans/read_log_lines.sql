SELECT line_id, file_path, line_no, CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS value
FROM access_lines
