SELECT file_name, coalesce(max(len(header)), 0)::INT AS header_fields,
       count(*) FILTER (NOT is_header) AS data_lines,
       count(*) FILTER (len(fields) < len(header)) AS short_lines,
       count(*) FILTER (len(fields) > len(header)) AS long_lines,
       count(*) FILTER (NOT is_header AND fields = header) AS repeated_headers,
       CASE WHEN data_lines = 0 THEN 'empty' WHEN long_lines > 0 THEN 'malformed' ELSE 'ok' END AS status
FROM (SELECT DISTINCT file_name FROM inbox_lines) LEFT JOIN {upload_lines:inbox_lines} USING (file_name)
GROUP BY file_name
