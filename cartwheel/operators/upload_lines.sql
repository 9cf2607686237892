-- The lines of uploaded files that are not blank, split into fields, beside their file's header.
WITH split AS (
    SELECT file_name,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '')
                ELSE line_text END AS text
    FROM {source}
    WHERE trim(line_text, ' ') <> ''
), parsed AS (
    SELECT file_name, is_header,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM split
)
SELECT l.*, h.fields AS header
FROM parsed l JOIN parsed h ON h.file_name = l.file_name AND h.is_header
