-- Each text that is present in a raw table, with what it means as a number and as a time.
WITH texts AS (
    SELECT DISTINCT text
    FROM {source} UNPIVOT (text FOR field IN (COLUMNS(* EXCLUDE (line_no))))
    WHERE text NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None',
                       '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
), shapes AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(text) AS DECIMAL(38, 18)) END AS number,
           regexp_extract(
               text,
               '^ *(\d{4})-(\d\d?)-(\d\d?)(?:[ T]([01]?\d|2[0-3]):([0-5]?\d)(?::([0-5]?\d)(?:\.(\d{1,6}))?)?)? *$',
               ['y', 'm', 'd', 'hh', 'mm', 'ss', 'f']) AS t
    FROM texts
), times AS (
    SELECT *,
           try_cast(nullif(t.y, '0000') || '-' || t.m || '-' || t.d AS DATE)
               + to_hours(('0' || t.hh)::INT) + to_minutes(('0' || t.mm)::INT)
               + to_microseconds((t.ss || rpad(t.f, 6, '0'))::BIGINT) AS readable_time
    FROM shapes
)
SELECT text,
       number,
       CASE WHEN number = trunc(number) THEN try_cast(number AS BIGINT) END AS id,
       try_cast(round(number, 2) AS DECIMAL(18, 2)) AS amount,
       readable_time,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN readable_time END AS exact_time
FROM times
