-- One row per non-blank data line and header column, with the cleaned value and the forms that it has.
WITH lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields FROM landing_lines
), cells AS (
    SELECT line.*, len(line.fields) > len(header.fields) AS surplus,
           unnest(header.fields) AS column_name, generate_subscripts(header.fields, 1) AS column_no
    FROM lines line JOIN lines header USING (table_name, file_name)
    WHERE header.line_no = 1 AND line.line_no > 1 AND NOT regexp_full_match(line.line_text, '[ \t]*')
), unquoted AS (
    SELECT * EXCLUDE (fields),
           CASE WHEN fields[column_no] LIKE '"%"' THEN replace(fields[column_no][2:-2], '""', '"')
                ELSE fields[column_no] END AS raw
    FROM cells
), cleaned AS (
    SELECT *, coalesce(raw IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan'), true) AS absent,
           CASE WHEN NOT absent
                THEN nullif(regexp_replace(raw, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), 'nan') END
                    AS value
    FROM unquoted
)
SELECT *,
       CASE WHEN surplus THEN 'surplus_fields' WHEN bool_and(absent) OVER (PARTITION BY line_id) THEN 'empty_row' END
           AS flaw,
       regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
           AND try_cast(value AS TIMESTAMP) IS NOT NULL AS is_time,
       regexp_full_match(value, '[+-]?\d+') AS is_digits,
       regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           AND coalesce(isfinite(try_cast(value AS DOUBLE)), false) AS is_number
FROM cleaned
