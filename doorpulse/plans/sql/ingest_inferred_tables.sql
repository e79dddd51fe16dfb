WITH fields AS MATERIALIZED (FROM ${delivered_fields}),
headers AS (
    SELECT DISTINCT table_name, unnest(string_split(line_text, ',')) AS column_name,
           generate_subscripts(string_split(line_text, ','), 1) AS column_no
    FROM landing_lines
    WHERE line_no = 1
)
SELECT table_name, column_name, column_no::INT AS column_no,
       CASE WHEN count(value) = 0 THEN 'double'
            WHEN regexp_matches(lower(column_name), 'date|time') AND NOT contains(lower(column_name), 'downtime')
                 AND count(value) = count(*) FILTER (is_time) THEN 'timestamp'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            WHEN count(value) = count(try_cast(value AS BIGINT)) FILTER (is_digits) THEN 'bigint'
            WHEN count(value) = count(*) FILTER (is_number) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_id) - count(flaw) AS row_count, row_count - count(value) AS null_count
FROM headers LEFT JOIN fields USING (table_name, column_name, column_no)
WHERE table_name NOT IN (SELECT table_name FROM fields WHERE surplus)
GROUP BY 1, 2, 3
